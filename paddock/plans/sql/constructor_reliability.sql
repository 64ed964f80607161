WITH rows AS (
    SELECT * FROM fct_race_results WHERE constructor_id IS NOT NULL AND season_year IS NOT NULL
), causes AS (
    SELECT constructor_id, season_year, finish_status,
           row_number() OVER (PARTITION BY constructor_id, season_year
                              ORDER BY count(*) DESC, finish_status ASC NULLS LAST) AS rn
    FROM rows WHERE is_dnf GROUP BY constructor_id, season_year, finish_status
)
SELECT r.constructor_id, r.season_year, count(*) AS cars,
       count(*) FILTER (WHERE r.is_dnf) AS dnfs,
       round(CAST(count(*) FILTER (WHERE r.is_dnf) AS DOUBLE) / count(*) * 100, 1) AS dnf_rate_pct,
       any_value(c.finish_status) AS top_dnf_status
FROM rows r LEFT JOIN causes c
  ON r.constructor_id = c.constructor_id AND r.season_year = c.season_year AND c.rn = 1
GROUP BY r.constructor_id, r.season_year
