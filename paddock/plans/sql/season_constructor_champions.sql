WITH rows AS (
    SELECT DISTINCT * FROM fct_constructor_standings WHERE season_year IS NOT NULL
), last_race AS (
    SELECT season_year, race_id FROM (
        SELECT season_year, race_id, row_number() OVER (PARTITION BY season_year
               ORDER BY race_round DESC NULLS LAST, race_id DESC NULLS LAST) AS rn FROM rows)
    WHERE rn = 1
), final AS (
    SELECT r.*, count(*) FILTER (WHERE r.championship_position = 1)
                OVER (PARTITION BY r.season_year) AS leaders
    FROM rows r JOIN last_race l
      ON r.season_year = l.season_year AND r.race_id IS NOT DISTINCT FROM l.race_id
)
SELECT season_year, race_id, constructor_id, constructor_name, cumulative_points, cumulative_wins FROM (
    SELECT *, row_number() OVER (PARTITION BY season_year ORDER BY
              CASE WHEN leaders = 1 AND championship_position = 1 THEN 0 ELSE 1 END,
              cumulative_points DESC NULLS LAST, championship_position ASC NULLS LAST,
              constructor_id ASC, constructor_name, cumulative_wins) AS rn
    FROM final)
WHERE rn = 1
