SELECT season_year, finish_status, count(*) AS results,
       round(CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY season_year) * 100, 1)
           AS share_pct
FROM fct_race_results WHERE season_year IS NOT NULL GROUP BY season_year, finish_status
