SELECT season_era, constructor_id, min(constructor_name) AS constructor_name, count(*) AS wins,
       round(CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY season_era) * 100, 1)
           AS share_pct,
       CAST(rank() OVER (PARTITION BY season_era ORDER BY count(*) DESC) AS INTEGER) AS era_rank
FROM fct_race_results WHERE is_winner AND season_era IS NOT NULL
GROUP BY season_era, constructor_id
