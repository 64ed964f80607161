SELECT driver_id, result_id, race_id, season_year, race_round,
       count(*) OVER w AS career_result_number,
       CAST(sum(CASE WHEN is_winner THEN 1 ELSE 0 END) OVER w AS BIGINT) AS career_wins,
       CAST(sum(CASE WHEN is_podium THEN 1 ELSE 0 END) OVER w AS BIGINT) AS career_podiums,
       sum(coalesce(points_scored, 0.0)) OVER w AS career_points
FROM fct_race_results
WHERE driver_id IS NOT NULL AND season_year IS NOT NULL AND race_round IS NOT NULL
WINDOW w AS (PARTITION BY driver_id ORDER BY season_year, race_round, race_id, result_id,
             points_scored ASC NULLS FIRST, position_text ASC NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
