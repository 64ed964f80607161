WITH rows AS (
    SELECT * FROM fct_race_results WHERE constructor_id IS NOT NULL AND season_year IS NOT NULL
), one_two AS (
    SELECT constructor_id, season_year, race_id FROM rows WHERE race_id IS NOT NULL
    GROUP BY constructor_id, season_year, race_id
    HAVING bool_or(finish_position = 1) AND bool_or(finish_position = 2)
), stats AS (
    SELECT constructor_id, season_year, count(DISTINCT race_id) AS entries, count(*) AS cars,
           count(*) FILTER (WHERE is_winner) AS wins, coalesce(sum(points_scored), 0.0) AS points
    FROM rows GROUP BY constructor_id, season_year
), final AS (
    SELECT constructor_id, season_year, championship_position AS final_position,
           row_number() OVER (PARTITION BY constructor_id, season_year
                              ORDER BY race_round DESC NULLS LAST, standing_id DESC) AS rn
    FROM fct_constructor_standings WHERE constructor_id IS NOT NULL AND season_year IS NOT NULL
)
SELECT s.constructor_id, s.season_year, s.entries, s.cars, s.wins,
       (SELECT count(*) FROM one_two o WHERE o.constructor_id = s.constructor_id
          AND o.season_year = s.season_year) AS one_two,
       s.points, f.final_position
FROM stats s LEFT JOIN final f
  ON s.constructor_id = f.constructor_id AND s.season_year = f.season_year AND f.rn = 1
