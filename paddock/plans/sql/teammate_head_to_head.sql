WITH best AS (
    SELECT season_year, race_id, constructor_id, driver_id, min(finish_position) AS pos
    FROM fct_race_results
    WHERE driver_id IS NOT NULL AND constructor_id IS NOT NULL AND season_year IS NOT NULL
      AND finish_position IS NOT NULL
    GROUP BY season_year, race_id, constructor_id, driver_id
)
SELECT a.season_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) AS races_together, count(*) FILTER (WHERE a.pos < b.pos) AS a_ahead,
       count(*) FILTER (WHERE b.pos < a.pos) AS b_ahead,
       count(*) FILTER (WHERE a.pos = b.pos) AS level
FROM best a JOIN best b
  ON a.season_year = b.season_year AND a.race_id = b.race_id
 AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY a.season_year, a.constructor_id, a.driver_id, b.driver_id
