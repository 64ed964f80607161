WITH seasons AS (
    SELECT race_id, min(season_year) AS season_year
    FROM (SELECT DISTINCT race_id, season_year FROM stg_races WHERE race_id IS NOT NULL)
    GROUP BY race_id HAVING count(*) = 1 AND min(season_year) IS NOT NULL
), best AS (
    SELECT s.season_year, q.race_id, q.constructor_id, q.driver_id,
           min(q.qualifying_position) AS pos
    FROM stg_qualifying q JOIN seasons s ON q.race_id = s.race_id
    WHERE q.driver_id IS NOT NULL AND q.constructor_id IS NOT NULL
      AND q.qualifying_position IS NOT NULL
    GROUP BY s.season_year, q.race_id, q.constructor_id, q.driver_id
)
SELECT a.season_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) AS duels, count(*) FILTER (WHERE a.pos < b.pos) AS a_ahead,
       count(*) FILTER (WHERE b.pos < a.pos) AS b_ahead,
       count(*) FILTER (WHERE a.pos = b.pos) AS level
FROM best a JOIN best b
  ON a.season_year = b.season_year AND a.race_id = b.race_id
 AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY a.season_year, a.constructor_id, a.driver_id, b.driver_id
