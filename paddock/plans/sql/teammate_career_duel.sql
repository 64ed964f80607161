WITH best AS (
    SELECT season_year, race_id, constructor_id, driver_id, min(finish_position) AS pos
    FROM fct_race_results
    WHERE driver_id IS NOT NULL AND constructor_id IS NOT NULL AND season_year IS NOT NULL
      AND finish_position IS NOT NULL
    GROUP BY season_year, race_id, constructor_id, driver_id
), names AS (
    SELECT driver_id, max(driver_name) AS driver_name FROM fct_race_results GROUP BY driver_id
), duels AS (
    SELECT a.driver_id AS driver_a, b.driver_id AS driver_b, a.season_year, a.constructor_id,
           a.pos AS pos_a, b.pos AS pos_b
    FROM best a JOIN best b
      ON a.season_year = b.season_year AND a.race_id = b.race_id
     AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
)
SELECT driver_a, driver_b, any_value(x.driver_name) AS driver_a_name,
       any_value(y.driver_name) AS driver_b_name, count(DISTINCT season_year) AS seasons,
       count(DISTINCT constructor_id) AS teams, count(*) AS races_together,
       count(*) FILTER (WHERE pos_a < pos_b) AS a_ahead,
       count(*) FILTER (WHERE pos_b < pos_a) AS b_ahead,
       count(*) FILTER (WHERE pos_a = pos_b) AS level
FROM duels LEFT JOIN names x ON x.driver_id = driver_a LEFT JOIN names y ON y.driver_id = driver_b
GROUP BY driver_a, driver_b
