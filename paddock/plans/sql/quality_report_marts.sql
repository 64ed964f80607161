SELECT model, column_name, "check", failures, failures = 0 AS passed FROM (
SELECT 'fct_race_results' AS model, 'result_id' AS column_name, 'unique' AS "check",
       (SELECT count(*) FROM (SELECT result_id FROM fct_race_results WHERE result_id IS NOT NULL GROUP BY result_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'fct_race_results', 'result_id', 'not_null', (SELECT count(*) FROM fct_race_results WHERE result_id IS NULL)
UNION ALL
SELECT 'fct_race_results', 'race_id', 'not_null', (SELECT count(*) FROM fct_race_results WHERE race_id IS NULL)
UNION ALL
SELECT 'fct_race_results', 'driver_id', 'not_null', (SELECT count(*) FROM fct_race_results WHERE driver_id IS NULL)
UNION ALL
SELECT 'fct_race_results', 'season_year', 'not_null', (SELECT count(*) FROM fct_race_results WHERE season_year IS NULL)
UNION ALL
SELECT 'fct_race_results', 'points_scored', 'not_null', (SELECT count(*) FROM fct_race_results WHERE points_scored IS NULL)
UNION ALL
SELECT 'fct_driver_standings' AS model, 'standing_id' AS column_name, 'unique' AS "check",
       (SELECT count(*) FROM (SELECT standing_id FROM fct_driver_standings WHERE standing_id IS NOT NULL GROUP BY standing_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'fct_driver_standings', 'standing_id', 'not_null', (SELECT count(*) FROM fct_driver_standings WHERE standing_id IS NULL)
UNION ALL
SELECT 'fct_driver_standings', 'season_year', 'not_null', (SELECT count(*) FROM fct_driver_standings WHERE season_year IS NULL)
UNION ALL
SELECT 'fct_driver_standings', 'championship_position', 'not_null', (SELECT count(*) FROM fct_driver_standings WHERE championship_position IS NULL)
UNION ALL
SELECT 'fct_constructor_standings' AS model, 'standing_id' AS column_name, 'unique' AS "check",
       (SELECT count(*) FROM (SELECT standing_id FROM fct_constructor_standings WHERE standing_id IS NOT NULL GROUP BY standing_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'fct_constructor_standings', 'standing_id', 'not_null', (SELECT count(*) FROM fct_constructor_standings WHERE standing_id IS NULL)
UNION ALL
SELECT 'dim_drivers' AS model, 'driver_id' AS column_name, 'unique' AS "check",
       (SELECT count(*) FROM (SELECT driver_id FROM dim_drivers WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_drivers', 'driver_id', 'not_null', (SELECT count(*) FROM dim_drivers WHERE driver_id IS NULL)
UNION ALL
SELECT 'dim_drivers', 'total_wins', 'not_null', (SELECT count(*) FROM dim_drivers WHERE total_wins IS NULL)
UNION ALL
SELECT 'dim_drivers', 'total_races', 'not_null', (SELECT count(*) FROM dim_drivers WHERE total_races IS NULL)
UNION ALL
SELECT 'dim_constructors' AS model, 'constructor_id' AS column_name, 'unique' AS "check",
       (SELECT count(*) FROM (SELECT constructor_id FROM dim_constructors WHERE constructor_id IS NOT NULL GROUP BY constructor_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_constructors', 'constructor_id', 'not_null', (SELECT count(*) FROM dim_constructors WHERE constructor_id IS NULL)
UNION ALL
SELECT 'dim_circuits' AS model, 'circuit_id' AS column_name, 'unique' AS "check",
       (SELECT count(*) FROM (SELECT circuit_id FROM dim_circuits WHERE circuit_id IS NOT NULL GROUP BY circuit_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_circuits', 'circuit_id', 'not_null', (SELECT count(*) FROM dim_circuits WHERE circuit_id IS NULL)
UNION ALL
SELECT 'dim_circuits', 'circuit_name', 'not_null', (SELECT count(*) FROM dim_circuits WHERE circuit_name IS NULL)
)
