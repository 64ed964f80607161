SELECT model, column_name, "check", failures, failures = 0 AS passed FROM (
SELECT 'stg_circuits' AS model, 'circuit_id' AS column_name, 'unique' AS "check",
       (SELECT count(*) FROM (SELECT circuit_id FROM stg_circuits WHERE circuit_id IS NOT NULL GROUP BY circuit_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_circuits', 'circuit_id', 'not_null', (SELECT count(*) FROM stg_circuits WHERE circuit_id IS NULL)
UNION ALL
SELECT 'stg_circuits', 'circuit_name', 'not_null', (SELECT count(*) FROM stg_circuits WHERE circuit_name IS NULL)
UNION ALL
SELECT 'stg_circuits', 'country', 'not_null', (SELECT count(*) FROM stg_circuits WHERE country IS NULL)
UNION ALL
SELECT 'stg_constructors' AS model, 'constructor_id' AS column_name, 'unique' AS "check",
       (SELECT count(*) FROM (SELECT constructor_id FROM stg_constructors WHERE constructor_id IS NOT NULL GROUP BY constructor_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_constructors', 'constructor_id', 'not_null', (SELECT count(*) FROM stg_constructors WHERE constructor_id IS NULL)
UNION ALL
SELECT 'stg_constructors', 'constructor_name', 'not_null', (SELECT count(*) FROM stg_constructors WHERE constructor_name IS NULL)
UNION ALL
SELECT 'stg_drivers' AS model, 'driver_id' AS column_name, 'unique' AS "check",
       (SELECT count(*) FROM (SELECT driver_id FROM stg_drivers WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_drivers', 'driver_id', 'not_null', (SELECT count(*) FROM stg_drivers WHERE driver_id IS NULL)
UNION ALL
SELECT 'stg_drivers', 'full_name', 'not_null', (SELECT count(*) FROM stg_drivers WHERE full_name IS NULL)
UNION ALL
SELECT 'stg_drivers', 'nationality', 'not_null', (SELECT count(*) FROM stg_drivers WHERE nationality IS NULL)
UNION ALL
SELECT 'stg_races' AS model, 'race_id' AS column_name, 'unique' AS "check",
       (SELECT count(*) FROM (SELECT race_id FROM stg_races WHERE race_id IS NOT NULL GROUP BY race_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_races', 'race_id', 'not_null', (SELECT count(*) FROM stg_races WHERE race_id IS NULL)
UNION ALL
SELECT 'stg_races', 'season_year', 'not_null', (SELECT count(*) FROM stg_races WHERE season_year IS NULL)
UNION ALL
SELECT 'stg_races', 'circuit_id', 'not_null', (SELECT count(*) FROM stg_races WHERE circuit_id IS NULL)
UNION ALL
SELECT 'stg_results' AS model, 'result_id' AS column_name, 'unique' AS "check",
       (SELECT count(*) FROM (SELECT result_id FROM stg_results WHERE result_id IS NOT NULL GROUP BY result_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_results', 'result_id', 'not_null', (SELECT count(*) FROM stg_results WHERE result_id IS NULL)
UNION ALL
SELECT 'stg_results', 'race_id', 'not_null', (SELECT count(*) FROM stg_results WHERE race_id IS NULL)
UNION ALL
SELECT 'stg_results', 'driver_id', 'not_null', (SELECT count(*) FROM stg_results WHERE driver_id IS NULL)
UNION ALL
SELECT 'stg_results', 'constructor_id', 'not_null', (SELECT count(*) FROM stg_results WHERE constructor_id IS NULL)
UNION ALL
SELECT 'stg_results', 'race_id', 'relationships',
       (SELECT count(*) FROM stg_results x WHERE x.race_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_races p WHERE p.race_id = x.race_id))
UNION ALL
SELECT 'stg_results', 'driver_id', 'relationships',
       (SELECT count(*) FROM stg_results x WHERE x.driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_drivers p WHERE p.driver_id = x.driver_id))
UNION ALL
SELECT 'stg_results', 'constructor_id', 'relationships',
       (SELECT count(*) FROM stg_results x WHERE x.constructor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_constructors p WHERE p.constructor_id = x.constructor_id))
UNION ALL
SELECT 'stg_driver_standings' AS model, 'standing_id' AS column_name, 'unique' AS "check",
       (SELECT count(*) FROM (SELECT standing_id FROM stg_driver_standings WHERE standing_id IS NOT NULL GROUP BY standing_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_driver_standings', 'standing_id', 'not_null', (SELECT count(*) FROM stg_driver_standings WHERE standing_id IS NULL)
UNION ALL
SELECT 'stg_constructor_standings' AS model, 'standing_id' AS column_name, 'unique' AS "check",
       (SELECT count(*) FROM (SELECT standing_id FROM stg_constructor_standings WHERE standing_id IS NOT NULL GROUP BY standing_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_constructor_standings', 'standing_id', 'not_null', (SELECT count(*) FROM stg_constructor_standings WHERE standing_id IS NULL)
UNION ALL
SELECT 'stg_qualifying' AS model, 'qualify_id' AS column_name, 'unique' AS "check",
       (SELECT count(*) FROM (SELECT qualify_id FROM stg_qualifying WHERE qualify_id IS NOT NULL GROUP BY qualify_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_qualifying', 'qualify_id', 'not_null', (SELECT count(*) FROM stg_qualifying WHERE qualify_id IS NULL)
UNION ALL
SELECT 'stg_pit_stops', 'race_id', 'not_null', (SELECT count(*) FROM stg_pit_stops WHERE race_id IS NULL)
UNION ALL
SELECT 'stg_pit_stops', 'driver_id', 'not_null', (SELECT count(*) FROM stg_pit_stops WHERE driver_id IS NULL)
UNION ALL
SELECT 'stg_status' AS model, 'status_id' AS column_name, 'unique' AS "check",
       (SELECT count(*) FROM (SELECT status_id FROM stg_status WHERE status_id IS NOT NULL GROUP BY status_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_status', 'status_id', 'not_null', (SELECT count(*) FROM stg_status WHERE status_id IS NULL)
UNION ALL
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
