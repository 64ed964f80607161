SELECT 'circuits' AS table_name,
       (SELECT count(*) FROM (SELECT circuitId FROM circuits WHERE circuitId IS NOT NULL GROUP BY circuitId HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM circuits WHERE circuitId IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT circuitId FROM circuits WHERE circuitId IS NOT NULL)) AS excess_rows,
       (SELECT count(*) FROM circuits) - (SELECT count(*) FROM (SELECT DISTINCT circuitId, circuitRef, name, location, country, lat, lng, alt, url FROM circuits)) AS repeat_rows,
       (SELECT count(*) FROM (SELECT circuitId FROM (SELECT DISTINCT circuitId, circuitRef, name, location, country, lat, lng, alt, url FROM circuits) WHERE circuitId IS NOT NULL GROUP BY circuitId HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'statuses' AS table_name,
       (SELECT count(*) FROM (SELECT statusId FROM statuses WHERE statusId IS NOT NULL GROUP BY statusId HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM statuses WHERE statusId IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT statusId FROM statuses WHERE statusId IS NOT NULL)) AS excess_rows,
       (SELECT count(*) FROM statuses) - (SELECT count(*) FROM (SELECT DISTINCT statusId, status FROM statuses)) AS repeat_rows,
       (SELECT count(*) FROM (SELECT statusId FROM (SELECT DISTINCT statusId, status FROM statuses) WHERE statusId IS NOT NULL GROUP BY statusId HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'drivers' AS table_name,
       (SELECT count(*) FROM (SELECT driverId FROM drivers WHERE driverId IS NOT NULL GROUP BY driverId HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM drivers WHERE driverId IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT driverId FROM drivers WHERE driverId IS NOT NULL)) AS excess_rows,
       (SELECT count(*) FROM drivers) - (SELECT count(*) FROM (SELECT DISTINCT driverId, driverRef, number, code, forename, surname, dob, nationality, url FROM drivers)) AS repeat_rows,
       (SELECT count(*) FROM (SELECT driverId FROM (SELECT DISTINCT driverId, driverRef, number, code, forename, surname, dob, nationality, url FROM drivers) WHERE driverId IS NOT NULL GROUP BY driverId HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'constructors' AS table_name,
       (SELECT count(*) FROM (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL GROUP BY constructorId HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM constructors WHERE constructorId IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT constructorId FROM constructors WHERE constructorId IS NOT NULL)) AS excess_rows,
       (SELECT count(*) FROM constructors) - (SELECT count(*) FROM (SELECT DISTINCT constructorId, constructorRef, name, nationality, url FROM constructors)) AS repeat_rows,
       (SELECT count(*) FROM (SELECT constructorId FROM (SELECT DISTINCT constructorId, constructorRef, name, nationality, url FROM constructors) WHERE constructorId IS NOT NULL GROUP BY constructorId HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'races' AS table_name,
       (SELECT count(*) FROM (SELECT raceId FROM races WHERE raceId IS NOT NULL GROUP BY raceId HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM races WHERE raceId IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT raceId FROM races WHERE raceId IS NOT NULL)) AS excess_rows,
       (SELECT count(*) FROM races) - (SELECT count(*) FROM (SELECT DISTINCT raceId, year, round, circuitId, name, date, time, url, fp1_date, fp1_time, fp2_date, fp2_time, fp3_date, fp3_time, quali_date, quali_time, sprint_date, sprint_time FROM races)) AS repeat_rows,
       (SELECT count(*) FROM (SELECT raceId FROM (SELECT DISTINCT raceId, year, round, circuitId, name, date, time, url, fp1_date, fp1_time, fp2_date, fp2_time, fp3_date, fp3_time, quali_date, quali_time, sprint_date, sprint_time FROM races) WHERE raceId IS NOT NULL GROUP BY raceId HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'results' AS table_name,
       (SELECT count(*) FROM (SELECT resultId FROM results WHERE resultId IS NOT NULL GROUP BY resultId HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM results WHERE resultId IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT resultId FROM results WHERE resultId IS NOT NULL)) AS excess_rows,
       (SELECT count(*) FROM results) - (SELECT count(*) FROM (SELECT DISTINCT resultId, raceId, driverId, constructorId, number, grid, position, positionText, positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed, statusId FROM results)) AS repeat_rows,
       (SELECT count(*) FROM (SELECT resultId FROM (SELECT DISTINCT resultId, raceId, driverId, constructorId, number, grid, position, positionText, positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed, statusId FROM results) WHERE resultId IS NOT NULL GROUP BY resultId HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'driver_standings' AS table_name,
       (SELECT count(*) FROM (SELECT driverStandingsId FROM driver_standings WHERE driverStandingsId IS NOT NULL GROUP BY driverStandingsId HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM driver_standings WHERE driverStandingsId IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT driverStandingsId FROM driver_standings WHERE driverStandingsId IS NOT NULL)) AS excess_rows,
       (SELECT count(*) FROM driver_standings) - (SELECT count(*) FROM (SELECT DISTINCT driverStandingsId, raceId, driverId, points, position, positionText, wins FROM driver_standings)) AS repeat_rows,
       (SELECT count(*) FROM (SELECT driverStandingsId FROM (SELECT DISTINCT driverStandingsId, raceId, driverId, points, position, positionText, wins FROM driver_standings) WHERE driverStandingsId IS NOT NULL GROUP BY driverStandingsId HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'constructor_standings' AS table_name,
       (SELECT count(*) FROM (SELECT constructorStandingsId FROM constructor_standings WHERE constructorStandingsId IS NOT NULL GROUP BY constructorStandingsId HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM constructor_standings WHERE constructorStandingsId IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT constructorStandingsId FROM constructor_standings WHERE constructorStandingsId IS NOT NULL)) AS excess_rows,
       (SELECT count(*) FROM constructor_standings) - (SELECT count(*) FROM (SELECT DISTINCT constructorStandingsId, raceId, constructorId, points, position, positionText, wins FROM constructor_standings)) AS repeat_rows,
       (SELECT count(*) FROM (SELECT constructorStandingsId FROM (SELECT DISTINCT constructorStandingsId, raceId, constructorId, points, position, positionText, wins FROM constructor_standings) WHERE constructorStandingsId IS NOT NULL GROUP BY constructorStandingsId HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'constructor_results' AS table_name,
       (SELECT count(*) FROM (SELECT constructorResultsId FROM constructor_results WHERE constructorResultsId IS NOT NULL GROUP BY constructorResultsId HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM constructor_results WHERE constructorResultsId IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT constructorResultsId FROM constructor_results WHERE constructorResultsId IS NOT NULL)) AS excess_rows,
       (SELECT count(*) FROM constructor_results) - (SELECT count(*) FROM (SELECT DISTINCT constructorResultsId, raceId, constructorId, points, status FROM constructor_results)) AS repeat_rows,
       (SELECT count(*) FROM (SELECT constructorResultsId FROM (SELECT DISTINCT constructorResultsId, raceId, constructorId, points, status FROM constructor_results) WHERE constructorResultsId IS NOT NULL GROUP BY constructorResultsId HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'qualifying' AS table_name,
       (SELECT count(*) FROM (SELECT qualifyId FROM qualifying WHERE qualifyId IS NOT NULL GROUP BY qualifyId HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM qualifying WHERE qualifyId IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT qualifyId FROM qualifying WHERE qualifyId IS NOT NULL)) AS excess_rows,
       (SELECT count(*) FROM qualifying) - (SELECT count(*) FROM (SELECT DISTINCT qualifyId, raceId, driverId, constructorId, number, position, q1, q2, q3 FROM qualifying)) AS repeat_rows,
       (SELECT count(*) FROM (SELECT qualifyId FROM (SELECT DISTINCT qualifyId, raceId, driverId, constructorId, number, position, q1, q2, q3 FROM qualifying) WHERE qualifyId IS NOT NULL GROUP BY qualifyId HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'pit_stops' AS table_name,
       (SELECT count(*) FROM (SELECT raceId, driverId, stop FROM pit_stops WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL GROUP BY raceId, driverId, stop HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM pit_stops WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, stop FROM pit_stops WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL)) AS excess_rows,
       (SELECT count(*) FROM pit_stops) - (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, stop, lap, time, duration, milliseconds FROM pit_stops)) AS repeat_rows,
       (SELECT count(*) FROM (SELECT raceId, driverId, stop FROM (SELECT DISTINCT raceId, driverId, stop, lap, time, duration, milliseconds FROM pit_stops) WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL GROUP BY raceId, driverId, stop HAVING count(*) > 1)) AS conflicting_keys
UNION ALL
SELECT 'lap_times' AS table_name,
       (SELECT count(*) FROM (SELECT raceId, driverId, lap FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL GROUP BY raceId, driverId, lap HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT count(*) FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, lap FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL)) AS excess_rows,
       (SELECT count(*) FROM lap_times) - (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, lap, position, time, milliseconds FROM lap_times)) AS repeat_rows,
       (SELECT count(*) FROM (SELECT raceId, driverId, lap FROM (SELECT DISTINCT raceId, driverId, lap, position, time, milliseconds FROM lap_times) WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL GROUP BY raceId, driverId, lap HAVING count(*) > 1)) AS conflicting_keys
