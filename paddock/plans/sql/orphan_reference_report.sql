SELECT 'races' AS child_table, 'circuitId' AS child_column, 'circuits' AS parent_table,
       count(*) FILTER (WHERE c.circuitId IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.circuitId) FILTER (WHERE c.circuitId IS NOT NULL AND p.k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.circuitId IS NULL) AS null_rows
FROM races c LEFT JOIN (SELECT DISTINCT circuitId AS k FROM circuits WHERE circuitId IS NOT NULL) p
  ON c.circuitId = p.k
UNION ALL
SELECT 'results' AS child_table, 'raceId' AS child_column, 'races' AS parent_table,
       count(*) FILTER (WHERE c.raceId IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.raceId) FILTER (WHERE c.raceId IS NOT NULL AND p.k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.raceId IS NULL) AS null_rows
FROM results c LEFT JOIN (SELECT DISTINCT raceId AS k FROM races WHERE raceId IS NOT NULL) p
  ON c.raceId = p.k
UNION ALL
SELECT 'results' AS child_table, 'driverId' AS child_column, 'drivers' AS parent_table,
       count(*) FILTER (WHERE c.driverId IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.driverId) FILTER (WHERE c.driverId IS NOT NULL AND p.k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.driverId IS NULL) AS null_rows
FROM results c LEFT JOIN (SELECT DISTINCT driverId AS k FROM drivers WHERE driverId IS NOT NULL) p
  ON c.driverId = p.k
UNION ALL
SELECT 'results' AS child_table, 'constructorId' AS child_column, 'constructors' AS parent_table,
       count(*) FILTER (WHERE c.constructorId IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.constructorId) FILTER (WHERE c.constructorId IS NOT NULL AND p.k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.constructorId IS NULL) AS null_rows
FROM results c LEFT JOIN (SELECT DISTINCT constructorId AS k FROM constructors WHERE constructorId IS NOT NULL) p
  ON c.constructorId = p.k
UNION ALL
SELECT 'results' AS child_table, 'statusId' AS child_column, 'statuses' AS parent_table,
       count(*) FILTER (WHERE c.statusId IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.statusId) FILTER (WHERE c.statusId IS NOT NULL AND p.k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.statusId IS NULL) AS null_rows
FROM results c LEFT JOIN (SELECT DISTINCT statusId AS k FROM statuses WHERE statusId IS NOT NULL) p
  ON c.statusId = p.k
UNION ALL
SELECT 'qualifying' AS child_table, 'raceId' AS child_column, 'races' AS parent_table,
       count(*) FILTER (WHERE c.raceId IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.raceId) FILTER (WHERE c.raceId IS NOT NULL AND p.k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.raceId IS NULL) AS null_rows
FROM qualifying c LEFT JOIN (SELECT DISTINCT raceId AS k FROM races WHERE raceId IS NOT NULL) p
  ON c.raceId = p.k
UNION ALL
SELECT 'qualifying' AS child_table, 'driverId' AS child_column, 'drivers' AS parent_table,
       count(*) FILTER (WHERE c.driverId IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.driverId) FILTER (WHERE c.driverId IS NOT NULL AND p.k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.driverId IS NULL) AS null_rows
FROM qualifying c LEFT JOIN (SELECT DISTINCT driverId AS k FROM drivers WHERE driverId IS NOT NULL) p
  ON c.driverId = p.k
UNION ALL
SELECT 'qualifying' AS child_table, 'constructorId' AS child_column, 'constructors' AS parent_table,
       count(*) FILTER (WHERE c.constructorId IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.constructorId) FILTER (WHERE c.constructorId IS NOT NULL AND p.k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.constructorId IS NULL) AS null_rows
FROM qualifying c LEFT JOIN (SELECT DISTINCT constructorId AS k FROM constructors WHERE constructorId IS NOT NULL) p
  ON c.constructorId = p.k
UNION ALL
SELECT 'driver_standings' AS child_table, 'raceId' AS child_column, 'races' AS parent_table,
       count(*) FILTER (WHERE c.raceId IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.raceId) FILTER (WHERE c.raceId IS NOT NULL AND p.k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.raceId IS NULL) AS null_rows
FROM driver_standings c LEFT JOIN (SELECT DISTINCT raceId AS k FROM races WHERE raceId IS NOT NULL) p
  ON c.raceId = p.k
UNION ALL
SELECT 'driver_standings' AS child_table, 'driverId' AS child_column, 'drivers' AS parent_table,
       count(*) FILTER (WHERE c.driverId IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.driverId) FILTER (WHERE c.driverId IS NOT NULL AND p.k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.driverId IS NULL) AS null_rows
FROM driver_standings c LEFT JOIN (SELECT DISTINCT driverId AS k FROM drivers WHERE driverId IS NOT NULL) p
  ON c.driverId = p.k
UNION ALL
SELECT 'constructor_standings' AS child_table, 'raceId' AS child_column, 'races' AS parent_table,
       count(*) FILTER (WHERE c.raceId IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.raceId) FILTER (WHERE c.raceId IS NOT NULL AND p.k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.raceId IS NULL) AS null_rows
FROM constructor_standings c LEFT JOIN (SELECT DISTINCT raceId AS k FROM races WHERE raceId IS NOT NULL) p
  ON c.raceId = p.k
UNION ALL
SELECT 'constructor_standings' AS child_table, 'constructorId' AS child_column, 'constructors' AS parent_table,
       count(*) FILTER (WHERE c.constructorId IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.constructorId) FILTER (WHERE c.constructorId IS NOT NULL AND p.k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.constructorId IS NULL) AS null_rows
FROM constructor_standings c LEFT JOIN (SELECT DISTINCT constructorId AS k FROM constructors WHERE constructorId IS NOT NULL) p
  ON c.constructorId = p.k
UNION ALL
SELECT 'constructor_results' AS child_table, 'raceId' AS child_column, 'races' AS parent_table,
       count(*) FILTER (WHERE c.raceId IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.raceId) FILTER (WHERE c.raceId IS NOT NULL AND p.k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.raceId IS NULL) AS null_rows
FROM constructor_results c LEFT JOIN (SELECT DISTINCT raceId AS k FROM races WHERE raceId IS NOT NULL) p
  ON c.raceId = p.k
UNION ALL
SELECT 'constructor_results' AS child_table, 'constructorId' AS child_column, 'constructors' AS parent_table,
       count(*) FILTER (WHERE c.constructorId IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.constructorId) FILTER (WHERE c.constructorId IS NOT NULL AND p.k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.constructorId IS NULL) AS null_rows
FROM constructor_results c LEFT JOIN (SELECT DISTINCT constructorId AS k FROM constructors WHERE constructorId IS NOT NULL) p
  ON c.constructorId = p.k
UNION ALL
SELECT 'pit_stops' AS child_table, 'raceId' AS child_column, 'races' AS parent_table,
       count(*) FILTER (WHERE c.raceId IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.raceId) FILTER (WHERE c.raceId IS NOT NULL AND p.k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.raceId IS NULL) AS null_rows
FROM pit_stops c LEFT JOIN (SELECT DISTINCT raceId AS k FROM races WHERE raceId IS NOT NULL) p
  ON c.raceId = p.k
UNION ALL
SELECT 'pit_stops' AS child_table, 'driverId' AS child_column, 'drivers' AS parent_table,
       count(*) FILTER (WHERE c.driverId IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.driverId) FILTER (WHERE c.driverId IS NOT NULL AND p.k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.driverId IS NULL) AS null_rows
FROM pit_stops c LEFT JOIN (SELECT DISTINCT driverId AS k FROM drivers WHERE driverId IS NOT NULL) p
  ON c.driverId = p.k
UNION ALL
SELECT 'lap_times' AS child_table, 'raceId' AS child_column, 'races' AS parent_table,
       count(*) FILTER (WHERE c.raceId IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.raceId) FILTER (WHERE c.raceId IS NOT NULL AND p.k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.raceId IS NULL) AS null_rows
FROM lap_times c LEFT JOIN (SELECT DISTINCT raceId AS k FROM races WHERE raceId IS NOT NULL) p
  ON c.raceId = p.k
UNION ALL
SELECT 'lap_times' AS child_table, 'driverId' AS child_column, 'drivers' AS parent_table,
       count(*) FILTER (WHERE c.driverId IS NOT NULL AND p.k IS NULL) AS orphan_rows,
       count(DISTINCT c.driverId) FILTER (WHERE c.driverId IS NOT NULL AND p.k IS NULL) AS orphan_values,
       count(*) FILTER (WHERE c.driverId IS NULL) AS null_rows
FROM lap_times c LEFT JOIN (SELECT DISTINCT driverId AS k FROM drivers WHERE driverId IS NOT NULL) p
  ON c.driverId = p.k
