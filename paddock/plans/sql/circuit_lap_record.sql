WITH one_race AS (
    SELECT raceId, any_value(circuitId) AS circuitId, any_value(year) AS year,
           any_value(round) AS round
    FROM (SELECT DISTINCT * FROM races WHERE raceId IS NOT NULL)
    GROUP BY raceId HAVING count(*) = 1
), laps AS (
    SELECT l.*, r.circuitId, r.year, r.round FROM lap_times l JOIN one_race r ON l.raceId = r.raceId
    WHERE l.milliseconds IS NOT NULL AND r.circuitId IS NOT NULL
)
SELECT circuitId AS circuit_id, milliseconds AS record_ms, driverId AS driver_id,
       raceId AS race_id, lap, year FROM (
    SELECT *, row_number() OVER (PARTITION BY circuitId ORDER BY milliseconds, year, round,
                                 raceId, driverId, lap) AS rn FROM laps)
WHERE rn = 1
