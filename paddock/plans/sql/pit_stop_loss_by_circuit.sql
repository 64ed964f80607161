WITH rows AS (
    SELECT DISTINCT * FROM lap_times
    WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
      AND milliseconds IS NOT NULL
), medians AS (
    SELECT raceId, driverId, quantile_disc(milliseconds, 0.5) AS median_ms FROM rows
    GROUP BY raceId, driverId
), one_race AS (
    SELECT raceId, any_value(circuitId) AS circuitId
    FROM (SELECT DISTINCT * FROM races WHERE raceId IS NOT NULL)
    GROUP BY raceId HAVING count(*) = 1
), stops AS (
    SELECT DISTINCT raceId, driverId, stop, lap FROM pit_stops
    WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
), measured AS (
    SELECT o.circuitId, i.milliseconds + x.milliseconds - 2 * m.median_ms AS loss_ms
    FROM stops s
    JOIN rows i ON i.raceId = s.raceId AND i.driverId = s.driverId AND i.lap = s.lap
    JOIN rows x ON x.raceId = s.raceId AND x.driverId = s.driverId AND x.lap = s.lap + 1
    JOIN medians m ON m.raceId = s.raceId AND m.driverId = s.driverId
    JOIN one_race o ON o.raceId = s.raceId
    WHERE o.circuitId IS NOT NULL
)
SELECT circuitId AS circuit_id, count(*) AS stops_measured, avg(loss_ms) AS avg_loss_ms,
       min(loss_ms) AS min_loss_ms, max(loss_ms) AS max_loss_ms
FROM measured GROUP BY circuitId
