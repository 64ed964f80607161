WITH rows AS (
    SELECT DISTINCT * FROM lap_times
    WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
      AND milliseconds IS NOT NULL
), medians AS (
    SELECT raceId, driverId, quantile_disc(milliseconds, 0.5) AS median_ms FROM rows
    GROUP BY raceId, driverId
)
SELECT r.raceId AS race_id, r.driverId AS driver_id, count(*) AS timed_laps,
       any_value(m.median_ms) AS median_ms,
       count(*) FILTER (WHERE r.milliseconds > m.median_ms * 1.5) AS slow_laps,
       max(r.milliseconds) AS slowest_ms
FROM rows r JOIN medians m ON r.raceId = m.raceId AND r.driverId = m.driverId
GROUP BY r.raceId, r.driverId
