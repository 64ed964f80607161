WITH rows AS (
    SELECT DISTINCT * FROM lap_times
    WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
      AND milliseconds IS NOT NULL AND lap <> 1
)
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps_used,
       avg(milliseconds) AS mean_ms, stddev_samp(milliseconds) AS stddev_ms,
       min(milliseconds) AS best_ms
FROM rows r
WHERE NOT EXISTS (SELECT 1 FROM pit_stops p WHERE p.raceId = r.raceId
                  AND p.driverId = r.driverId AND p.lap = r.lap)
GROUP BY raceId, driverId
