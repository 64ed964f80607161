WITH rows AS (
    SELECT DISTINCT * FROM lap_times
    WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
      AND milliseconds IS NOT NULL
), elapsed AS (
    SELECT raceId, driverId, lap,
           CAST(sum(milliseconds) OVER (PARTITION BY raceId, driverId ORDER BY lap
                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS elapsed_ms
    FROM rows
)
SELECT raceId AS race_id, driverId AS driver_id, lap, elapsed_ms,
       elapsed_ms - min(elapsed_ms) OVER (PARTITION BY raceId, lap) AS gap_ms
FROM elapsed
