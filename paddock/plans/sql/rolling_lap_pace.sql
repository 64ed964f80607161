WITH rows AS (
    SELECT DISTINCT * FROM lap_times
    WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
      AND milliseconds IS NOT NULL
)
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds,
       count(*) OVER w AS laps_in_window, avg(milliseconds) OVER w AS rolling_avg_ms
FROM rows
WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
