WITH reported AS (
    SELECT DISTINCT * FROM results
    WHERE nullif(fastestLapTime, '\N') IS NOT NULL AND nullif(fastestLap, '\N') IS NOT NULL
), best AS (
    SELECT raceId, driverId, min(milliseconds) AS best_ms,
           arg_min(lap, (milliseconds, lap)) AS best_lap
    FROM lap_times WHERE milliseconds IS NOT NULL GROUP BY raceId, driverId
), checked AS (
    SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id,
           CASE WHEN regexp_full_match(fastestLapTime, '[0-9]{1,9}:[0-9]{2}\.[0-9]{3}') THEN
               CAST(split_part(fastestLapTime, ':', 1) AS BIGINT) * 60000
               + CAST(replace(split_part(fastestLapTime, ':', 2), '.', '') AS BIGINT)
           END AS reported_ms,
           CAST(fastestLap AS BIGINT) AS reported_lap, b.best_ms, b.best_lap
    FROM reported r LEFT JOIN best b ON r.raceId = b.raceId AND r.driverId = b.driverId
)
SELECT *, CASE WHEN best_ms IS NULL THEN 'no laps'
               WHEN reported_ms IS DISTINCT FROM best_ms THEN 'time'
               WHEN reported_lap IS DISTINCT FROM best_lap THEN 'lap' END AS issue
FROM checked
WHERE best_ms IS NULL OR reported_ms IS DISTINCT FROM best_ms
   OR reported_lap IS DISTINCT FROM best_lap
