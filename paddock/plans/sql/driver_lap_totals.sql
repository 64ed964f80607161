SELECT driverId AS driver_id, count(*) AS laps, count(DISTINCT raceId) AS races,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, min(milliseconds) AS best_ms
FROM (SELECT DISTINCT * FROM lap_times WHERE driverId IS NOT NULL)
GROUP BY driverId
