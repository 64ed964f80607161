SELECT raceId AS race_id, min(milliseconds) AS best_ms,
       arg_min(driverId, (milliseconds, driverId, lap)) AS driver_id,
       arg_min(lap, (milliseconds, driverId, lap)) AS lap,
       count(DISTINCT (driverId, lap)) AS laps_timed
FROM lap_times WHERE raceId IS NOT NULL AND milliseconds IS NOT NULL GROUP BY raceId
