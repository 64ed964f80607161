SELECT raceId, driverId, stop, nullif(milliseconds, 0) AS milliseconds FROM pit_stops
