SELECT raceId AS race_id, driverId AS driver_id, stop AS stop_number, lap AS lap_number,
       time AS stop_time_of_day, nullif(duration, '\N') AS stop_duration,
       nullif(milliseconds, 0) AS stop_milliseconds
FROM pit_stops
