SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, statusId AS status_id, grid AS grid_position,
       CAST(nullif(position, '\N') AS BIGINT) AS finish_position, positionText AS position_text,
       positionOrder AS position_order, points AS points_scored, laps AS laps_completed,
       nullif(time, '\N') AS finish_time,
       CAST(nullif(milliseconds, '\N') AS BIGINT) AS finish_milliseconds,
       CAST(nullif(fastestLap, '\N') AS BIGINT) AS fastest_lap_number,
       CAST(nullif(rank, '\N') AS BIGINT) AS fastest_lap_rank,
       nullif(fastestLapTime, '\N') AS fastest_lap_time,
       CAST(nullif(fastestLapSpeed, '\N') AS DOUBLE) AS fastest_lap_speed_kph,
       positionOrder = 1 AS is_winner, positionOrder <= 3 AS is_podium,
       grid = 1 AS is_pole_position, points > 0 AS is_points_finish,
       nullif(position, '\N') IS NULL AS is_dnf
FROM results
