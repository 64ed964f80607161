SELECT resultId AS result_id, CAST(nullif(fastestLapSpeed, '\N') AS DOUBLE) AS fastest_lap_speed_kph
FROM results
