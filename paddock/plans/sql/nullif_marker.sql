SELECT resultId AS result_id, nullif(position, '\N') AS position, nullif(time, '\N') AS time,
       nullif(milliseconds, '\N') AS milliseconds, nullif(fastestLap, '\N') AS fastestLap,
       nullif(rank, '\N') AS rank, nullif(fastestLapTime, '\N') AS fastestLapTime,
       nullif(fastestLapSpeed, '\N') AS fastestLapSpeed
FROM results
