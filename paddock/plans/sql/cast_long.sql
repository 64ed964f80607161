SELECT resultId AS result_id, CAST(nullif(position, '\N') AS BIGINT) AS position,
       CAST(nullif(milliseconds, '\N') AS BIGINT) AS milliseconds,
       CAST(nullif(fastestLap, '\N') AS BIGINT) AS fastestLap,
       CAST(nullif(rank, '\N') AS BIGINT) AS rank
FROM results
