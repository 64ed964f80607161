WITH rows AS (
    SELECT race_id,
        CASE WHEN regexp_full_match(q1_time, '[0-9]{1,9}:[0-9]{2}\.[0-9]{3}') THEN
            CAST(split_part(q1_time, ':', 1) AS BIGINT) * 60000
            + CAST(replace(split_part(q1_time, ':', 2), '.', '') AS BIGINT) END AS q1,
        CASE WHEN regexp_full_match(q2_time, '[0-9]{1,9}:[0-9]{2}\.[0-9]{3}') THEN
            CAST(split_part(q2_time, ':', 1) AS BIGINT) * 60000
            + CAST(replace(split_part(q2_time, ':', 2), '.', '') AS BIGINT) END AS q2,
        CASE WHEN regexp_full_match(q3_time, '[0-9]{1,9}:[0-9]{2}\.[0-9]{3}') THEN
            CAST(split_part(q3_time, ':', 1) AS BIGINT) * 60000
            + CAST(replace(split_part(q3_time, ':', 2), '.', '') AS BIGINT) END AS q3
    FROM (SELECT DISTINCT * FROM stg_qualifying WHERE race_id IS NOT NULL)
)
SELECT race_id, count(*) AS entrants, count(q1) AS with_q1, count(q2) AS with_q2,
       count(q3) AS with_q3, avg(q1 - q2) AS q1_to_q2_gain_ms, avg(q2 - q3) AS q2_to_q3_gain_ms
FROM rows GROUP BY race_id
