WITH rows AS (
    SELECT DISTINCT * FROM stg_qualifying WHERE race_id IS NOT NULL
), timed AS (
    SELECT qualify_id, race_id, driver_id, least(
        CASE WHEN regexp_full_match(q1_time, '[0-9]{1,9}:[0-9]{2}\.[0-9]{3}') THEN
            CAST(split_part(q1_time, ':', 1) AS BIGINT) * 60000
            + CAST(replace(split_part(q1_time, ':', 2), '.', '') AS BIGINT) END,
        CASE WHEN regexp_full_match(q2_time, '[0-9]{1,9}:[0-9]{2}\.[0-9]{3}') THEN
            CAST(split_part(q2_time, ':', 1) AS BIGINT) * 60000
            + CAST(replace(split_part(q2_time, ':', 2), '.', '') AS BIGINT) END,
        CASE WHEN regexp_full_match(q3_time, '[0-9]{1,9}:[0-9]{2}\.[0-9]{3}') THEN
            CAST(split_part(q3_time, ':', 1) AS BIGINT) * 60000
            + CAST(replace(split_part(q3_time, ':', 2), '.', '') AS BIGINT) END) AS best_ms
    FROM rows
), gaps AS (
    SELECT *, best_ms - min(best_ms) OVER (PARTITION BY race_id) AS gap_ms,
           min(best_ms) OVER (PARTITION BY race_id) AS pole_ms
    FROM timed WHERE best_ms IS NOT NULL
)
SELECT qualify_id, race_id, driver_id, best_ms, gap_ms,
       round(CAST(gap_ms AS DOUBLE) / nullif(pole_ms, 0) * 100, 3) AS gap_pct
FROM gaps
