WITH placed AS (
    SELECT race_id, position_order, driver_id, finish_milliseconds,
           row_number() OVER (PARTITION BY race_id, position_order
                              ORDER BY finish_milliseconds ASC NULLS LAST,
                                       driver_id ASC NULLS LAST) AS rn
    FROM stg_results WHERE race_id IS NOT NULL AND position_order IN (1, 2)
)
SELECT w.race_id, w.driver_id AS winner_driver_id, r.driver_id AS runner_up_driver_id,
       r.finish_milliseconds - w.finish_milliseconds AS margin_ms
FROM placed w JOIN placed r ON w.race_id = r.race_id
WHERE w.position_order = 1 AND w.rn = 1 AND r.position_order = 2 AND r.rn = 1
  AND w.finish_milliseconds IS NOT NULL AND r.finish_milliseconds IS NOT NULL
