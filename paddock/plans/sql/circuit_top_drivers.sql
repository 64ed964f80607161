SELECT circuit_id, circuit_rank, driver_id, driver_name, wins FROM (
    SELECT circuit_id, driver_id, min(driver_name) AS driver_name, count(*) AS wins,
           CAST(row_number() OVER (PARTITION BY circuit_id ORDER BY count(*) DESC, driver_id)
                AS INTEGER) AS circuit_rank
    FROM fct_race_results
    WHERE is_winner AND circuit_id IS NOT NULL AND driver_id IS NOT NULL
    GROUP BY circuit_id, driver_id)
WHERE circuit_rank <= 3
