SELECT circuit_id, driver_name, wins FROM (
    SELECT circuit_id, driver_name, count(*) AS wins,
           row_number() OVER (PARTITION BY circuit_id
                              ORDER BY count(*) DESC, driver_name ASC NULLS LAST) AS rn
    FROM fct_race_results WHERE is_winner AND circuit_id IS NOT NULL
    GROUP BY circuit_id, driver_name)
WHERE rn = 1
