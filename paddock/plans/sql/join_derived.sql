WITH hosted AS (
    SELECT circuit_id, count(DISTINCT race_id) AS times_hosted FROM fct_race_results
    WHERE circuit_id IS NOT NULL GROUP BY circuit_id
), top AS (
    SELECT circuit_id, driver_name, wins FROM (
        SELECT circuit_id, driver_name, count(*) AS wins,
               row_number() OVER (PARTITION BY circuit_id
                                  ORDER BY count(*) DESC, driver_name ASC NULLS LAST) AS rn
        FROM fct_race_results WHERE is_winner AND circuit_id IS NOT NULL
        GROUP BY circuit_id, driver_name)
    WHERE rn = 1
)
SELECT b.circuit_id, b.circuit_name, coalesce(h.times_hosted, 0) AS times_hosted,
       t.driver_name, t.wins
FROM (SELECT DISTINCT circuit_id, circuit_name FROM stg_circuits) b
LEFT JOIN hosted h ON b.circuit_id = h.circuit_id
LEFT JOIN top t ON b.circuit_id = t.circuit_id
