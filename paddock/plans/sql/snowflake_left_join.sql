SELECT r.result_id, r.race_id, c.circuit_id, c.circuit_name
FROM stg_results r
LEFT JOIN stg_races ra ON r.race_id = ra.race_id
LEFT JOIN stg_circuits c ON ra.circuit_id = c.circuit_id
