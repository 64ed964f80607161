SELECT circuit_id, min(circuit_name) AS circuit_name, count(*) AS samples,
       avg(fastest_lap_speed_kph) AS avg_speed_kph, max(fastest_lap_speed_kph) AS max_speed_kph,
       CAST(rank() OVER (ORDER BY avg(fastest_lap_speed_kph) DESC) AS INTEGER) AS speed_rank
FROM fct_race_results
WHERE circuit_id IS NOT NULL AND fastest_lap_speed_kph IS NOT NULL GROUP BY circuit_id
