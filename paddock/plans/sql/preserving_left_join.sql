SELECT b.circuit_id, b.circuit_name, coalesce(h.times_hosted, 0) AS times_hosted,
       h.first_race_year, h.last_race_year
FROM (SELECT DISTINCT circuit_id, circuit_name FROM stg_circuits) b
LEFT JOIN (SELECT circuit_id, count(DISTINCT race_id) AS times_hosted,
                  min(season_year) AS first_race_year, max(season_year) AS last_race_year
           FROM fct_race_results WHERE circuit_id IS NOT NULL GROUP BY circuit_id) h
  ON b.circuit_id = h.circuit_id
