SELECT r.constructor_id, s.season_year, list_sort(list(DISTINCT r.driver_id)) AS driver_ids,
       count(DISTINCT r.driver_id) AS drivers
FROM stg_results r JOIN (SELECT DISTINCT race_id, season_year FROM stg_races) s
  ON r.race_id = s.race_id
WHERE r.constructor_id IS NOT NULL AND r.driver_id IS NOT NULL
GROUP BY r.constructor_id, s.season_year
