SELECT r.result_id, r.race_id, r.driver_id, r.constructor_id, ra.season_year, ra.race_round,
       ra.race_name, ra.race_date, c.circuit_id, c.circuit_name, c.city AS circuit_city,
       c.country AS circuit_country, c.latitude, c.longitude, d.full_name AS driver_name,
       d.driver_code, d.nationality AS driver_nationality, d.date_of_birth,
       k.constructor_name, k.constructor_nationality, r.grid_position, r.finish_position,
       r.position_text, r.points_scored, r.laps_completed, r.finish_time,
       s.status_description AS finish_status, r.fastest_lap_time, r.fastest_lap_speed_kph,
       r.fastest_lap_rank, r.is_winner, r.is_podium, r.is_pole_position, r.is_points_finish,
       r.is_dnf,
       CASE WHEN ra.season_year BETWEEN 1950 AND 1966 THEN '1950s–60s Pre-Wing Era'
            WHEN ra.season_year BETWEEN 1967 AND 1979 THEN '1967–79 Cosworth Era'
            WHEN ra.season_year BETWEEN 1980 AND 1988 THEN '1980s Turbo Era'
            WHEN ra.season_year BETWEEN 1989 AND 1994 THEN '1989–94 Active Car Era'
            WHEN ra.season_year BETWEEN 1995 AND 2004 THEN '1995–04 Schumacher Era'
            WHEN ra.season_year BETWEEN 2005 AND 2013 THEN '2005–13 Aero War Era'
            WHEN ra.season_year BETWEEN 2014 AND 2021 THEN '2014–21 Hybrid Era'
            WHEN ra.season_year >= 2022 THEN '2022+ Ground Effect Era' END AS season_era
FROM stg_results r
LEFT JOIN stg_races ra ON r.race_id = ra.race_id
LEFT JOIN stg_circuits c ON ra.circuit_id = c.circuit_id
LEFT JOIN stg_drivers d ON r.driver_id = d.driver_id
LEFT JOIN stg_constructors k ON r.constructor_id = k.constructor_id
LEFT JOIN stg_status s ON r.status_id = s.status_id
