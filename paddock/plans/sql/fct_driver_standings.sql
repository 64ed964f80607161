SELECT s.standing_id, s.race_id, s.driver_id, ra.season_year, ra.race_round, ra.race_name,
       ra.race_date, d.full_name AS driver_name, d.driver_code,
       d.nationality AS driver_nationality, s.cumulative_points, s.championship_position,
       s.cumulative_wins,
       first_value(s.cumulative_points) OVER (
           PARTITION BY s.race_id
           ORDER BY s.championship_position ASC NULLS FIRST, s.standing_id ASC,
                    s.cumulative_points ASC NULLS FIRST) - s.cumulative_points
           AS points_gap_to_leader
FROM stg_driver_standings s
LEFT JOIN stg_races ra ON s.race_id = ra.race_id
LEFT JOIN stg_drivers d ON s.driver_id = d.driver_id
