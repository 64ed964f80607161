SELECT standing_id, race_id, driver_id, championship_position, cumulative_points,
       points_gap_to_leader
FROM fct_driver_standings
