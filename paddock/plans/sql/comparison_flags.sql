SELECT resultId AS result_id, positionOrder = 1 AS is_winner, positionOrder <= 3 AS is_podium,
       grid = 1 AS is_pole_position, points > 0 AS is_points_finish
FROM results
