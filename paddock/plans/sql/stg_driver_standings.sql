SELECT driverStandingsId AS standing_id, raceId AS race_id, driverId AS driver_id,
       points AS cumulative_points, position AS championship_position,
       positionText AS position_text, wins AS cumulative_wins
FROM driver_standings
