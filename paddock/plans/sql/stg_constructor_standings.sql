SELECT constructorStandingsId AS standing_id, raceId AS race_id, constructorId AS constructor_id,
       points AS cumulative_points, position AS championship_position,
       positionText AS position_text, wins AS cumulative_wins
FROM constructor_standings
