SELECT constructor_nationality, count(*) AS teams,
       count(*) FILTER (WHERE total_wins > 0) AS winning_teams,
       CAST(sum(total_wins) AS BIGINT) AS total_wins, round(sum(total_points), 1) AS total_points
FROM dim_constructors GROUP BY constructor_nationality
