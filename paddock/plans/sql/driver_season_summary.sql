WITH stats AS (
    SELECT driver_id, season_year, count(DISTINCT race_id) AS starts,
           count(*) FILTER (WHERE is_winner) AS wins, count(*) FILTER (WHERE is_podium) AS podiums,
           count(*) FILTER (WHERE is_dnf) AS dnfs, coalesce(sum(points_scored), 0.0) AS points,
           min(finish_position) AS best_finish
    FROM fct_race_results WHERE driver_id IS NOT NULL AND season_year IS NOT NULL
    GROUP BY driver_id, season_year
), final AS (
    SELECT driver_id, season_year, championship_position AS final_position,
           row_number() OVER (PARTITION BY driver_id, season_year
                              ORDER BY race_round DESC NULLS LAST, standing_id DESC) AS rn
    FROM fct_driver_standings WHERE driver_id IS NOT NULL AND season_year IS NOT NULL
)
SELECT s.driver_id, s.season_year, s.starts, s.wins, s.podiums, s.dnfs, s.points, s.best_finish,
       f.final_position
FROM stats s LEFT JOIN final f
  ON s.driver_id = f.driver_id AND s.season_year = f.season_year AND f.rn = 1
