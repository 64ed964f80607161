WITH one_race AS (
    SELECT raceId, any_value(year) AS year, any_value(round) AS round
    FROM (SELECT DISTINCT * FROM races WHERE raceId IS NOT NULL)
    GROUP BY raceId HAVING count(*) = 1
), scored AS (
    SELECT c.constructorId, coalesce(c.points, 0.0) AS points, r.year, r.round
    FROM (SELECT DISTINCT * FROM constructor_results) c JOIN one_race r ON c.raceId = r.raceId
), standings AS (
    SELECT s.*, r.year, r.round FROM (SELECT DISTINCT * FROM constructor_standings) s
    LEFT JOIN one_race r ON s.raceId = r.raceId
), totals AS (
    SELECT s.*,
           CASE WHEN s.year IS NOT NULL AND s.constructorId IS NOT NULL THEN coalesce((
               SELECT sum(x.points) FROM scored x WHERE x.constructorId = s.constructorId
                 AND x.year = s.year AND x.round <= s.round), 0.0) END AS results_points
    FROM standings s
)
SELECT constructorStandingsId AS standing_id, raceId AS race_id, constructorId AS constructor_id,
       points AS standing_points, results_points
FROM totals
WHERE points IS DISTINCT FROM results_points OR points IS NULL OR results_points IS NULL
