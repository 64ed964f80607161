WITH one_race AS (
    SELECT raceId, any_value(year) AS year, any_value(round) AS round
    FROM (SELECT DISTINCT * FROM races WHERE raceId IS NOT NULL)
    GROUP BY raceId HAVING count(*) = 1
), per_result AS (
    SELECT resultId, raceId, driverId, coalesce(max(points), 0.0) AS points,
           bool_or(positionOrder = 1) AS won
    FROM (SELECT DISTINCT * FROM results) GROUP BY resultId, raceId, driverId
), scored AS (
    SELECT p.*, r.year, r.round FROM per_result p JOIN one_race r ON p.raceId = r.raceId
), standings AS (
    SELECT s.*, r.year, r.round FROM (SELECT DISTINCT * FROM driver_standings) s
    LEFT JOIN one_race r ON s.raceId = r.raceId
), totals AS (
    SELECT s.*,
           CASE WHEN s.year IS NOT NULL AND s.driverId IS NOT NULL THEN coalesce((
               SELECT sum(x.points) FROM scored x WHERE x.driverId = s.driverId
                 AND x.year = s.year AND x.round <= s.round), 0.0) END AS results_points,
           CASE WHEN s.year IS NOT NULL AND s.driverId IS NOT NULL THEN (
               SELECT count(*) FILTER (WHERE x.won) FROM scored x WHERE x.driverId = s.driverId
                 AND x.year = s.year AND x.round <= s.round) END AS results_wins
    FROM standings s
)
SELECT driverStandingsId AS standing_id, raceId AS race_id, driverId AS driver_id,
       points AS standing_points, results_points, wins AS standing_wins, results_wins
FROM totals
WHERE points IS DISTINCT FROM results_points OR wins IS DISTINCT FROM results_wins
   OR points IS NULL OR results_points IS NULL OR wins IS NULL OR results_wins IS NULL
