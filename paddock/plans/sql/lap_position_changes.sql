WITH rows AS (
    SELECT DISTINCT * FROM lap_times
    WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL AND position IS NOT NULL
), steps AS (
    SELECT r.*, p.position - r.position AS delta
    FROM rows r LEFT JOIN rows p
      ON p.raceId = r.raceId AND p.driverId = r.driverId AND p.lap = r.lap - 1
)
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps,
       arg_min(position, lap) AS start_position, arg_max(position, lap) AS end_position,
       CAST(coalesce(sum(delta) FILTER (WHERE delta > 0), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(-delta) FILTER (WHERE delta < 0), 0) AS BIGINT) AS places_lost
FROM steps GROUP BY raceId, driverId
