WITH rows AS (
    SELECT DISTINCT * FROM driver_standings
    WHERE raceId IS NOT NULL AND position IS NOT NULL AND points IS NOT NULL
)
SELECT r.driverStandingsId AS standing_id, r.raceId AS race_id, r.driverId AS driver_id,
       r.position, r.points,
       (SELECT count(*) FROM rows o WHERE o.raceId = r.raceId AND o.position < r.position
          AND o.points < r.points) AS out_ranked,
       (SELECT count(*) FROM rows o WHERE o.raceId = r.raceId AND o.position = r.position) - 1
           AS same_position
FROM rows r
WHERE out_ranked > 0 OR same_position > 0
