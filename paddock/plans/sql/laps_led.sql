WITH years AS (
    SELECT raceId, min(year) AS year FROM (SELECT DISTINCT raceId, year FROM races)
    WHERE raceId IS NOT NULL GROUP BY raceId HAVING count(*) = 1 AND min(year) IS NOT NULL
)
SELECT l.driverId AS driver_id, y.year, count(DISTINCT (l.raceId, l.lap)) AS laps_led,
       count(DISTINCT l.raceId) AS races_led
FROM lap_times l JOIN years y ON l.raceId = y.raceId WHERE l.position = 1
GROUP BY l.driverId, y.year
