WITH leader_rows AS (
    SELECT raceId, lap, driverId FROM lap_times
    WHERE raceId IS NOT NULL AND lap IS NOT NULL AND driverId IS NOT NULL AND position = 1
), leaders AS (
    SELECT raceId, lap, min(driverId) AS leader FROM leader_rows GROUP BY raceId, lap
), changes AS (
    SELECT raceId, count(*) AS laps_with_leader,
           count(*) FILTER (WHERE changed) AS lead_changes
    FROM (SELECT raceId, coalesce(lag(leader) OVER (PARTITION BY raceId ORDER BY lap) <> leader,
                                  false) AS changed FROM leaders)
    GROUP BY raceId
)
SELECT c.raceId AS race_id, c.laps_with_leader, c.lead_changes,
       (SELECT count(DISTINCT driverId) FROM leader_rows l WHERE l.raceId = c.raceId)
           AS distinct_leaders
FROM changes c
