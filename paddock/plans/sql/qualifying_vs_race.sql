WITH q AS (
    SELECT race_id, driver_id, min(qualifying_position) AS quali FROM stg_qualifying
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL GROUP BY race_id, driver_id
), f AS (
    SELECT race_id, driver_id, min(finish_position) AS finish FROM stg_results
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL GROUP BY race_id, driver_id
)
SELECT q.driver_id, count(*) AS races, round(avg(quali), 2) AS avg_quali,
       round(avg(finish), 2) AS avg_finish, count(*) FILTER (WHERE finish < quali) AS ahead_of_grid
FROM q JOIN f ON q.race_id = f.race_id AND q.driver_id = f.driver_id
WHERE quali IS NOT NULL AND finish IS NOT NULL
GROUP BY q.driver_id
