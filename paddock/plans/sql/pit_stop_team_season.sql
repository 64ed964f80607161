WITH teams AS (
    SELECT race_id, driver_id, min(constructor_id) AS constructor_id FROM stg_results
    WHERE constructor_id IS NOT NULL GROUP BY race_id, driver_id
), seasons AS (
    SELECT race_id, min(season_year) AS season_year
    FROM (SELECT DISTINCT race_id, season_year FROM stg_races WHERE race_id IS NOT NULL)
    GROUP BY race_id HAVING count(*) = 1 AND min(season_year) IS NOT NULL
)
SELECT t.constructor_id, s.season_year, count(*) AS stops,
       count(p.stop_milliseconds) AS timed_stops, avg(p.stop_milliseconds) AS avg_ms,
       min(p.stop_milliseconds) AS min_ms,
       CAST(quantile_disc(p.stop_milliseconds, 0.5) AS BIGINT) AS median_ms
FROM (SELECT DISTINCT * FROM stg_pit_stops) p
JOIN teams t ON p.race_id = t.race_id AND p.driver_id = t.driver_id
JOIN seasons s ON p.race_id = s.race_id
GROUP BY t.constructor_id, s.season_year
