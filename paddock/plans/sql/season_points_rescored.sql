WITH races AS (
    SELECT season_year, driver_id, race_id, min(finish_position) AS pos, max(driver_name) AS driver_name
    FROM fct_race_results WHERE driver_id IS NOT NULL AND season_year IS NOT NULL
    GROUP BY season_year, driver_id, race_id
), scored AS (
    SELECT season_year, driver_id, max(driver_name) AS driver_name, count(race_id) AS races,
           CAST(sum(CASE pos WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12 WHEN 5 THEN 10
                    WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2 WHEN 10 THEN 1 ELSE 0 END)
                AS BIGINT) AS rescored_points
    FROM races GROUP BY season_year, driver_id
), official AS (
    SELECT season_year, driver_id, championship_position FROM (
        SELECT *, row_number() OVER (PARTITION BY season_year, driver_id
                                     ORDER BY race_round DESC NULLS LAST, standing_id DESC NULLS LAST) AS rn
        FROM fct_driver_standings)
    WHERE rn = 1
)
SELECT s.season_year, s.driver_id, s.driver_name, s.races, s.rescored_points,
       rank() OVER (PARTITION BY s.season_year ORDER BY s.rescored_points DESC) AS rescored_position,
       o.championship_position AS official_position
FROM scored s LEFT JOIN official o ON o.season_year = s.season_year AND o.driver_id = s.driver_id
