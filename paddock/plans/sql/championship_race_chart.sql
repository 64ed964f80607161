WITH season AS (
    SELECT DISTINCT * FROM fct_driver_standings WHERE season_year = 2024
), last_race AS (
    SELECT race_id FROM season ORDER BY race_round DESC NULLS LAST, race_id DESC NULLS LAST
    LIMIT 1
), best AS (
    SELECT driver_id, pos, pts FROM (
        SELECT driver_id, championship_position AS pos, cumulative_points AS pts,
               row_number() OVER (PARTITION BY driver_id ORDER BY championship_position ASC
                                  NULLS LAST, cumulative_points DESC NULLS LAST) AS rn
        FROM season WHERE race_id IS NOT DISTINCT FROM (SELECT race_id FROM last_race)
          AND driver_id IS NOT NULL)
    WHERE rn = 1
), top AS (
    SELECT driver_id, CAST(row_number() OVER (ORDER BY pos ASC NULLS LAST, pts DESC NULLS LAST,
                                              driver_id) AS INTEGER) AS final_rank
    FROM best ORDER BY pos ASC NULLS LAST, pts DESC NULLS LAST, driver_id LIMIT 5
)
SELECT t.final_rank, s.driver_id, s.driver_name, s.race_id, s.race_round, s.cumulative_points,
       s.championship_position
FROM season s JOIN top t ON s.driver_id = t.driver_id
