WITH season AS (
    SELECT DISTINCT * FROM fct_constructor_standings WHERE season_year = 2024
), last_race AS (
    SELECT race_id FROM season ORDER BY race_round DESC NULLS LAST, race_id DESC NULLS LAST
    LIMIT 1
), best AS (
    SELECT constructor_id, pos, pts FROM (
        SELECT constructor_id, championship_position AS pos, cumulative_points AS pts,
               row_number() OVER (PARTITION BY constructor_id ORDER BY championship_position ASC
                                  NULLS LAST, cumulative_points DESC NULLS LAST) AS rn
        FROM season WHERE race_id IS NOT DISTINCT FROM (SELECT race_id FROM last_race)
          AND constructor_id IS NOT NULL)
    WHERE rn = 1
), top AS (
    SELECT constructor_id, CAST(row_number() OVER (ORDER BY pos ASC NULLS LAST, pts DESC NULLS LAST,
                                              constructor_id) AS INTEGER) AS final_rank
    FROM best ORDER BY pos ASC NULLS LAST, pts DESC NULLS LAST, constructor_id LIMIT 5
)
SELECT t.final_rank, s.constructor_id, s.constructor_name, s.race_id, s.race_round, s.cumulative_points,
       s.championship_position
FROM season s JOIN top t ON s.constructor_id = t.constructor_id
