WITH starts AS (
    SELECT driver_id, season_year, race_round, race_id, coalesce(bool_or(is_winner), false) AS won
    FROM fct_race_results
    WHERE driver_id IS NOT NULL AND season_year IS NOT NULL AND race_round IS NOT NULL
    GROUP BY driver_id, season_year, race_round, race_id
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY season_year, race_round, race_id)
              - row_number() OVER (PARTITION BY driver_id, won
                                   ORDER BY season_year, race_round, race_id) AS island,
           row_number() OVER (PARTITION BY driver_id ORDER BY season_year, race_round, race_id)
               AS start_no
    FROM starts
), streaks AS (
    SELECT driver_id, island, count(*) AS length, arg_min(race_id, start_no) AS first_race_id,
           arg_max(race_id, start_no) AS last_race_id, min(start_no) AS first_no
    FROM numbered WHERE won GROUP BY driver_id, island
)
SELECT driver_id, length AS longest_streak, first_race_id, last_race_id
FROM (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY length DESC, first_no) AS rn
      FROM streaks)
WHERE rn = 1
