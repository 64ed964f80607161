WITH rows AS (
    SELECT * FROM fct_race_results
    WHERE driver_id IS NOT NULL AND season_year IS NOT NULL AND race_round IS NOT NULL
), firsts AS (
    SELECT driver_id, race_id, season_year, race_round, race_name,
           CAST(date_diff('day', date_of_birth, race_date) AS INTEGER) AS age_days,
           row_number() OVER (PARTITION BY driver_id ORDER BY season_year, race_round, race_id,
                              race_name, date_of_birth, race_date) AS rn
    FROM rows WHERE is_winner
)
SELECT f.driver_id, f.race_id, f.season_year, f.race_name,
       (SELECT count(DISTINCT r.race_id) FROM rows r WHERE r.driver_id = f.driver_id
          AND (r.season_year, r.race_round, r.race_id) < (f.season_year, f.race_round, f.race_id)
       ) AS starts_before,
       f.age_days
FROM firsts f WHERE rn = 1
