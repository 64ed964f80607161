WITH wins AS (
    SELECT DISTINCT * FROM fct_race_results
    WHERE is_winner AND race_date IS NOT NULL AND date_of_birth IS NOT NULL
), aged AS (
    SELECT result_id, race_id, driver_id, driver_name,
           CAST(date_diff('day', date_of_birth, race_date) AS INTEGER) AS age_days FROM wins
), ranked AS (
    SELECT 'youngest' AS kind,
           CAST(row_number() OVER (ORDER BY age_days ASC, result_id ASC NULLS LAST,
                race_id ASC NULLS LAST, driver_id ASC NULLS LAST, driver_name ASC NULLS LAST)
                AS INTEGER) AS record_rank, * FROM aged
    UNION ALL
    SELECT 'oldest' AS kind,
           CAST(row_number() OVER (ORDER BY age_days DESC, result_id ASC NULLS LAST,
                race_id ASC NULLS LAST, driver_id ASC NULLS LAST, driver_name ASC NULLS LAST)
                AS INTEGER) AS record_rank, * FROM aged
)
SELECT kind, record_rank, result_id, race_id, driver_id, driver_name, age_days
FROM ranked WHERE record_rank <= 10
