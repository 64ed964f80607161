SELECT CAST(row_number() OVER (ORDER BY race_round ASC NULLS FIRST,
            finish_position ASC NULLS FIRST, position_text ASC NULLS FIRST,
            result_id ASC NULLS FIRST, driver_id ASC NULLS FIRST) AS INTEGER) AS listing_order,
       race_round, race_id, result_id, driver_id, driver_name, constructor_name, finish_position,
       position_text, points_scored
FROM fct_race_results WHERE season_year = 2024
