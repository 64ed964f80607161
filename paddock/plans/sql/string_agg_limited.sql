SELECT driver_id, array_to_string(list_slice(list_sort(list_distinct(list(constructor_name))),
                                             1, 10), ', ') AS teams
FROM fct_race_results WHERE constructor_name IS NOT NULL GROUP BY driver_id
