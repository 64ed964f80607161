SELECT race_id, stops_made, count(*) AS drivers FROM (
    SELECT race_id, driver_id, count(DISTINCT stop_number) AS stops_made FROM stg_pit_stops
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND stop_number IS NOT NULL
    GROUP BY race_id, driver_id)
GROUP BY race_id, stops_made
