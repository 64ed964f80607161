SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name AS circuit_name, location AS city,
       country, lat AS latitude, lng AS longitude,
       nullif(CAST(alt AS VARCHAR), '\N') AS altitude_metres, url AS wikipedia_url
FROM circuits
