SELECT circuitId AS circuit_id, nullif(CAST(alt AS VARCHAR), '\N') AS altitude_metres FROM circuits
