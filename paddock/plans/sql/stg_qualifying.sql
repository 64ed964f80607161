SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number AS car_number, position AS qualifying_position,
       nullif(q1, '\N') AS q1_time, nullif(q2, '\N') AS q2_time, nullif(q3, '\N') AS q3_time
FROM qualifying
