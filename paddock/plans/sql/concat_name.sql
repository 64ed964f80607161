SELECT driverId AS driver_id, forename || ' ' || surname AS full_name FROM drivers
