SELECT driverId AS driver_id, driverRef AS driver_ref, nullif(code, '\N') AS driver_code,
       nullif(number, '\N') AS permanent_number, forename AS first_name, surname AS last_name,
       forename || ' ' || surname AS full_name,
       CASE WHEN regexp_full_match(trim(dob, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_cast(
                split_part(trim(dob, ' '), '-', 1) || '-' ||
                lpad(split_part(trim(dob, ' '), '-', 2), 2, '0') || '-' ||
                lpad(split_part(trim(dob, ' '), '-', 3), 2, '0') AS DATE) END AS date_of_birth,
       nationality, url AS wikipedia_url
FROM drivers
