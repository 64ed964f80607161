SELECT 'drivers' AS table_name, driverId AS row_id, dob AS raw_value,
       CASE WHEN regexp_full_match(trim(dob, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_cast(split_part(trim(dob, ' '), '-', 1) || '-' ||
                          lpad(split_part(trim(dob, ' '), '-', 2), 2, '0') || '-' ||
                          lpad(split_part(trim(dob, ' '), '-', 3), 2, '0') AS DATE) END AS parsed
FROM drivers
UNION ALL
SELECT 'races', raceId, date,
       CASE WHEN regexp_full_match(trim(date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_cast(split_part(trim(date, ' '), '-', 1) || '-' ||
                          lpad(split_part(trim(date, ' '), '-', 2), 2, '0') || '-' ||
                          lpad(split_part(trim(date, ' '), '-', 3), 2, '0') AS DATE) END
FROM races
