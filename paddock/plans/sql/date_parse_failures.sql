SELECT 'drivers' AS table_name, driverId AS row_id, dob AS raw_value FROM drivers
WHERE nullif(dob, '\N') IS NOT NULL AND (
    NOT regexp_full_match(trim(dob, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    OR try_cast(split_part(trim(dob, ' '), '-', 1) || '-' ||
                lpad(split_part(trim(dob, ' '), '-', 2), 2, '0') || '-' ||
                lpad(split_part(trim(dob, ' '), '-', 3), 2, '0') AS DATE) IS NULL)
UNION ALL
SELECT 'races', raceId, date FROM races
WHERE nullif(date, '\N') IS NOT NULL AND (
    NOT regexp_full_match(trim(date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    OR try_cast(split_part(trim(date, ' '), '-', 1) || '-' ||
                lpad(split_part(trim(date, ' '), '-', 2), 2, '0') || '-' ||
                lpad(split_part(trim(date, ' '), '-', 3), 2, '0') AS DATE) IS NULL)
