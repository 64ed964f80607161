SELECT raceId AS race_id, year AS season_year, round AS race_round, circuitId AS circuit_id,
       name AS race_name,
       CASE WHEN regexp_full_match(trim(date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_cast(
                split_part(trim(date, ' '), '-', 1) || '-' ||
                lpad(split_part(trim(date, ' '), '-', 2), 2, '0') || '-' ||
                lpad(split_part(trim(date, ' '), '-', 3), 2, '0') AS DATE) END AS race_date,
       nullif(time, '\N') AS race_time_utc, url AS wikipedia_url
FROM races
