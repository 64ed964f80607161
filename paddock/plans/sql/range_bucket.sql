SELECT raceId AS race_id, year AS season_year,
       CASE WHEN year BETWEEN 1950 AND 1966 THEN '1950s–60s Pre-Wing Era'
            WHEN year BETWEEN 1967 AND 1979 THEN '1967–79 Cosworth Era'
            WHEN year BETWEEN 1980 AND 1988 THEN '1980s Turbo Era'
            WHEN year BETWEEN 1989 AND 1994 THEN '1989–94 Active Car Era'
            WHEN year BETWEEN 1995 AND 2004 THEN '1995–04 Schumacher Era'
            WHEN year BETWEEN 2005 AND 2013 THEN '2005–13 Aero War Era'
            WHEN year BETWEEN 2014 AND 2021 THEN '2014–21 Hybrid Era'
            WHEN year >= 2022 THEN '2022+ Ground Effect Era' END AS season_era
FROM races
