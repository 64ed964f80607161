SELECT year, count(*) AS races,
       count(*) FILTER (WHERE nullif(fp1_date, '\N') IS NOT NULL) AS with_practice,
       count(*) FILTER (WHERE nullif(quali_date, '\N') IS NOT NULL) AS with_quali_session,
       count(*) FILTER (WHERE nullif(sprint_date, '\N') IS NOT NULL) AS with_sprint,
       count(*) FILTER (WHERE nullif(time, '\N') IS NOT NULL) AS with_start_time
FROM (SELECT DISTINCT * FROM races WHERE year IS NOT NULL) GROUP BY year
