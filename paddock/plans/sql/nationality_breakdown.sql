SELECT driver_nationality, count(*) AS drivers, count(*) FILTER (WHERE total_wins > 0) AS winners,
       CAST(sum(total_wins) AS BIGINT) AS total_wins,
       CAST(sum(total_podiums) AS BIGINT) AS total_podiums,
       round(sum(total_points), 1) AS total_points
FROM dim_drivers GROUP BY driver_nationality
