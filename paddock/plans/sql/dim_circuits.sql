WITH circuits_base AS (
    SELECT DISTINCT circuit_id, circuit_name, city, country, latitude, longitude,
           altitude_metres, wikipedia_url
    FROM stg_circuits
), hosted AS (
    SELECT circuit_id, count(DISTINCT race_id) AS times_hosted,
           min(season_year) AS first_race_year, max(season_year) AS last_race_year
    FROM fct_race_results WHERE circuit_id IS NOT NULL GROUP BY circuit_id
), driver_wins AS (
    SELECT circuit_id, driver_name, count(*) AS wins,
           row_number() OVER (PARTITION BY circuit_id
                              ORDER BY count(*) DESC, driver_name ASC NULLS LAST) AS rn
    FROM fct_race_results WHERE is_winner AND circuit_id IS NOT NULL
    GROUP BY circuit_id, driver_name
), team_wins AS (
    SELECT circuit_id, constructor_name, count(*) AS wins,
           row_number() OVER (PARTITION BY circuit_id
                              ORDER BY count(*) DESC, constructor_name ASC NULLS LAST) AS rn
    FROM fct_race_results WHERE is_winner AND circuit_id IS NOT NULL
    GROUP BY circuit_id, constructor_name
)
SELECT b.circuit_id, b.circuit_name, b.city, b.country, b.latitude, b.longitude,
       b.altitude_metres, b.wikipedia_url, coalesce(h.times_hosted, 0) AS times_hosted,
       h.first_race_year, h.last_race_year, dw.driver_name AS most_successful_driver,
       tw.constructor_name AS most_successful_constructor
FROM circuits_base b
LEFT JOIN hosted h ON b.circuit_id = h.circuit_id
LEFT JOIN driver_wins dw ON b.circuit_id = dw.circuit_id AND dw.rn = 1
LEFT JOIN team_wins tw ON b.circuit_id = tw.circuit_id AND tw.rn = 1
