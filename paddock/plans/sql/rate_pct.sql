SELECT driver_id, round(CAST(count(*) FILTER (WHERE is_winner) AS DOUBLE)
                        / nullif(count(DISTINCT race_id), 0) * 100, 1) AS win_rate_pct
FROM fct_race_results GROUP BY driver_id
