SELECT CAST(row_number() OVER (ORDER BY total_wins DESC NULLS LAST, total_podiums DESC NULLS LAST,
                                driver_id ASC NULLS LAST) AS INTEGER) AS leaderboard_rank,
       driver_id, driver_name, driver_nationality, total_wins, total_podiums, total_points,
       win_rate_pct
FROM dim_drivers
ORDER BY total_wins DESC NULLS LAST, total_podiums DESC NULLS LAST, driver_id ASC NULLS LAST
LIMIT 20
