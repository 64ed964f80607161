SELECT CAST(row_number() OVER (ORDER BY total_wins DESC NULLS LAST, total_podiums DESC NULLS LAST,
                                constructor_id ASC NULLS LAST) AS INTEGER) AS leaderboard_rank,
       constructor_id, constructor_name, total_wins, total_podiums, total_points, win_rate_pct
FROM dim_constructors
ORDER BY total_wins DESC NULLS LAST, total_podiums DESC NULLS LAST, constructor_id ASC NULLS LAST
LIMIT 20
