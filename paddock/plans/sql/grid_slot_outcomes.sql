SELECT grid_position, count(*) AS starts, count(*) FILTER (WHERE is_winner) AS wins,
       count(*) FILTER (WHERE is_podium) AS podiums, count(*) FILTER (WHERE is_dnf) AS dnfs,
       round(CAST(count(*) FILTER (WHERE is_winner) AS DOUBLE) / count(*) * 100, 1) AS win_pct,
       round(CAST(count(*) FILTER (WHERE is_podium) AS DOUBLE) / count(*) * 100, 1) AS podium_pct,
       round(CAST(count(*) FILTER (WHERE is_dnf) AS DOUBLE) / count(*) * 100, 1) AS dnf_pct
FROM stg_results WHERE grid_position IS NOT NULL GROUP BY grid_position
