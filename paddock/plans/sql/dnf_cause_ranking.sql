SELECT season_era, cause_rank, finish_status, dnfs FROM (
    SELECT season_era, finish_status, count(*) AS dnfs,
           CAST(row_number() OVER (PARTITION BY season_era
                ORDER BY count(*) DESC, finish_status ASC NULLS LAST) AS INTEGER) AS cause_rank
    FROM fct_race_results WHERE is_dnf AND season_era IS NOT NULL
    GROUP BY season_era, finish_status)
WHERE cause_rank <= 5
