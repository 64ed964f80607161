SELECT resultId, count(*) AS n FROM results WHERE resultId IS NOT NULL GROUP BY resultId
HAVING count(*) > 1
