SELECT position_text AS value, count(*) AS row_count FROM stg_results
WHERE position_text IS NOT NULL AND position_text NOT IN (
    'R', 'D', 'E', 'W', 'F', 'N', '1', '2', '3', '4', '5', '6', '7', '8', '9', '10', '11', '12',
    '13', '14', '15', '16', '17', '18', '19', '20')
GROUP BY position_text
