SELECT resultId AS result_id, position, nullif(position, '\N') IS NULL AS is_dnf FROM results
