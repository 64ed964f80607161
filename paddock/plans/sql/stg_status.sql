SELECT statusId AS status_id, status AS status_description
FROM statuses
