SELECT vehicle_key, count(*) AS versions, count(*) FILTER (WHERE is_current) AS current_rows,
       min(valid_from) AS first_valid_from, max(valid_from) AS last_valid_from,
       min(last_modified_date) AS first_modified, max(last_modified_date) AS last_modified
FROM vehicle_dim
GROUP BY vehicle_key
