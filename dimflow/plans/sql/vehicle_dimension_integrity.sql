SELECT * FROM (
    SELECT vehicle_key,
           count(*) AS versions,
           count(*) FILTER (WHERE is_current) AS current_rows,
           count(*) FILTER (WHERE valid_to < valid_from) AS inverted_rows,
           count(*) FILTER (WHERE valid_to IS NULL) AS null_ends,
           count(*) - count(DISTINCT coalesce(CAST(last_modified_date AS VARCHAR), '<null>')) AS repeated_versions
    FROM vehicle_dim
    GROUP BY vehicle_key
)
WHERE current_rows <> 1 OR inverted_rows > 0 OR null_ends > 0 OR repeated_versions > 0
