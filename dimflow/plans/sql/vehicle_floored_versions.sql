SELECT vehicle_key, last_modified_date, creation_date, valid_from, valid_to, is_current,
       CASE WHEN valid_to IS NULL THEN NULL ELSE valid_to < valid_from END AS ends_before_start
FROM vehicle_dim
WHERE coalesce(last_modified_date, creation_date) IS NULL
   OR coalesce(last_modified_date, creation_date) < TIMESTAMPTZ '2026-03-01 00:00:00+00'
