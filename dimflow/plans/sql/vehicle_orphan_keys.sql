SELECT vehicle_key, count(*) AS current_rows, max(valid_from) AS latest_valid_from
FROM vehicle_dim
WHERE is_current AND vehicle_key IS NOT NULL
  AND vehicle_key NOT IN (SELECT vehicle_key FROM vehicle_stage_loads WHERE vehicle_key IS NOT NULL)
GROUP BY vehicle_key
