SELECT company_id, vehicle_type, count(DISTINCT vehicle_key) AS vehicles
FROM vehicle_dim
WHERE is_current AND vehicle_key IS NOT NULL
GROUP BY company_id, vehicle_type
