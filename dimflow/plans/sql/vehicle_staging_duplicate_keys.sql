SELECT load_seq, vehicle_key, count(*) AS rows
FROM vehicle_stage_loads
WHERE vehicle_key IS NOT NULL
GROUP BY load_seq, vehicle_key
HAVING count(*) >= 2
