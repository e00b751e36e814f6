SELECT leasing_contract_ref, count(*) AS key_count, list_sort(list(vehicle_key)) AS vehicle_keys
FROM (SELECT DISTINCT leasing_contract_ref, vehicle_key FROM vehicle_dim
      WHERE is_current AND vehicle_key IS NOT NULL AND leasing_contract_ref IS NOT NULL)
GROUP BY leasing_contract_ref
HAVING count(*) >= 2
