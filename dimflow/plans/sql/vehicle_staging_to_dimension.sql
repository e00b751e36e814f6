WITH stage AS (
    SELECT vehicle_key, company_id, company_brand, model, registration_number, tank_capacity, battery_capacity, initial_odometer, last_odometer, leasing_start_date, vehicle_date, vehicle_type, eu_registered, code, creation_date, last_modified_date, co2, power_supply, chassis_number, horse_power, target_consumption, leasing_company, leasing_contract_ref, wltp_range, connector_type, max_power_ac, max_power_dc, ingest_timestamp FROM vehicle_stage_loads WHERE load_seq = 1
),
rejected AS (SELECT (SELECT count(*) FROM (SELECT vehicle_key FROM stage WHERE vehicle_key IS NOT NULL GROUP BY vehicle_key HAVING count(*) > 1)) > 0 AS r),
updated AS (
    SELECT d.vehicle_key, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.company_id ELSE d.company_id END AS company_id, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.company_brand ELSE d.company_brand END AS company_brand, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.model ELSE d.model END AS model, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.registration_number ELSE d.registration_number END AS registration_number, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.tank_capacity ELSE d.tank_capacity END AS tank_capacity, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.battery_capacity ELSE d.battery_capacity END AS battery_capacity, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.initial_odometer ELSE d.initial_odometer END AS initial_odometer, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.last_odometer ELSE d.last_odometer END AS last_odometer, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.leasing_start_date ELSE d.leasing_start_date END AS leasing_start_date, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.vehicle_date ELSE d.vehicle_date END AS vehicle_date, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.vehicle_type ELSE d.vehicle_type END AS vehicle_type, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.eu_registered ELSE d.eu_registered END AS eu_registered, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.code ELSE d.code END AS code, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.creation_date ELSE d.creation_date END AS creation_date, d.last_modified_date, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.co2 ELSE d.co2 END AS co2, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.power_supply ELSE d.power_supply END AS power_supply, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.chassis_number ELSE d.chassis_number END AS chassis_number, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.horse_power ELSE d.horse_power END AS horse_power, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.target_consumption ELSE d.target_consumption END AS target_consumption, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.leasing_company ELSE d.leasing_company END AS leasing_company, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.leasing_contract_ref ELSE d.leasing_contract_ref END AS leasing_contract_ref, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.wltp_range ELSE d.wltp_range END AS wltp_range, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.connector_type ELSE d.connector_type END AS connector_type, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.max_power_ac ELSE d.max_power_ac END AS max_power_ac, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date THEN s.max_power_dc ELSE d.max_power_dc END AS max_power_dc, d.ingest_timestamp, d.valid_from, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS DISTINCT FROM s.last_modified_date THEN s.last_modified_date ELSE d.valid_to END AS valid_to, CASE WHEN s.vehicle_key IS NOT NULL AND d.last_modified_date IS DISTINCT FROM s.last_modified_date THEN false ELSE d.is_current END AS is_current
    FROM vehicle_dim d LEFT JOIN stage s ON d.vehicle_key = s.vehicle_key AND d.is_current
),
inserted AS (
SELECT vehicle_key, company_id, company_brand, model, registration_number, tank_capacity, battery_capacity, initial_odometer, last_odometer, leasing_start_date, vehicle_date, vehicle_type, eu_registered, code, creation_date, last_modified_date, co2, power_supply, chassis_number, horse_power, target_consumption, leasing_company, leasing_contract_ref, wltp_range, connector_type, max_power_ac, max_power_dc, ingest_timestamp,
       greatest(coalesce(last_modified_date, creation_date), TIMESTAMPTZ '2026-03-01 00:00:00+00') AS valid_from,
       TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to,
       true AS is_current
FROM stage s
WHERE NOT EXISTS (
    SELECT 1 FROM vehicle_dim d
    WHERE d.vehicle_key IS NOT DISTINCT FROM s.vehicle_key
      AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date)
)
SELECT * FROM updated WHERE NOT (SELECT r FROM rejected)
UNION ALL
SELECT * FROM inserted WHERE NOT (SELECT r FROM rejected)
UNION ALL
SELECT vehicle_key, company_id, company_brand, model, registration_number, tank_capacity, battery_capacity, initial_odometer, last_odometer, leasing_start_date, vehicle_date, vehicle_type, eu_registered, code, creation_date, last_modified_date, co2, power_supply, chassis_number, horse_power, target_consumption, leasing_company, leasing_contract_ref, wltp_range, connector_type, max_power_ac, max_power_dc, ingest_timestamp, valid_from, valid_to, is_current FROM vehicle_dim WHERE (SELECT r FROM rejected)
