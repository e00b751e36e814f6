WITH stage AS (
    SELECT vehicle_key, company_id, company_brand, model, registration_number, tank_capacity, battery_capacity, initial_odometer, last_odometer, leasing_start_date, vehicle_date, vehicle_type, eu_registered, code, creation_date, last_modified_date, co2, power_supply, chassis_number, horse_power, target_consumption, leasing_company, leasing_contract_ref, wltp_range, connector_type, max_power_ac, max_power_dc, ingest_timestamp FROM vehicle_stage_loads WHERE load_seq = 1
),
rejected AS (SELECT (SELECT count(*) FROM (SELECT vehicle_key FROM stage WHERE vehicle_key IS NOT NULL GROUP BY vehicle_key HAVING count(*) > 1)) > 0 AS r),
matched AS (
    SELECT d.*, s.last_modified_date AS s_version,
           d.last_modified_date IS DISTINCT FROM s.last_modified_date AS differs,
           (d.company_id IS DISTINCT FROM s.company_id OR d.company_brand IS DISTINCT FROM s.company_brand OR d.model IS DISTINCT FROM s.model OR d.registration_number IS DISTINCT FROM s.registration_number OR d.tank_capacity IS DISTINCT FROM s.tank_capacity OR d.battery_capacity IS DISTINCT FROM s.battery_capacity OR d.initial_odometer IS DISTINCT FROM s.initial_odometer OR d.last_odometer IS DISTINCT FROM s.last_odometer OR d.leasing_start_date IS DISTINCT FROM s.leasing_start_date OR d.vehicle_date IS DISTINCT FROM s.vehicle_date OR d.vehicle_type IS DISTINCT FROM s.vehicle_type OR d.eu_registered IS DISTINCT FROM s.eu_registered OR d.code IS DISTINCT FROM s.code OR d.creation_date IS DISTINCT FROM s.creation_date OR d.co2 IS DISTINCT FROM s.co2 OR d.power_supply IS DISTINCT FROM s.power_supply OR d.chassis_number IS DISTINCT FROM s.chassis_number OR d.horse_power IS DISTINCT FROM s.horse_power OR d.target_consumption IS DISTINCT FROM s.target_consumption OR d.leasing_company IS DISTINCT FROM s.leasing_company OR d.leasing_contract_ref IS DISTINCT FROM s.leasing_contract_ref OR d.wltp_range IS DISTINCT FROM s.wltp_range OR d.connector_type IS DISTINCT FROM s.connector_type OR d.max_power_ac IS DISTINCT FROM s.max_power_ac OR d.max_power_dc IS DISTINCT FROM s.max_power_dc) AS any_attr
    FROM vehicle_dim d JOIN stage s ON d.vehicle_key = s.vehicle_key AND d.is_current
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
SELECT * FROM (
    SELECT 'closed' AS change, vehicle_key, last_modified_date, valid_from, s_version AS valid_to, false AS is_current
    FROM matched WHERE differs
    UNION ALL
    SELECT 'overwritten', vehicle_key, last_modified_date, valid_from, valid_to, is_current
    FROM matched WHERE NOT differs AND any_attr
    UNION ALL
    SELECT 'inserted', vehicle_key, last_modified_date, valid_from, valid_to, is_current FROM inserted
) WHERE NOT (SELECT r FROM rejected)
