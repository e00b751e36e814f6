WITH stage AS (
    SELECT vehicle_key, company_id, company_brand, model, registration_number, tank_capacity, battery_capacity, initial_odometer, last_odometer, leasing_start_date, vehicle_date, vehicle_type, eu_registered, code, creation_date, last_modified_date, co2, power_supply, chassis_number, horse_power, target_consumption, leasing_company, leasing_contract_ref, wltp_range, connector_type, max_power_ac, max_power_dc, ingest_timestamp FROM vehicle_stage_loads WHERE load_seq = 1
)
SELECT vehicle_key, company_id, company_brand, model, registration_number, tank_capacity, battery_capacity, initial_odometer, last_odometer, leasing_start_date, vehicle_date, vehicle_type, eu_registered, code, creation_date, last_modified_date, co2, power_supply, chassis_number, horse_power, target_consumption, leasing_company, leasing_contract_ref, wltp_range, connector_type, max_power_ac, max_power_dc, ingest_timestamp,
       greatest(coalesce(last_modified_date, creation_date), TIMESTAMPTZ '2026-03-01 00:00:00+00') AS valid_from,
       TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to,
       true AS is_current
FROM stage s
WHERE NOT EXISTS (
    SELECT 1 FROM vehicle_dim d
    WHERE d.vehicle_key IS NOT DISTINCT FROM s.vehicle_key
      AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date)
