WITH stage AS (
    SELECT vehicle_key, company_id, company_brand, model, registration_number, tank_capacity, battery_capacity, initial_odometer, last_odometer, leasing_start_date, vehicle_date, vehicle_type, eu_registered, code, creation_date, last_modified_date, co2, power_supply, chassis_number, horse_power, target_consumption, leasing_company, leasing_contract_ref, wltp_range, connector_type, max_power_ac, max_power_dc, ingest_timestamp FROM vehicle_stage_loads WHERE load_seq = 1
)
SELECT d.vehicle_key, s.company_id, s.company_brand, s.model, s.registration_number, s.tank_capacity, s.battery_capacity, s.initial_odometer, s.last_odometer, s.leasing_start_date, s.vehicle_date, s.vehicle_type, s.eu_registered, s.code, s.creation_date, d.last_modified_date, s.co2, s.power_supply, s.chassis_number, s.horse_power, s.target_consumption, s.leasing_company, s.leasing_contract_ref, s.wltp_range, s.connector_type, s.max_power_ac, s.max_power_dc, d.ingest_timestamp, d.valid_from, d.valid_to, d.is_current
FROM vehicle_dim d JOIN stage s ON d.vehicle_key = s.vehicle_key
WHERE d.is_current AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date
