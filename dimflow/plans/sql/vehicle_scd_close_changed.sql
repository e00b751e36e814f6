WITH stage AS (
    SELECT vehicle_key, company_id, company_brand, model, registration_number, tank_capacity, battery_capacity, initial_odometer, last_odometer, leasing_start_date, vehicle_date, vehicle_type, eu_registered, code, creation_date, last_modified_date, co2, power_supply, chassis_number, horse_power, target_consumption, leasing_company, leasing_contract_ref, wltp_range, connector_type, max_power_ac, max_power_dc, ingest_timestamp FROM vehicle_stage_loads WHERE load_seq = 1
)
SELECT d.vehicle_key, d.company_id, d.company_brand, d.model, d.registration_number, d.tank_capacity, d.battery_capacity, d.initial_odometer, d.last_odometer, d.leasing_start_date, d.vehicle_date, d.vehicle_type, d.eu_registered, d.code, d.creation_date, d.last_modified_date, d.co2, d.power_supply, d.chassis_number, d.horse_power, d.target_consumption, d.leasing_company, d.leasing_contract_ref, d.wltp_range, d.connector_type, d.max_power_ac, d.max_power_dc, d.ingest_timestamp, d.valid_from, s.last_modified_date AS valid_to, false AS is_current
FROM vehicle_dim d JOIN stage s ON d.vehicle_key = s.vehicle_key
WHERE d.is_current AND d.last_modified_date IS DISTINCT FROM s.last_modified_date
