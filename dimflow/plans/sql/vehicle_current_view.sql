SELECT vehicle_key, company_id, company_brand, model, registration_number, tank_capacity, battery_capacity, initial_odometer, last_odometer, leasing_start_date, vehicle_date, vehicle_type, eu_registered, code, creation_date, last_modified_date, co2, power_supply, chassis_number, horse_power, target_consumption, leasing_company, leasing_contract_ref, wltp_range, connector_type, max_power_ac, max_power_dc, ingest_timestamp, valid_from, valid_to, is_current FROM vehicle_dim WHERE is_current
