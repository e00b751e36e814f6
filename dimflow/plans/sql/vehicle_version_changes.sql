WITH keyed AS (
    SELECT * FROM vehicle_dim
    WHERE vehicle_key IS NOT NULL
      AND vehicle_key NOT IN (
          SELECT vehicle_key FROM vehicle_dim WHERE vehicle_key IS NOT NULL
          GROUP BY vehicle_key, last_modified_date HAVING count(*) > 1)
),
ordered AS (
    SELECT *, lag(last_modified_date) OVER w AS previous_modified,
           row_number() OVER w AS rn, lag(company_id) OVER w AS prev_company_id, lag(company_brand) OVER w AS prev_company_brand, lag(model) OVER w AS prev_model, lag(registration_number) OVER w AS prev_registration_number, lag(tank_capacity) OVER w AS prev_tank_capacity, lag(battery_capacity) OVER w AS prev_battery_capacity, lag(initial_odometer) OVER w AS prev_initial_odometer, lag(last_odometer) OVER w AS prev_last_odometer, lag(leasing_start_date) OVER w AS prev_leasing_start_date, lag(vehicle_date) OVER w AS prev_vehicle_date, lag(vehicle_type) OVER w AS prev_vehicle_type, lag(eu_registered) OVER w AS prev_eu_registered, lag(code) OVER w AS prev_code, lag(creation_date) OVER w AS prev_creation_date, lag(co2) OVER w AS prev_co2, lag(power_supply) OVER w AS prev_power_supply, lag(chassis_number) OVER w AS prev_chassis_number, lag(horse_power) OVER w AS prev_horse_power, lag(target_consumption) OVER w AS prev_target_consumption, lag(leasing_company) OVER w AS prev_leasing_company, lag(leasing_contract_ref) OVER w AS prev_leasing_contract_ref, lag(wltp_range) OVER w AS prev_wltp_range, lag(connector_type) OVER w AS prev_connector_type, lag(max_power_ac) OVER w AS prev_max_power_ac, lag(max_power_dc) OVER w AS prev_max_power_dc
    FROM keyed
    WINDOW w AS (PARTITION BY vehicle_key ORDER BY last_modified_date ASC NULLS FIRST)
)
SELECT vehicle_key, last_modified_date, previous_modified,
       list_filter([CASE WHEN battery_capacity IS DISTINCT FROM prev_battery_capacity THEN 'battery_capacity' END, CASE WHEN chassis_number IS DISTINCT FROM prev_chassis_number THEN 'chassis_number' END, CASE WHEN co2 IS DISTINCT FROM prev_co2 THEN 'co2' END, CASE WHEN code IS DISTINCT FROM prev_code THEN 'code' END, CASE WHEN company_brand IS DISTINCT FROM prev_company_brand THEN 'company_brand' END, CASE WHEN company_id IS DISTINCT FROM prev_company_id THEN 'company_id' END, CASE WHEN connector_type IS DISTINCT FROM prev_connector_type THEN 'connector_type' END, CASE WHEN creation_date IS DISTINCT FROM prev_creation_date THEN 'creation_date' END, CASE WHEN eu_registered IS DISTINCT FROM prev_eu_registered THEN 'eu_registered' END, CASE WHEN horse_power IS DISTINCT FROM prev_horse_power THEN 'horse_power' END, CASE WHEN initial_odometer IS DISTINCT FROM prev_initial_odometer THEN 'initial_odometer' END, CASE WHEN last_odometer IS DISTINCT FROM prev_last_odometer THEN 'last_odometer' END, CASE WHEN leasing_company IS DISTINCT FROM prev_leasing_company THEN 'leasing_company' END, CASE WHEN leasing_contract_ref IS DISTINCT FROM prev_leasing_contract_ref THEN 'leasing_contract_ref' END, CASE WHEN leasing_start_date IS DISTINCT FROM prev_leasing_start_date THEN 'leasing_start_date' END, CASE WHEN max_power_ac IS DISTINCT FROM prev_max_power_ac THEN 'max_power_ac' END, CASE WHEN max_power_dc IS DISTINCT FROM prev_max_power_dc THEN 'max_power_dc' END, CASE WHEN model IS DISTINCT FROM prev_model THEN 'model' END, CASE WHEN power_supply IS DISTINCT FROM prev_power_supply THEN 'power_supply' END, CASE WHEN registration_number IS DISTINCT FROM prev_registration_number THEN 'registration_number' END, CASE WHEN tank_capacity IS DISTINCT FROM prev_tank_capacity THEN 'tank_capacity' END, CASE WHEN target_consumption IS DISTINCT FROM prev_target_consumption THEN 'target_consumption' END, CASE WHEN vehicle_date IS DISTINCT FROM prev_vehicle_date THEN 'vehicle_date' END, CASE WHEN vehicle_type IS DISTINCT FROM prev_vehicle_type THEN 'vehicle_type' END, CASE WHEN wltp_range IS DISTINCT FROM prev_wltp_range THEN 'wltp_range' END], lambda x: x IS NOT NULL) AS changed
FROM ordered
WHERE rn > 1
