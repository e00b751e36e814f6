WITH rejected AS (
    SELECT DISTINCT load_seq
    FROM (SELECT load_seq FROM vehicle_stage_loads WHERE vehicle_key IS NOT NULL GROUP BY load_seq, vehicle_key HAVING count(*) > 1)
),
delivered AS (
    SELECT 1 AS staged, load_seq,
        vehicle_key, company_id, company_brand, model, registration_number, tank_capacity, battery_capacity,
        initial_odometer, last_odometer, leasing_start_date, vehicle_date, vehicle_type, eu_registered, code,
        creation_date, last_modified_date, co2, power_supply, chassis_number, horse_power, target_consumption,
        leasing_company, leasing_contract_ref, wltp_range, connector_type, max_power_ac, max_power_dc,
        ingest_timestamp
    FROM vehicle_stage_loads WHERE load_seq NOT IN (SELECT load_seq FROM rejected)
    UNION ALL
    SELECT 0, NULL,
        vehicle_key, company_id, company_brand, model, registration_number, tank_capacity, battery_capacity,
        initial_odometer, last_odometer, leasing_start_date, vehicle_date, vehicle_type, eu_registered, code,
        creation_date, last_modified_date, co2, power_supply, chassis_number, horse_power, target_consumption,
        leasing_company, leasing_contract_ref, wltp_range, connector_type, max_power_ac, max_power_dc,
        ingest_timestamp
    FROM vehicle_dim
),
versions AS (
    SELECT * EXCLUDE (staged, load_seq),
        least(greatest(coalesce(last_modified_date, creation_date), TIMESTAMPTZ '2026-03-01 00:00:00+00'), TIMESTAMPTZ '9999-12-31 00:00:00+00') AS starts
    FROM delivered
    QUALIFY row_number() OVER (PARTITION BY vehicle_key, last_modified_date ORDER BY staged DESC, load_seq DESC NULLS LAST, creation_date ASC NULLS LAST,
        vehicle_key NULLS FIRST, company_id NULLS FIRST, company_brand NULLS FIRST, model NULLS FIRST,
        registration_number NULLS FIRST, tank_capacity NULLS FIRST, battery_capacity NULLS FIRST,
        initial_odometer NULLS FIRST, last_odometer NULLS FIRST, leasing_start_date NULLS FIRST, vehicle_date
        NULLS FIRST, vehicle_type NULLS FIRST, eu_registered NULLS FIRST, code NULLS FIRST, creation_date
        NULLS FIRST, last_modified_date NULLS FIRST, co2 NULLS FIRST, power_supply NULLS FIRST, chassis_number
        NULLS FIRST, horse_power NULLS FIRST, target_consumption NULLS FIRST, leasing_company NULLS FIRST,
        leasing_contract_ref NULLS FIRST, wltp_range NULLS FIRST, connector_type NULLS FIRST, max_power_ac
        NULLS FIRST, max_power_dc NULLS FIRST, ingest_timestamp NULLS FIRST) = 1
),
followed AS (
    SELECT *, CASE WHEN vehicle_key IS NOT NULL THEN
        lead(starts) OVER (PARTITION BY vehicle_key ORDER BY last_modified_date ASC NULLS FIRST) END AS next_start
    FROM versions
)
SELECT * EXCLUDE (starts, next_start),
    CASE WHEN next_start < starts THEN next_start ELSE starts END AS valid_from,
    coalesce(next_start, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to,
    next_start IS NULL AS is_current
FROM followed
