WITH landing AS (
    SELECT * FROM vehicle_drops
    UNION ALL BY NAME
    SELECT * FROM vehicle_drops_old
),
conformed AS (
    SELECT
        nullif(concat_ws('-', CAST(companyId AS VARCHAR), CAST(code AS VARCHAR)), '') AS vehicle_key,
        nullif(companyId, '') AS company_id,
        nullif(companyBrand, '') AS company_brand,
        nullif(model, '') AS model,
        nullif(registrationNumber, '') AS registration_number,
        tankCapacity AS tank_capacity,
        batteryCapacity AS battery_capacity,
        initialOdometer AS initial_odometer,
        lastOdometer AS last_odometer,
        epoch_ms(leasingStartDate) AS leasing_start_date,
        epoch_ms(vehicleDate) AS vehicle_date,
        nullif(vehicleType, '') AS vehicle_type,
        nullif(euRegistered, '') AS eu_registered,
        nullif(code, '') AS code,
        creationDate AS creation_date,
        lastModifiedDate AS last_modified_date,
        co2,
        nullif(powerSupply, '') AS power_supply,
        nullif(chassisNumber, '') AS chassis_number,
        nullif(horsePower, '') AS horse_power,
        nullif(targetConsumption, '') AS target_consumption,
        nullif(leasingCompany, '') AS leasing_company,
        nullif(leasingContractRef, '') AS leasing_contract_ref,
        wltpRange AS wltp_range,
        nullif(connectorType, '') AS connector_type,
        maxPowerAc AS max_power_ac,
        maxPowerDc AS max_power_dc,
        ingest_timestamp,
        ingest_year,
        ingest_month,
        ingest_day
    FROM landing
),
latest AS (
    SELECT vehicle_key, max((ingest_year, ingest_month, ingest_day)) AS d FROM conformed GROUP BY vehicle_key
),
on_latest AS (
    SELECT c.* FROM conformed c JOIN latest l
      ON c.vehicle_key IS NOT DISTINCT FROM l.vehicle_key
     AND (c.ingest_year, c.ingest_month, c.ingest_day) = l.d
)
SELECT vehicle_key, ingest_year, ingest_month, ingest_day, count(*) AS rows,
       count(DISTINCT (vehicle_key, company_id, company_brand, model, registration_number, tank_capacity, battery_capacity, initial_odometer, last_odometer, leasing_start_date, vehicle_date, vehicle_type, eu_registered, code, creation_date, last_modified_date, co2, power_supply, chassis_number, horse_power, target_consumption, leasing_company, leasing_contract_ref, wltp_range, connector_type, max_power_ac, max_power_dc, ingest_timestamp)) AS distinct_rows
FROM on_latest
GROUP BY vehicle_key, ingest_year, ingest_month, ingest_day
HAVING count(DISTINCT (vehicle_key, company_id, company_brand, model, registration_number, tank_capacity, battery_capacity, initial_odometer, last_odometer, leasing_start_date, vehicle_date, vehicle_type, eu_registered, code, creation_date, last_modified_date, co2, power_supply, chassis_number, horse_power, target_consumption, leasing_company, leasing_contract_ref, wltp_range, connector_type, max_power_ac, max_power_dc, ingest_timestamp)) >= 2
