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
)
SELECT chassis_number, count(*) AS key_count, list_sort(list(vehicle_key)) AS vehicle_keys
FROM (SELECT DISTINCT chassis_number, vehicle_key FROM conformed
      WHERE chassis_number IS NOT NULL AND vehicle_key IS NOT NULL)
GROUP BY chassis_number
HAVING count(*) >= 2
