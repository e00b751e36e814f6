WITH landing AS (
    SELECT * FROM vehicle_drops
    UNION ALL BY NAME
    SELECT * FROM vehicle_drops_old
)
    SELECT 'companyId' AS column_name, count(companyId) AS non_null, count(*) - count(companyId) AS nulls, CAST(count(*) FILTER (WHERE companyId = '') AS BIGINT) AS blanks, count(DISTINCT companyId) AS distinct_values FROM landing
UNION ALL
    SELECT 'companyBrand' AS column_name, count(companyBrand) AS non_null, count(*) - count(companyBrand) AS nulls, CAST(count(*) FILTER (WHERE companyBrand = '') AS BIGINT) AS blanks, count(DISTINCT companyBrand) AS distinct_values FROM landing
UNION ALL
    SELECT 'model' AS column_name, count(model) AS non_null, count(*) - count(model) AS nulls, CAST(count(*) FILTER (WHERE model = '') AS BIGINT) AS blanks, count(DISTINCT model) AS distinct_values FROM landing
UNION ALL
    SELECT 'registrationNumber' AS column_name, count(registrationNumber) AS non_null, count(*) - count(registrationNumber) AS nulls, CAST(count(*) FILTER (WHERE registrationNumber = '') AS BIGINT) AS blanks, count(DISTINCT registrationNumber) AS distinct_values FROM landing
UNION ALL
    SELECT 'tankCapacity' AS column_name, count(tankCapacity) AS non_null, count(*) - count(tankCapacity) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT tankCapacity) AS distinct_values FROM landing
UNION ALL
    SELECT 'batteryCapacity' AS column_name, count(batteryCapacity) AS non_null, count(*) - count(batteryCapacity) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT batteryCapacity) AS distinct_values FROM landing
UNION ALL
    SELECT 'initialOdometer' AS column_name, count(initialOdometer) AS non_null, count(*) - count(initialOdometer) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT initialOdometer) AS distinct_values FROM landing
UNION ALL
    SELECT 'lastOdometer' AS column_name, count(lastOdometer) AS non_null, count(*) - count(lastOdometer) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT lastOdometer) AS distinct_values FROM landing
UNION ALL
    SELECT 'leasingStartDate' AS column_name, count(leasingStartDate) AS non_null, count(*) - count(leasingStartDate) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT leasingStartDate) AS distinct_values FROM landing
UNION ALL
    SELECT 'vehicleDate' AS column_name, count(vehicleDate) AS non_null, count(*) - count(vehicleDate) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT vehicleDate) AS distinct_values FROM landing
UNION ALL
    SELECT 'vehicleType' AS column_name, count(vehicleType) AS non_null, count(*) - count(vehicleType) AS nulls, CAST(count(*) FILTER (WHERE vehicleType = '') AS BIGINT) AS blanks, count(DISTINCT vehicleType) AS distinct_values FROM landing
UNION ALL
    SELECT 'euRegistered' AS column_name, count(euRegistered) AS non_null, count(*) - count(euRegistered) AS nulls, CAST(count(*) FILTER (WHERE euRegistered = '') AS BIGINT) AS blanks, count(DISTINCT euRegistered) AS distinct_values FROM landing
UNION ALL
    SELECT 'code' AS column_name, count(code) AS non_null, count(*) - count(code) AS nulls, CAST(count(*) FILTER (WHERE code = '') AS BIGINT) AS blanks, count(DISTINCT code) AS distinct_values FROM landing
UNION ALL
    SELECT 'creationDate' AS column_name, count(creationDate) AS non_null, count(*) - count(creationDate) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT creationDate) AS distinct_values FROM landing
UNION ALL
    SELECT 'lastModifiedDate' AS column_name, count(lastModifiedDate) AS non_null, count(*) - count(lastModifiedDate) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT lastModifiedDate) AS distinct_values FROM landing
UNION ALL
    SELECT 'co2' AS column_name, count(co2) AS non_null, count(*) - count(co2) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT co2) AS distinct_values FROM landing
UNION ALL
    SELECT 'powerSupply' AS column_name, count(powerSupply) AS non_null, count(*) - count(powerSupply) AS nulls, CAST(count(*) FILTER (WHERE powerSupply = '') AS BIGINT) AS blanks, count(DISTINCT powerSupply) AS distinct_values FROM landing
UNION ALL
    SELECT 'chassisNumber' AS column_name, count(chassisNumber) AS non_null, count(*) - count(chassisNumber) AS nulls, CAST(count(*) FILTER (WHERE chassisNumber = '') AS BIGINT) AS blanks, count(DISTINCT chassisNumber) AS distinct_values FROM landing
UNION ALL
    SELECT 'horsePower' AS column_name, count(horsePower) AS non_null, count(*) - count(horsePower) AS nulls, CAST(count(*) FILTER (WHERE horsePower = '') AS BIGINT) AS blanks, count(DISTINCT horsePower) AS distinct_values FROM landing
UNION ALL
    SELECT 'targetConsumption' AS column_name, count(targetConsumption) AS non_null, count(*) - count(targetConsumption) AS nulls, CAST(count(*) FILTER (WHERE targetConsumption = '') AS BIGINT) AS blanks, count(DISTINCT targetConsumption) AS distinct_values FROM landing
UNION ALL
    SELECT 'leasingCompany' AS column_name, count(leasingCompany) AS non_null, count(*) - count(leasingCompany) AS nulls, CAST(count(*) FILTER (WHERE leasingCompany = '') AS BIGINT) AS blanks, count(DISTINCT leasingCompany) AS distinct_values FROM landing
UNION ALL
    SELECT 'leasingContractRef' AS column_name, count(leasingContractRef) AS non_null, count(*) - count(leasingContractRef) AS nulls, CAST(count(*) FILTER (WHERE leasingContractRef = '') AS BIGINT) AS blanks, count(DISTINCT leasingContractRef) AS distinct_values FROM landing
UNION ALL
    SELECT 'wltpRange' AS column_name, count(wltpRange) AS non_null, count(*) - count(wltpRange) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT wltpRange) AS distinct_values FROM landing
UNION ALL
    SELECT 'connectorType' AS column_name, count(connectorType) AS non_null, count(*) - count(connectorType) AS nulls, CAST(count(*) FILTER (WHERE connectorType = '') AS BIGINT) AS blanks, count(DISTINCT connectorType) AS distinct_values FROM landing
UNION ALL
    SELECT 'maxPowerAc' AS column_name, count(maxPowerAc) AS non_null, count(*) - count(maxPowerAc) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT maxPowerAc) AS distinct_values FROM landing
UNION ALL
    SELECT 'maxPowerDc' AS column_name, count(maxPowerDc) AS non_null, count(*) - count(maxPowerDc) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT maxPowerDc) AS distinct_values FROM landing
UNION ALL
    SELECT 'ingest_timestamp' AS column_name, count(ingest_timestamp) AS non_null, count(*) - count(ingest_timestamp) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT ingest_timestamp) AS distinct_values FROM landing
UNION ALL
    SELECT 'ingest_year' AS column_name, count(ingest_year) AS non_null, count(*) - count(ingest_year) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT ingest_year) AS distinct_values FROM landing
UNION ALL
    SELECT 'ingest_month' AS column_name, count(ingest_month) AS non_null, count(*) - count(ingest_month) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT ingest_month) AS distinct_values FROM landing
UNION ALL
    SELECT 'ingest_day' AS column_name, count(ingest_day) AS non_null, count(*) - count(ingest_day) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT ingest_day) AS distinct_values FROM landing
