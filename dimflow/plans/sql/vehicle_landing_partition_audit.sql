WITH expected(name, type, later) AS (
    VALUES ('companyId', 'string', false), ('companyBrand', 'string', false), ('model', 'string', false),
           ('registrationNumber', 'string', false), ('tankCapacity', 'int', false), ('batteryCapacity', 'int', false),
           ('initialOdometer', 'int', false), ('lastOdometer', 'int', false), ('leasingStartDate', 'bigint', false),
           ('vehicleDate', 'bigint', false), ('vehicleType', 'string', false), ('euRegistered', 'string', false),
           ('code', 'string', false), ('creationDate', 'timestamp', false), ('lastModifiedDate', 'timestamp', false),
           ('co2', 'int', false), ('ingest_timestamp', 'timestamp', false), ('powerSupply', 'string', true),
           ('chassisNumber', 'string', true), ('horsePower', 'string', true), ('targetConsumption', 'string', true),
           ('leasingCompany', 'string', true), ('leasingContractRef', 'string', true), ('wltpRange', 'int', true),
           ('connectorType', 'string', true), ('maxPowerAc', 'int', true), ('maxPowerDc', 'int', true)
),
declared AS (SELECT path, unnest(columns) AS c FROM vehicle_landing_files),
per_file AS (
    SELECT d.path, bool_or(e.later) AS newer, list(DISTINCT e.name) FILTER (d.c.type <> e.type) AS wrong
    FROM declared d JOIN expected e ON lower(d.c.name) = lower(e.name)
    WHERE d.c.type IS NOT NULL
    GROUP BY d.path
)
SELECT f.ingest_year, f.ingest_month, f.ingest_day, count(*) AS files, CAST(sum(f.row_count) AS BIGINT) AS rows,
       CASE WHEN bool_and(coalesce(p.newer, false)) THEN 'newer' WHEN bool_or(coalesce(p.newer, false)) THEN 'mixed' ELSE 'older' END AS vintage,
       list_sort(list_distinct(flatten(list(coalesce(p.wrong, []))))) AS conflicts
FROM vehicle_landing_files f LEFT JOIN per_file p USING (path)
GROUP BY f.ingest_year, f.ingest_month, f.ingest_day
