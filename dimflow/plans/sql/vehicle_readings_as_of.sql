WITH landing AS (
    SELECT nullif(concat_ws('-', companyId, code), '') AS vehicle_key, ingest_timestamp, lastOdometer AS last_odometer FROM vehicle_drops
    UNION ALL
    SELECT nullif(concat_ws('-', companyId, code), ''), ingest_timestamp, lastOdometer FROM vehicle_drops_old
),
numbered AS (SELECT *, row_number() OVER () AS n FROM landing)
SELECT l.vehicle_key, l.ingest_timestamp, l.last_odometer, d.valid_from AS version_from, d.last_modified_date AS version_modified, d.leasing_company
FROM numbered l
LEFT JOIN vehicle_dim d ON d.vehicle_key = l.vehicle_key AND d.valid_from <= l.ingest_timestamp AND l.ingest_timestamp < d.valid_to
QUALIFY row_number() OVER (PARTITION BY l.n ORDER BY d.valid_from DESC NULLS LAST, d.last_modified_date DESC NULLS LAST, d.leasing_company DESC NULLS LAST) = 1
