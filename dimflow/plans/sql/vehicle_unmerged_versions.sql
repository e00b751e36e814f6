WITH landing AS (
    SELECT nullif(concat_ws('-', companyId, code), '') AS vehicle_key, lastModifiedDate AS last_modified_date, ingest_timestamp FROM vehicle_drops
    UNION ALL
    SELECT nullif(concat_ws('-', companyId, code), ''), lastModifiedDate, ingest_timestamp FROM vehicle_drops_old
),
rejected AS (
    SELECT DISTINCT load_seq
    FROM (SELECT load_seq FROM vehicle_stage_loads WHERE vehicle_key IS NOT NULL GROUP BY load_seq, vehicle_key HAVING count(*) > 1)
),
received AS (
    SELECT vehicle_key, last_modified_date FROM vehicle_dim
    UNION
    SELECT vehicle_key, last_modified_date FROM vehicle_stage_loads WHERE load_seq NOT IN (SELECT load_seq FROM rejected)
)
SELECT l.vehicle_key, l.last_modified_date, count(*) AS rows, min(l.ingest_timestamp) AS first_landed, max(l.ingest_timestamp) AS last_landed
FROM landing l
WHERE NOT EXISTS (
    SELECT 1 FROM received r
    WHERE r.vehicle_key IS NOT DISTINCT FROM l.vehicle_key AND r.last_modified_date IS NOT DISTINCT FROM l.last_modified_date)
GROUP BY l.vehicle_key, l.last_modified_date
