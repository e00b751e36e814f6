WITH landing AS (
    SELECT * FROM vehicle_drops
    UNION ALL BY NAME
    SELECT * FROM vehicle_drops_old
),
keyed AS (
    SELECT nullif(concat_ws('-', companyId, code), '') AS vehicle_key, companyId, code FROM landing
)
SELECT vehicle_key, count(DISTINCT (companyId, code)) AS pairs, count(*) AS rows
FROM keyed
GROUP BY vehicle_key
HAVING count(DISTINCT (companyId, code)) >= 2
