WITH landing AS (
    SELECT * FROM vehicle_drops
    UNION ALL BY NAME
    SELECT * FROM vehicle_drops_old
),
counts AS (
    SELECT nullif(concat_ws('-', companyId, code), '') AS vehicle_key, count(*) AS rows
    FROM landing GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, vehicle_key ASC NULLS LAST) AS INTEGER) AS rank,
       vehicle_key, rows, rows / (SELECT sum(rows) FROM counts) AS share
FROM counts
ORDER BY rows DESC, vehicle_key ASC NULLS LAST
LIMIT 10
