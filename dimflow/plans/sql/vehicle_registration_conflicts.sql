WITH landing AS (
    SELECT * FROM vehicle_drops
    UNION ALL BY NAME
    SELECT * FROM vehicle_drops_old
),
pairs AS (
    SELECT DISTINCT nullif(registrationNumber, '') AS registration_number,
           nullif(concat_ws('-', companyId, code), '') AS vehicle_key
    FROM landing
)
SELECT registration_number, count(*) AS key_count, list_sort(list(vehicle_key)) AS vehicle_keys
FROM pairs
WHERE registration_number IS NOT NULL AND vehicle_key IS NOT NULL
GROUP BY registration_number
HAVING count(*) >= 2
