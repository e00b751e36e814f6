WITH ordered AS (
    SELECT vehicle_key, last_modified_date, valid_from, valid_to,
           lag(valid_from) OVER w AS previous_valid_from,
           lag(valid_to) OVER w AS previous_valid_to,
           row_number() OVER w AS rn
    FROM vehicle_dim
    WHERE vehicle_key IS NOT NULL AND valid_from IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_key ORDER BY valid_from ASC, valid_to ASC NULLS LAST, last_modified_date ASC NULLS FIRST)
),
judged AS (
    SELECT vehicle_key, previous_valid_from, previous_valid_to, valid_from, last_modified_date,
           CASE WHEN previous_valid_to IS NULL OR previous_valid_to > valid_from THEN 'overlap'
                WHEN previous_valid_to < valid_from THEN 'gap' END AS kind
    FROM ordered
    WHERE rn > 1
)
SELECT * FROM judged WHERE kind IS NOT NULL
