WITH per_key AS (
    SELECT load_seq, vehicle_key, count(*) AS n
    FROM vehicle_stage_loads GROUP BY load_seq, vehicle_key
)
SELECT l.load_seq,
       count(*) AS rows,
       count(*) FILTER (WHERE vehicle_key IS NULL) AS null_keys,
       count(*) FILTER (WHERE last_modified_date IS NULL) AS null_versions,
       (SELECT count(*) FROM per_key p WHERE p.load_seq = l.load_seq AND p.vehicle_key IS NOT NULL AND p.n > 1) AS repeated_keys,
       (SELECT count(DISTINCT s.vehicle_key) FROM vehicle_stage_loads s
         WHERE s.load_seq = l.load_seq AND s.vehicle_key IS NOT NULL
           AND s.vehicle_key NOT IN (SELECT vehicle_key FROM vehicle_dim WHERE vehicle_key IS NOT NULL)) AS new_keys,
       (SELECT count(*) FROM per_key p WHERE p.load_seq = l.load_seq AND p.vehicle_key IS NOT NULL AND p.n > 1) > 0 AS rejected
FROM vehicle_stage_loads l
GROUP BY l.load_seq
