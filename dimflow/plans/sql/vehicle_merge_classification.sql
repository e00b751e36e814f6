SELECT s.load_seq, s.vehicle_key, s.last_modified_date,
       CASE
         WHEN s.vehicle_key IS NOT NULL AND EXISTS (SELECT 1 FROM vehicle_dim d WHERE d.is_current AND d.vehicle_key = s.vehicle_key
                                                    AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date) THEN 'overwrite'
         WHEN s.vehicle_key IS NOT NULL AND EXISTS (SELECT 1 FROM vehicle_dim d WHERE d.is_current AND d.vehicle_key = s.vehicle_key)
              AND NOT EXISTS (SELECT 1 FROM vehicle_dim d WHERE d.vehicle_key IS NOT DISTINCT FROM s.vehicle_key
                              AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date) THEN 'close_and_insert'
         WHEN s.vehicle_key IS NOT NULL AND EXISTS (SELECT 1 FROM vehicle_dim d WHERE d.is_current AND d.vehicle_key = s.vehicle_key) THEN 'close_only'
         WHEN NOT EXISTS (SELECT 1 FROM vehicle_dim d WHERE d.vehicle_key IS NOT DISTINCT FROM s.vehicle_key
                          AND d.last_modified_date IS NOT DISTINCT FROM s.last_modified_date) THEN 'insert'
         ELSE 'none'
       END AS action
FROM vehicle_stage_loads s
