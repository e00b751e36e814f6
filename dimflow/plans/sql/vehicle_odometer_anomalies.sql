SELECT vehicle_key, last_modified_date, initial_odometer, last_odometer,
       CAST(initial_odometer - last_odometer AS INTEGER) AS shortfall_km
FROM vehicle_dim
WHERE is_current AND initial_odometer IS NOT NULL AND last_odometer IS NOT NULL
  AND last_odometer < initial_odometer
