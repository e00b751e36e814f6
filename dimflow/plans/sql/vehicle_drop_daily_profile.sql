WITH both_tables AS (
    SELECT *, 30 AS schema_columns FROM vehicle_drops
    UNION ALL BY NAME
    SELECT *, 20 AS schema_columns FROM vehicle_drops_old
),
per_row AS (
    SELECT *, count(*) AS n FROM both_tables GROUP BY ALL
)
SELECT ingest_year, ingest_month, ingest_day,
       sum(n) AS rows,
       count(DISTINCT nullif(concat_ws('-', companyId, code), '')) AS vehicles,
       sum(CASE WHEN CAST(ingest_timestamp AT TIME ZONE 'UTC' AS DATE) > make_date(ingest_year, ingest_month, ingest_day) THEN n ELSE 0 END) AS late_rows,
       sum(n) - count(*) AS repeated_rows,
       CAST(max(schema_columns) AS INTEGER) AS schema_columns
FROM per_row
GROUP BY ingest_year, ingest_month, ingest_day
