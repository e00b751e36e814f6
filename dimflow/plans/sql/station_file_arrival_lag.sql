WITH dated AS (
    SELECT path, modified_at,
           try_strptime(regexp_extract(path, 'year=(\d{4})', 1) || '-' ||
                        regexp_extract(path, 'month=(\d{1,2})', 1) || '-' ||
                        regexp_extract(path, 'day=(\d{1,2})', 1), '%Y-%m-%d') AS d
    FROM station_files
    WHERE regexp_extract(path, 'year=(\d{4})', 1) <> ''
      AND regexp_extract(path, 'month=(\d{1,2})', 1) <> ''
      AND regexp_extract(path, 'day=(\d{1,2})', 1) <> ''
)
SELECT path, CAST(d AS DATE) AS folder_date, modified_at,
       CAST(CAST(modified_at AT TIME ZONE 'UTC' AS DATE) - CAST(d AS DATE) AS INTEGER) AS lag_days
FROM dated WHERE d IS NOT NULL
