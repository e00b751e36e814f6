SELECT path,
       nullif(regexp_extract(path, 'year=(\d{4})', 1), '') AS ingest_year,
       lpad(regexp_extract(path, 'month=(\d{1,2})', 1), 2, '0') AS ingest_month,
       lpad(regexp_extract(path, 'day=(\d{1,2})', 1), 2, '0') AS ingest_day
FROM station_files
