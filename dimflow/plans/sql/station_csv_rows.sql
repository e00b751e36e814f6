WITH files AS (
    SELECT path, modified_at, regexp_replace(content, '^' || chr(65279), '') AS body
    FROM station_files
),
split AS (
    SELECT path, modified_at,
           list_transform(string_split(body, chr(10)), lambda l: regexp_replace(l, chr(13) || '$', '')) AS ls
    FROM files
),
parsed AS (
    SELECT path, modified_at,
           CASE WHEN ls[1] = '' THEN [] ELSE
             list_transform(regexp_extract_all(';' || ls[1], ';("(?:[^"]|"")*"|[^;]*)', 1),
               lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                              THEN replace(f[2:-2], '""', '"') ELSE f END)
           END AS header,
           list_filter(ls[2:], lambda l: l <> '') AS data
    FROM split
),
lines AS (
    SELECT path, modified_at, header, unnest(data) AS line, generate_subscripts(data, 1) AS record_no
    FROM parsed
),
fields AS (
    SELECT path, modified_at, header, CAST(record_no AS INTEGER) AS record_no,
           list_transform(regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1),
             lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                            THEN replace(f[2:-2], '""', '"') ELSE f END) AS vals
    FROM lines
),
records AS (
    SELECT path, modified_at, record_no,
           CASE WHEN list_position(header, 'tokheim_id_company_station') > 0 THEN vals[list_position(header, 'tokheim_id_company_station')] END AS tokheim_id_company_station,
           CASE WHEN list_position(header, 'sap_station_number') > 0 THEN vals[list_position(header, 'sap_station_number')] END AS sap_station_number,
           CASE WHEN list_position(header, 'station_name') > 0 THEN vals[list_position(header, 'station_name')] END AS station_name,
           CASE WHEN list_position(header, 'note') > 0 THEN vals[list_position(header, 'note')] END AS note
    FROM fields
)
SELECT path, record_no, tokheim_id_company_station, sap_station_number, station_name, note FROM records
