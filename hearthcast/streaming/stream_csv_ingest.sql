WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        ) END AS fields
    FROM tracker_csv_lines
),
records AS (
    SELECT l.file_id, l.line_no, l.geo_level, l.fields, list_transform(h.fields, lambda f: lower(f)) AS names
    FROM split l JOIN split h ON l.file_id = h.file_id AND h.line_no = 1
    WHERE l.line_no != 1 AND len(l.fields) = len(h.fields)
),
cells AS (
    SELECT file_id, line_no, geo_level, name, nullif(nullif(fields[list_position(names, name)], ''), 'NA') AS text
    FROM records, unnest(list_distinct(names)) AS header(name)
),
typed AS (
    SELECT file_id, line_no, geo_level, map(list(name), list({
        'text': text,
        'integer': if(regexp_full_match(text, '-?\d+(\.0)?'), try_cast(split_part(text, '.', 1) AS BIGINT), NULL),
        'double': if(
            regexp_full_match(text, '-?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(text AS DOUBLE)),
            try_cast(text AS DOUBLE), NULL
        ),
        'date': if(regexp_full_match(text, '\d{4}-\d\d-\d\d'), try_cast(text AS DATE), NULL),
        'time': if(
            regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'), try_strptime(text, '%Y-%m-%d %H:%M:%S'), NULL
        )
    })) AS field
    FROM cells
    GROUP BY ALL
),
judged AS (
    SELECT
        file_id,
        line_no,
        field['period_begin'].date AS period_begin,
        field['median_sale_price'].double AS median_sale_price,
        field['region_id'].integer IS NOT NULL AND field['property_type'].text IS NOT NULL
            AND period_begin IS NOT NULL AND field['last_updated'].time IS NOT NULL AS has_key
    FROM typed
)
SELECT
    file_id,
    count(*) FILTER (has_key) AS n_accepted,
    count(*) FILTER (has_key IS NULL AND line_no != 1) AS n_malformed,
    count(*) FILTER (NOT has_key) AS n_bad_key,
    count(median_sale_price) FILTER (has_key) AS n_priced,
    max(period_begin) FILTER (has_key) AS last_period
FROM tracker_csv_lines LEFT JOIN judged USING (file_id, line_no)
GROUP BY file_id
