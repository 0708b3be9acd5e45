WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        ) END AS fields
    FROM tracker_csv_lines
),
headers AS (SELECT file_id, line_text, fields FROM split WHERE line_no = 1),
cells AS (
    SELECT l.file_id, generate_subscripts(l.fields, 1) AS column_no, unnest(l.fields) AS text
    FROM split l JOIN headers h ON l.file_id = h.file_id
    WHERE l.line_text != h.line_text AND len(l.fields) = len(h.fields)
),
fits AS (
    SELECT *,
        regexp_full_match(text, '-?\d+') AND try_cast(text AS BIGINT) IS NOT NULL AS is_integer,
        regexp_full_match(text, '-?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(try_cast(text AS DOUBLE)), false) AS is_double,
        regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) IS NOT NULL AS is_date,
        regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND try_strptime(text, '%Y-%m-%d %H:%M:%S') IS NOT NULL AS is_time
    FROM cells
),
names AS (SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name FROM headers)
SELECT
    file_id,
    column_no::INTEGER AS column_no,
    column_name,
    CASE
        WHEN bool_and(is_integer) FILTER (text != '') THEN 'bigint'
        WHEN bool_and(is_double) FILTER (text != '') THEN 'double'
        WHEN bool_and(is_date) FILTER (text != '') THEN 'date'
        WHEN bool_and(is_time) FILTER (text != '') THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (text != '') AS n_values,
    count(*) FILTER (text = '') AS n_empty,
    count(*) FILTER (text != '' AND NOT is_double) AS n_not_numeric
FROM names LEFT JOIN fits USING (file_id, column_no)
GROUP BY file_id, column_no, column_name
