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
)
SELECT
    file_id,
    line_no,
    geo_level,
    field['region_id'].integer AS region_id,
    field['property_type'].text AS property_type,
    field['period_begin'].date AS period_begin,
    field['last_updated'].time AS last_updated,
    field['region'].text AS region,
    field['state_code'].text AS state_code,
    field['metro_id'].integer AS metro_id,
    field['homes_sold'].integer AS homes_sold,
    field['pending_sales'].integer AS pending_sales,
    field['new_listings'].integer AS new_listings,
    field['inventory'].integer AS inventory,
    field['median_list_price'].double AS median_list_price,
    field['median_ppsf'].double AS median_ppsf,
    field['median_list_ppsf'].double AS median_list_ppsf,
    field['avg_sale_to_list'].double AS avg_sale_to_list,
    field['sold_above_list'].double AS sold_above_list,
    field['median_dom'].double AS median_dom,
    field['off_market_in_two_weeks'].double AS off_market_in_two_weeks,
    field['inventory_yoy'].double AS inventory_yoy,
    field['median_sale_price_yoy'].double AS median_sale_price_yoy,
    field['new_listings_yoy'].double AS new_listings_yoy,
    field['pending_sales_yoy'].double AS pending_sales_yoy,
    field['months_of_supply'].double AS months_of_supply,
    field['price_drops'].double AS price_drops,
    field['median_sale_price'].double AS median_sale_price
FROM typed
WHERE region_id IS NOT NULL AND property_type IS NOT NULL AND period_begin IS NOT NULL AND last_updated IS NOT NULL
