WITH trackers AS (
    SELECT 'state' AS geo_level, * FROM state_tracker
    UNION ALL BY NAME SELECT 'county' AS geo_level, * FROM county_tracker
    UNION ALL BY NAME SELECT 'zip' AS geo_level, * FROM zip_tracker
    UNION ALL BY NAME SELECT 'neighborhood' AS geo_level, * FROM neighborhood_tracker
),
judged AS (
    SELECT
        geo_level,
        isfinite(if(geo_level = 'county', median_list_price, median_sale_price)) IS TRUE AS labelled,
        row_number() OVER (PARTITION BY geo_level, region_id, property_type, period_begin, last_updated) > 1 AS is_copy,
        ('0x' || md5(concat_ws('|', '42', region_id, property_type, period_begin))[1:8])::BIGINT AS h
    FROM trackers
)
SELECT
    geo_level,
    count(*) AS n_read,
    count(*) FILTER (NOT labelled) AS n_dropped_unlabelled,
    count(*) FILTER (labelled AND is_copy) AS n_dropped_copies,
    count(*) FILTER (labelled AND NOT is_copy) AS n_clean,
    count(*) FILTER (labelled AND NOT is_copy AND h // 7500 % 100 < 15) AS n_sampled
FROM judged
GROUP BY geo_level
