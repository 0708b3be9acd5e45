WITH trackers AS (
    SELECT 'state' AS geo_level, * FROM state_tracker
    UNION ALL BY NAME SELECT 'county' AS geo_level, * FROM county_tracker
    UNION ALL BY NAME SELECT 'zip' AS geo_level, * FROM zip_tracker
    UNION ALL BY NAME SELECT 'neighborhood' AS geo_level, * FROM neighborhood_tracker
)
SELECT DISTINCT
    geo_level, region_id, property_type, period_begin, last_updated,
    if(geo_level = 'county', median_list_price, median_sale_price) AS label
FROM trackers
WHERE isfinite(label)
    AND ('0x' || md5(concat_ws('|', '42', region_id, property_type, period_begin))[1:8])::BIGINT // 7500 % 100 < 15
