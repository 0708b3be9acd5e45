WITH trackers AS (
    SELECT 'state' AS geo_level, * FROM state_tracker
    UNION ALL BY NAME SELECT 'county' AS geo_level, * FROM county_tracker
    UNION ALL BY NAME SELECT 'zip' AS geo_level, * FROM zip_tracker
    UNION ALL BY NAME SELECT 'neighborhood' AS geo_level, * FROM neighborhood_tracker
),
hashed AS (
    SELECT DISTINCT geo_level, region_id, property_type, period_begin,
        ('0x' || md5(concat_ws('|', '42', region_id, property_type, period_begin))[1:8])::BIGINT AS h
    FROM trackers
)
SELECT
    geo_level, region_id, property_type, period_begin,
    if(h % 100 < if(geo_level = 'state', 85, 80), 'train', 'test') AS split,
    if(split = 'train', if(h // 100 % 5 = 0, 'validate', 'fit'), NULL) AS holdout,
    if(split = 'train', h // 500 % if(geo_level = 'state', 5, 3), NULL)::INTEGER AS fold
FROM hashed
