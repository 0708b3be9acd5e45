WITH trackers AS (
    SELECT 'state' AS geo_level, * FROM state_tracker
    UNION ALL BY NAME SELECT 'county' AS geo_level, * FROM county_tracker
    UNION ALL BY NAME SELECT 'zip' AS geo_level, * FROM zip_tracker
    UNION ALL BY NAME SELECT 'neighborhood' AS geo_level, * FROM neighborhood_tracker
)
SELECT
    geo_level,
    region,
    count(*) AS n_rows,
    (row_number() OVER (PARTITION BY geo_level ORDER BY count(*) DESC, region) - 1)::INTEGER AS region_index
FROM trackers
WHERE region IS NOT NULL
GROUP BY geo_level, region
