WITH trackers AS (
    SELECT 'state' AS geo_level, * FROM state_tracker
    UNION ALL BY NAME SELECT 'county' AS geo_level, * FROM county_tracker
    UNION ALL BY NAME SELECT 'zip' AS geo_level, * FROM zip_tracker
    UNION ALL BY NAME SELECT 'neighborhood' AS geo_level, * FROM neighborhood_tracker
),
placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY geo_level, region_id, property_type, period_begin, last_updated) > 1 AS is_copy,
        last_updated < max(last_updated) OVER (PARTITION BY geo_level, region_id, property_type, period_begin) AS is_old
    FROM trackers
)
SELECT
    geo_level,
    year(period_begin)::INTEGER AS year,
    count(*) AS n_input,
    count(*) FILTER (is_copy) AS n_copies,
    count(*) FILTER (is_old AND NOT is_copy) AS n_superseded,
    count(*) FILTER (NOT is_old AND NOT is_copy) AS n_stored,
    count(DISTINCT region_id) AS n_regions,
    count(*) FILTER (NOT is_old AND NOT is_copy AND isfinite(median_sale_price)) AS n_priced,
    (sum(homes_sold) FILTER (NOT is_old AND NOT is_copy))::BIGINT AS homes_sold
FROM placed
GROUP BY ALL
