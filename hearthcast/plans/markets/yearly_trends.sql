WITH trackers AS (
    SELECT 'state' AS geo_level, * FROM state_tracker
    UNION ALL BY NAME SELECT 'county' AS geo_level, * FROM county_tracker
    UNION ALL BY NAME SELECT 'zip' AS geo_level, * FROM zip_tracker
    UNION ALL BY NAME SELECT 'neighborhood' AS geo_level, * FROM neighborhood_tracker
),
newest AS (
    SELECT *, CASE WHEN isfinite(median_sale_price) AND median_sale_price > 0 THEN median_sale_price END AS price
    FROM trackers
    QUALIFY row_number() OVER (
        PARTITION BY geo_level, region_id, property_type, period_begin ORDER BY last_updated DESC
    ) = 1
),
years AS (
    SELECT
        geo_level, region_id, property_type, year(period_begin)::INTEGER AS year,
        count(*) AS n_months, count(price) AS n_priced, sum(homes_sold)::BIGINT AS homes_sold,
        median(price) AS median_price
    FROM newest
    GROUP BY ALL
)
SELECT c.*, c.median_price / e.median_price - 1 AS price_growth
FROM years c LEFT JOIN years e
    ON c.geo_level = e.geo_level AND c.region_id = e.region_id AND c.property_type = e.property_type
    AND e.year = c.year - 1
