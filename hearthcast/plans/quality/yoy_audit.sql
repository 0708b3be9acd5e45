WITH trackers AS (
    SELECT 'state' AS geo_level, * FROM state_tracker
    UNION ALL BY NAME SELECT 'county' AS geo_level, * FROM county_tracker
    UNION ALL BY NAME SELECT 'zip' AS geo_level, * FROM zip_tracker
    UNION ALL BY NAME SELECT 'neighborhood' AS geo_level, * FROM neighborhood_tracker
),
newest AS (
    SELECT *
    FROM trackers
    QUALIFY row_number() OVER (
        PARTITION BY geo_level, region_id, property_type, period_begin ORDER BY last_updated DESC
    ) = 1
),
cells AS (
    SELECT
        geo_level, region_id, property_type, period_begin,
        unnest(['inventory', 'median_sale_price', 'new_listings', 'pending_sales']) AS measure,
        unnest([inventory, median_sale_price, new_listings, pending_sales]) AS value,
        unnest([inventory_yoy, median_sale_price_yoy, new_listings_yoy, pending_sales_yoy]) AS yoy
    FROM newest
),
changes AS (
    SELECT
        c.geo_level, year(c.period_begin)::INTEGER AS year, c.measure,
        if(isfinite(c.yoy), c.yoy, NULL) AS stated,
        if(isfinite(c.value) AND isfinite(e.value) AND e.value > 0, c.value / e.value - 1, NULL) AS derived
    FROM cells c LEFT JOIN cells e
        ON c.geo_level = e.geo_level AND c.region_id = e.region_id AND c.property_type = e.property_type
        AND c.measure = e.measure AND e.period_begin = c.period_begin - INTERVAL 1 YEAR
)
SELECT
    geo_level, year, measure,
    count(*) FILTER (abs(stated - derived) <= 0.0001::DOUBLE) AS n_agree,
    count(*) FILTER (abs(stated - derived) > 0.0001::DOUBLE) AS n_differ,
    count(*) FILTER (stated IS NOT NULL AND derived IS NULL) AS n_stated_only,
    count(*) FILTER (stated IS NULL AND derived IS NOT NULL) AS n_derived_only,
    count(*) FILTER (stated IS NULL AND derived IS NULL) AS n_neither
FROM changes
GROUP BY ALL
