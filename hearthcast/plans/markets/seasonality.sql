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
dated AS (SELECT *, year(period_begin) AS year FROM newest),
full_years AS (
    SELECT geo_level, region_id, property_type, year, avg(price) AS mean_price, avg(homes_sold) AS mean_sales
    FROM dated
    GROUP BY ALL
    HAVING count(*) FILTER (price IS NOT NULL AND homes_sold > 0) = 12
)
SELECT
    geo_level, property_type, month(period_begin)::INTEGER AS month,
    count(*) AS n_years,
    avg(price / mean_price) AS price_factor,
    avg(homes_sold / mean_sales) AS sales_factor
FROM dated JOIN full_years USING (geo_level, region_id, property_type, year)
GROUP BY ALL
