WITH trackers AS (
    SELECT 'state' AS geo_level, * FROM state_tracker
    UNION ALL BY NAME SELECT 'county' AS geo_level, * FROM county_tracker
    UNION ALL BY NAME SELECT 'zip' AS geo_level, * FROM zip_tracker
    UNION ALL BY NAME SELECT 'neighborhood' AS geo_level, * FROM neighborhood_tracker
),
cells AS (
    SELECT geo_level, unnest([
        'homes_sold', 'pending_sales', 'new_listings', 'inventory', 'median_list_price', 'median_ppsf',
        'median_list_ppsf', 'avg_sale_to_list', 'sold_above_list', 'median_dom', 'off_market_in_two_weeks',
        'inventory_yoy', 'median_sale_price_yoy', 'new_listings_yoy', 'pending_sales_yoy', 'months_of_supply',
        'price_drops', 'median_sale_price'
    ]) AS measure, unnest([
        homes_sold, pending_sales, new_listings, inventory, median_list_price, median_ppsf, median_list_ppsf,
        avg_sale_to_list, sold_above_list, median_dom, off_market_in_two_weeks, inventory_yoy,
        median_sale_price_yoy, new_listings_yoy, pending_sales_yoy, months_of_supply, price_drops, median_sale_price
    ]::DOUBLE[]) AS value
    FROM trackers
)
SELECT
    geo_level,
    measure,
    count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (NOT isfinite(value)) AS n_nonfinite,
    count(*) FILTER (isfinite(value)) AS n_finite,
    count(*) FILTER (value = 0) AS n_zero,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value,
    stddev_pop(value) FILTER (isfinite(value)) AS stddev_value
FROM cells
GROUP BY ALL
