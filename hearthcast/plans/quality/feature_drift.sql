WITH pooled AS (
    SELECT *, true AS is_old FROM county_tracker
    UNION ALL BY NAME SELECT *, false AS is_old FROM county_releases
),
cells AS (
    SELECT is_old, unnest([
        'homes_sold', 'pending_sales', 'new_listings', 'inventory', 'median_list_price', 'median_ppsf',
        'median_list_ppsf', 'avg_sale_to_list', 'sold_above_list', 'median_dom', 'off_market_in_two_weeks',
        'inventory_yoy', 'median_sale_price_yoy', 'new_listings_yoy', 'pending_sales_yoy', 'months_of_supply',
        'price_drops', 'median_sale_price'
    ]) AS measure, unnest([
        homes_sold, pending_sales, new_listings, inventory, median_list_price, median_ppsf, median_list_ppsf,
        avg_sale_to_list, sold_above_list, median_dom, off_market_in_two_weeks, inventory_yoy,
        median_sale_price_yoy, new_listings_yoy, pending_sales_yoy, months_of_supply, price_drops, median_sale_price
    ]::DOUBLE[]) AS value
    FROM pooled
),
usable AS (SELECT is_old, measure, if(isfinite(value), value, NULL) AS value FROM cells),
stepped AS (
    SELECT *,
        count(value) FILTER (is_old) OVER upto / nullif(count(value) FILTER (is_old) OVER whole, 0) AS old_share,
        count(value) FILTER (NOT is_old) OVER upto / nullif(count(value) FILTER (NOT is_old) OVER whole, 0) AS new_share
    FROM usable
    WINDOW whole AS (PARTITION BY measure), upto AS (PARTITION BY measure ORDER BY value)
),
names AS (
    SELECT unnest([
        'homes_sold', 'pending_sales', 'new_listings', 'inventory', 'median_list_price', 'median_ppsf',
        'median_list_ppsf', 'avg_sale_to_list', 'sold_above_list', 'median_dom', 'off_market_in_two_weeks',
        'inventory_yoy', 'median_sale_price_yoy', 'new_listings_yoy', 'pending_sales_yoy', 'months_of_supply',
        'price_drops', 'median_sale_price'
    ]) AS measure
)
SELECT
    measure,
    count(value) FILTER (is_old) AS n_old,
    count(value) FILTER (NOT is_old) AS n_new,
    avg(value) FILTER (is_old) AS mean_old,
    avg(value) FILTER (NOT is_old) AS mean_new,
    avg((value IS NULL)::DOUBLE) FILTER (is_old) AS missing_old,
    avg((value IS NULL)::DOUBLE) FILTER (NOT is_old) AS missing_new,
    max(abs(old_share - new_share)) AS ks_distance
FROM names LEFT JOIN stepped USING (measure)
GROUP BY measure
