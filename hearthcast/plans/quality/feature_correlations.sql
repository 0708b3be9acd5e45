WITH trackers AS (
    SELECT 'state' AS geo_level, * FROM state_tracker
    UNION ALL BY NAME SELECT 'county' AS geo_level, * FROM county_tracker
    UNION ALL BY NAME SELECT 'zip' AS geo_level, * FROM zip_tracker
    UNION ALL BY NAME SELECT 'neighborhood' AS geo_level, * FROM neighborhood_tracker
),
measured AS (
    SELECT geo_level, [
        homes_sold, pending_sales, new_listings, inventory, median_list_price, median_ppsf, median_list_ppsf,
        avg_sale_to_list, sold_above_list, median_dom, off_market_in_two_weeks, inventory_yoy,
        median_sale_price_yoy, new_listings_yoy, pending_sales_yoy, months_of_supply, price_drops, median_sale_price
    ]::DOUBLE[] AS measures, unnest(range(1, 18)) AS a
    FROM trackers
),
paired AS (SELECT *, unnest(range(a + 1, 19)) AS b FROM measured),
correlated AS (
    SELECT
        geo_level, a, b,
        count(*) FILTER (usable) AS n_rows,
        corr(x, y) FILTER (usable) AS correlation
    FROM (SELECT geo_level, a, b, measures[a] AS x, measures[b] AS y, isfinite(x) AND isfinite(y) AS usable FROM paired)
    GROUP BY ALL
),
named AS (
    SELECT *, [
        'homes_sold', 'pending_sales', 'new_listings', 'inventory', 'median_list_price', 'median_ppsf',
        'median_list_ppsf', 'avg_sale_to_list', 'sold_above_list', 'median_dom', 'off_market_in_two_weeks',
        'inventory_yoy', 'median_sale_price_yoy', 'new_listings_yoy', 'pending_sales_yoy', 'months_of_supply',
        'price_drops', 'median_sale_price'
    ] AS names
    FROM correlated
)
SELECT
    geo_level, names[a] AS measure_a, names[b] AS measure_b, n_rows,
    if(isfinite(correlation), correlation, NULL) AS correlation
FROM named
