WITH pooled AS (
    SELECT *, false AS released FROM county_tracker
    UNION ALL BY NAME SELECT *, true AS released FROM county_releases
),
versions AS (
    SELECT *, list_transform([
        homes_sold, pending_sales, new_listings, inventory, median_list_price, median_ppsf, median_list_ppsf,
        avg_sale_to_list, sold_above_list, median_dom, off_market_in_two_weeks, inventory_yoy,
        median_sale_price_yoy, new_listings_yoy, pending_sales_yoy, months_of_supply, price_drops, median_sale_price
    ]::DOUBLE[], lambda x: if(isfinite(x), x, NULL)) AS measures,
        if(isfinite(median_sale_price) AND median_sale_price > 0, median_sale_price, NULL) AS price
    FROM pooled
    QUALIFY row_number() OVER (PARTITION BY region_id, property_type, period_begin, last_updated ORDER BY released) = 1
),
chained AS (
    SELECT *,
        (row_number() OVER month)::INTEGER AS version_no,
        lag(last_updated) OVER month AS previous_updated,
        homes_sold - lag(homes_sold) OVER month AS homes_sold_change,
        price / lag(price) OVER month AS price_ratio,
        lag(measures) OVER month AS previous_measures,
        lead(last_updated) OVER month IS NULL AS is_current
    FROM versions
    WINDOW month AS (PARTITION BY region_id, property_type, period_begin ORDER BY last_updated)
)
SELECT
    region_id, property_type, period_begin, version_no, last_updated, previous_updated, homes_sold_change, price_ratio,
    len(list_filter(range(1, 19), lambda i: measures[i] IS DISTINCT FROM previous_measures[i]))::INTEGER AS n_changed,
    is_current
FROM chained
WHERE version_no > 1
