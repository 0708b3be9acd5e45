WITH newest AS (
    SELECT * FROM county_tracker
    QUALIFY row_number() OVER (
        PARTITION BY region_id, property_type, period_begin ORDER BY last_updated DESC
    ) = 1
),
priced AS (SELECT * FROM newest WHERE isfinite(median_sale_price) AND median_sale_price > 0),
changes AS (
    SELECT earlier.*, ln(later.median_sale_price) - ln(earlier.median_sale_price) AS change
    FROM priced earlier JOIN priced later
        ON later.region_id = earlier.region_id
        AND later.property_type = earlier.property_type
        AND later.period_begin = earlier.period_begin + INTERVAL 12 MONTH
)
SELECT
    property_type, indicator,
    count(*) AS n_pairs,
    CASE WHEN min(value) < max(value) AND min(change) < max(change) THEN corr(change, value) END AS correlation,
    CASE WHEN min(value) < max(value) THEN regr_slope(change, value) END AS slope
FROM changes UNPIVOT (value FOR indicator IN (
    avg_sale_to_list, sold_above_list, median_dom, off_market_in_two_weeks,
    inventory_yoy, new_listings_yoy, pending_sales_yoy, months_of_supply, price_drops
))
WHERE isfinite(value)
GROUP BY property_type, indicator
