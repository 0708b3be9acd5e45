WITH listings AS (
    SELECT *, list_transform([
        homes_sold, pending_sales, new_listings, inventory, median_ppsf, median_list_ppsf, avg_sale_to_list,
        sold_above_list, median_dom, off_market_in_two_weeks, inventory_yoy, median_sale_price_yoy,
        new_listings_yoy, pending_sales_yoy, months_of_supply, price_drops
    ]::DOUBLE[], lambda x: if(isfinite(x), x, 0)) || [month(period_begin), year(period_begin)] AS features
    FROM county_tracker
    WHERE isfinite(median_list_price)
)
SELECT
    region_id, property_type, period_begin, last_updated, features,
    median_list_price AS label_raw,
    CASE WHEN median_list_price > -1 THEN ln(1 + median_list_price) END AS label_log
FROM listings
