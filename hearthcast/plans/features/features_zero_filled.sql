WITH delivered AS (
    SELECT *, [
        homes_sold, pending_sales, new_listings, inventory, median_list_price, median_ppsf, median_list_ppsf,
        avg_sale_to_list, sold_above_list, median_dom, off_market_in_two_weeks, inventory_yoy, median_sale_price_yoy
    ]::DOUBLE[] AS inputs
    FROM zip_tracker
)
SELECT
    region_id, property_type, period_begin, last_updated,
    list_transform(inputs, lambda x: if(isfinite(x), x, 0)) AS features,
    if(isfinite(median_sale_price), median_sale_price, 0) AS label,
    (13 - len(list_filter(inputs, lambda x: isfinite(x))))::INTEGER AS n_filled,
    isfinite(median_sale_price) IS NOT TRUE AS label_filled
FROM delivered
