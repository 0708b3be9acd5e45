WITH trackers AS (
    SELECT 'state' AS geo_level, * FROM state_tracker
    UNION ALL BY NAME SELECT 'neighborhood' AS geo_level, * FROM neighborhood_tracker
)
SELECT geo_level, region_id, property_type, period_begin, last_updated, [
    homes_sold, pending_sales, new_listings, inventory, median_list_price, median_ppsf, median_list_ppsf,
    avg_sale_to_list, sold_above_list, median_dom, off_market_in_two_weeks, inventory_yoy, median_sale_price_yoy
]::DOUBLE[] AS features, median_sale_price AS label
FROM trackers
WHERE isfinite(label) AND len(list_filter(features, lambda x: isfinite(x))) = 13
