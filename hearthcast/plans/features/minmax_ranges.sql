WITH complete AS (
    SELECT *, [
        homes_sold, pending_sales, new_listings, inventory, median_list_price, median_ppsf, median_list_ppsf,
        avg_sale_to_list, sold_above_list, median_dom, off_market_in_two_weeks, inventory_yoy, median_sale_price_yoy
    ]::DOUBLE[] AS features,
        ('0x' || md5(concat_ws('|', '42', region_id, property_type, period_begin))[1:8])::BIGINT % 100 < 80 AS is_train
    FROM neighborhood_tracker
    WHERE isfinite(median_sale_price) AND len(list_filter(features, lambda x: isfinite(x))) = 13
),
cells AS (SELECT generate_subscripts(features, 1) AS slot, unnest(features) AS value FROM complete WHERE is_train),
names AS (
    SELECT unnest(range(1, 14)) AS slot, unnest([
        'homes_sold', 'pending_sales', 'new_listings', 'inventory', 'median_list_price', 'median_ppsf',
        'median_list_ppsf', 'avg_sale_to_list', 'sold_above_list', 'median_dom', 'off_market_in_two_weeks',
        'inventory_yoy', 'median_sale_price_yoy'
    ]) AS feature
)
SELECT feature, min(value) AS min_value, max(value) AS max_value, count(value) AS n_train
FROM names LEFT JOIN cells USING (slot)
GROUP BY feature
