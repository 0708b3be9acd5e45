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
ranges AS (SELECT slot, {'low': min(value), 'span': max(value) - min(value)} AS bounds FROM cells GROUP BY slot),
bounded AS (SELECT *, (SELECT list(bounds ORDER BY slot) FROM ranges) AS b FROM complete),
scaled AS (
    SELECT *, list_transform(features, lambda x, i: if(b[i].span = 0, 0.5, (x - b[i].low) / b[i].span)) AS s
    FROM bounded
    WHERE b IS NOT NULL
)
SELECT
    region_id, property_type, period_begin, last_updated, is_train,
    s[1] AS homes_sold,
    s[2] AS pending_sales,
    s[3] AS new_listings,
    s[4] AS inventory,
    s[5] AS median_list_price,
    s[6] AS median_ppsf,
    s[7] AS median_list_ppsf,
    s[8] AS avg_sale_to_list,
    s[9] AS sold_above_list,
    s[10] AS median_dom,
    s[11] AS off_market_in_two_weeks,
    s[12] AS inventory_yoy,
    s[13] AS median_sale_price_yoy,
    median_sale_price AS label
FROM scaled
