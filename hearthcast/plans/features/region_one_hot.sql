WITH listings AS (
    SELECT *, list_transform([
        homes_sold, pending_sales, new_listings, inventory, median_ppsf, median_list_ppsf, avg_sale_to_list,
        sold_above_list, median_dom, off_market_in_two_weeks, inventory_yoy, median_sale_price_yoy,
        new_listings_yoy, pending_sales_yoy, months_of_supply, price_drops
    ]::DOUBLE[], lambda x: if(isfinite(x), x, 0)) || [month(period_begin), year(period_begin)] AS features
    FROM county_tracker
    WHERE isfinite(median_list_price)
),
sided AS (
    SELECT *, ('0x' || md5(concat_ws('|', '42', region_id, property_type, period_begin))[1:8])::BIGINT % 100 < 80
        AS is_train
    FROM listings
),
dictionary AS (
    SELECT region, 17 + row_number() OVER (ORDER BY count(*) DESC, region) AS slot
    FROM sided
    WHERE is_train AND region IS NOT NULL
    GROUP BY region
)
SELECT
    region_id, property_type, period_begin, last_updated, is_train,
    (SELECT 18 + count(*) FROM dictionary)::INTEGER AS vector_size,
    (list_filter(range(18), lambda i: features[i + 1] != 0) || if(slot IS NULL, [], [slot]))::INTEGER[] AS slots,
    list_filter(features, lambda x: x != 0) || if(slot IS NULL, [], [1]) AS slot_values
FROM sided LEFT JOIN dictionary USING (region)
