WITH trackers AS (
    SELECT 'state' AS geo_level, * FROM state_tracker
    UNION ALL BY NAME SELECT 'county' AS geo_level, * FROM county_tracker
    UNION ALL BY NAME SELECT 'zip' AS geo_level, * FROM zip_tracker
    UNION ALL BY NAME SELECT 'neighborhood' AS geo_level, * FROM neighborhood_tracker
),
checked AS (
    SELECT *, concat_ws(
        ',',
        if(len(list_filter([median_list_price, median_sale_price], lambda x: isfinite(x) AND x <= 0)) > 0,
            'bad_price', NULL),
        if(len(list_filter(
            [sold_above_list, off_market_in_two_weeks, price_drops], lambda x: isfinite(x) AND (x < 0 OR x > 1)
        )) > 0, 'bad_share', NULL),
        if(isfinite(if(geo_level = 'county', median_list_price, median_sale_price)), NULL, 'missing_label'),
        if(regexp_matches(region, '[^ ]'), NULL, 'missing_region'),
        if(len(list_filter(
            [homes_sold, pending_sales, new_listings, inventory, median_dom], lambda x: isfinite(x) AND x < 0
        )) > 0, 'negative_value', NULL)
    ) AS broken_rules
    FROM trackers
)
SELECT geo_level, region_id, property_type, period_begin, last_updated, broken_rules, count(*) AS n_occurrences
FROM checked
WHERE broken_rules != ''
GROUP BY ALL
