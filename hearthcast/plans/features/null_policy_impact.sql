WITH trackers AS (
    SELECT 'state' AS geo_level, * FROM state_tracker
    UNION ALL BY NAME SELECT 'county' AS geo_level, * FROM county_tracker
    UNION ALL BY NAME SELECT 'zip' AS geo_level, * FROM zip_tracker
    UNION ALL BY NAME SELECT 'neighborhood' AS geo_level, * FROM neighborhood_tracker
),
judged AS (
    SELECT geo_level, unnest(['skip', 'fill_features', 'fill_all']) AS policy, 14 - len(list_filter([
        homes_sold, pending_sales, new_listings, inventory, median_list_price, median_ppsf, median_list_ppsf,
        avg_sale_to_list, sold_above_list, median_dom, off_market_in_two_weeks, inventory_yoy,
        median_sale_price_yoy, median_sale_price
    ]::DOUBLE[], lambda x: isfinite(x))) AS n_missing,
        isfinite(median_sale_price) IS TRUE AS has_label,
        if(has_label, median_sale_price, 0) AS label
    FROM trackers
),
marked AS (
    SELECT *, CASE policy WHEN 'skip' THEN n_missing = 0 WHEN 'fill_features' THEN has_label ELSE true END AS kept
    FROM judged
)
SELECT
    geo_level,
    policy,
    count(*) FILTER (kept) AS n_kept,
    count(*) FILTER (NOT kept) AS n_dropped,
    coalesce(sum(n_missing) FILTER (kept), 0)::BIGINT AS n_filled,
    avg(label) FILTER (kept) AS label_mean,
    stddev_pop(label) FILTER (kept) AS label_stddev
FROM marked
GROUP BY geo_level, policy
