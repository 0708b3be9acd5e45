WITH pooled AS (
    SELECT *, false AS released FROM county_tracker
    UNION ALL BY NAME SELECT *, true AS released FROM county_releases
),
versions AS (
    SELECT region_id, property_type, period_begin, last_updated, median_list_price AS label,
        list_transform([
            homes_sold, pending_sales, new_listings, inventory, median_list_price, median_ppsf, median_list_ppsf,
            avg_sale_to_list, sold_above_list, median_dom, off_market_in_two_weeks, inventory_yoy,
            median_sale_price_yoy, new_listings_yoy, pending_sales_yoy, months_of_supply, price_drops
        ]::DOUBLE[], lambda x: if(isfinite(x), x, 0)) AS features,
        last_updated < max(last_updated) OVER (PARTITION BY region_id, property_type, period_begin) AS restated
    FROM pooled
    QUALIFY row_number() OVER (PARTITION BY region_id, property_type, period_begin, last_updated ORDER BY released) = 1
)
SELECT target.region_id, target.property_type, target.period_begin, target.label,
    known.period_begin AS source_month, known.last_updated AS source_updated, known.features,
    known.restated AS restated_later
FROM versions target
LEFT JOIN versions known
    ON known.region_id = target.region_id AND known.property_type = target.property_type
    AND known.period_begin < target.period_begin AND known.last_updated < target.period_begin
WHERE NOT target.restated AND isfinite(target.label)
QUALIFY row_number() OVER (
    PARTITION BY target.region_id, target.property_type, target.period_begin
    ORDER BY known.period_begin DESC, known.last_updated DESC
) = 1
