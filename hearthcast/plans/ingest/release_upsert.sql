WITH pooled AS (
    SELECT *, false AS released FROM county_tracker
    UNION ALL BY NAME SELECT *, true AS released FROM county_releases
)
SELECT
    region_id, property_type, period_begin, last_updated,
    CASE
        WHEN bool_and(released) OVER month THEN 'inserted'
        WHEN released THEN 'updated'
        WHEN bool_or(released) OVER month THEN 'stale'
        ELSE 'untouched'
    END AS outcome,
    region, homes_sold, inventory,
    if(isfinite(median_list_price), median_list_price, NULL) AS median_list_price,
    if(isfinite(median_sale_price), median_sale_price, NULL) AS median_sale_price
FROM pooled
WINDOW month AS (PARTITION BY region_id, property_type, period_begin)
QUALIFY row_number() OVER (month ORDER BY last_updated DESC, released) = 1
