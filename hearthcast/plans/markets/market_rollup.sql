WITH newest AS (
    SELECT *, CASE WHEN isfinite(median_sale_price) AND median_sale_price > 0 THEN median_sale_price END AS price
    FROM neighborhood_tracker
    QUALIFY row_number() OVER (
        PARTITION BY region_id, property_type, period_begin ORDER BY last_updated DESC
    ) = 1
),
scoped AS (
    SELECT *, 'metro' AS scope, metro_id::VARCHAR AS area FROM newest WHERE metro_id IS NOT NULL
    UNION ALL SELECT *, 'state', state_code FROM newest WHERE state_code IS NOT NULL
    UNION ALL SELECT *, 'country', 'all' FROM newest
),
weighed AS (
    SELECT *,
        if(price IS NOT NULL AND homes_sold > 0, homes_sold, NULL) AS weight,
        2 * sum(weight) OVER (month ORDER BY price) >= sum(weight) OVER month AS reaches_half
    FROM scoped
    WINDOW month AS (PARTITION BY scope, area, period_begin)
)
SELECT
    scope, area, period_begin,
    count(DISTINCT region_id) AS n_regions,
    sum(homes_sold)::BIGINT AS homes_sold,
    sum(new_listings)::BIGINT AS new_listings,
    sum(inventory)::BIGINT AS inventory,
    min(price) FILTER (weight IS NOT NULL AND reaches_half) AS typical_price
FROM weighed
GROUP BY scope, area, period_begin
