WITH newest AS (
    SELECT *, CASE WHEN isfinite(median_sale_price) AND median_sale_price > 0 THEN median_sale_price END AS price
    FROM county_releases
    QUALIFY row_number() OVER (
        PARTITION BY region_id, property_type, period_begin ORDER BY last_updated DESC
    ) = 1
)
SELECT
    state_code,
    period_begin,
    count(*) AS n_series,
    coalesce(sum(homes_sold), 0)::BIGINT AS homes_sold,
    coalesce(sum(new_listings), 0)::BIGINT AS new_listings,
    coalesce(sum(inventory), 0)::BIGINT AS inventory,
    sum(price * homes_sold) FILTER (homes_sold > 0)
        / sum(homes_sold) FILTER (homes_sold > 0 AND price > 0) AS mean_price
FROM newest
GROUP BY state_code, period_begin
