WITH newest AS (
    SELECT *, CASE WHEN isfinite(median_sale_price) AND median_sale_price > 0 THEN median_sale_price END AS price
    FROM neighborhood_tracker
    QUALIFY row_number() OVER (
        PARTITION BY region_id, property_type, period_begin ORDER BY last_updated DESC
    ) = 1
)
SELECT
    region_id, property_type, period_begin, metro_id, price,
    count(*) OVER peers AS n_peers,
    median(price) OVER peers AS metro_median,
    price / median(price) OVER peers AS relative_price,
    rank() OVER (peers ORDER BY price DESC) AS price_rank
FROM newest
WHERE price IS NOT NULL AND metro_id IS NOT NULL
WINDOW peers AS (PARTITION BY metro_id, property_type, period_begin)
