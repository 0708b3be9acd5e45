WITH newest AS (
    SELECT *, CASE WHEN isfinite(median_sale_price) AND median_sale_price > 0 THEN median_sale_price END AS price
    FROM neighborhood_tracker
    QUALIFY row_number() OVER (
        PARTITION BY region_id, property_type, period_begin ORDER BY last_updated DESC
    ) = 1
),
priced AS (SELECT * FROM newest WHERE price IS NOT NULL)
SELECT
    c.region_id, c.property_type, c.period_begin, c.price,
    c.price / max(e.price) FILTER (e.period_begin = c.period_begin - INTERVAL 1 MONTH) - 1 AS monthly_change,
    avg(e.price) FILTER (e.period_begin > c.period_begin - INTERVAL 12 MONTH) AS trailing_mean,
    count(*) FILTER (e.period_begin > c.period_begin - INTERVAL 12 MONTH) AS n_trailing,
    max(e.price) AS peak_price,
    first(e.period_begin ORDER BY e.price DESC, e.period_begin) AS peak_month,
    1 - c.price / max(e.price) AS drawdown
FROM priced c JOIN priced e
    ON c.region_id = e.region_id AND c.property_type = e.property_type AND e.period_begin <= c.period_begin
GROUP BY c.region_id, c.property_type, c.period_begin, c.price
