WITH newest AS (
    SELECT *, CASE WHEN isfinite(median_sale_price) AND median_sale_price > 0 THEN median_sale_price END AS price
    FROM neighborhood_tracker
    QUALIFY row_number() OVER (
        PARTITION BY region_id, property_type, period_begin ORDER BY last_updated DESC
    ) = 1
),
pairs AS (
    SELECT c.state_code, c.period_begin, c.price / e.price AS ratio
    FROM newest c
    LEFT JOIN newest e
        ON c.region_id = e.region_id AND c.property_type = e.property_type
        AND e.period_begin = c.period_begin - INTERVAL 1 MONTH
    WHERE c.price IS NOT NULL AND c.state_code IS NOT NULL
),
months AS (
    SELECT
        state_code,
        min(period_begin) AS first_month,
        unnest(generate_series(min(period_begin), max(period_begin), INTERVAL 1 MONTH))::DATE AS period_begin
    FROM pairs
    GROUP BY state_code
),
links AS (
    SELECT state_code, period_begin, first_month, count(ratio) AS n_pairs, coalesce(exp(avg(ln(ratio))), 1) AS link
    FROM months LEFT JOIN pairs USING (state_code, period_begin)
    GROUP BY state_code, period_begin, first_month
)
SELECT
    state_code, period_begin, n_pairs, link,
    100 * product(if(period_begin = first_month, 1, link)) OVER (PARTITION BY state_code ORDER BY period_begin)
        AS price_index
FROM links
