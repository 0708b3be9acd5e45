WITH newest AS (
    SELECT *, CASE WHEN isfinite(median_sale_price) AND median_sale_price > 0 THEN median_sale_price END AS price
    FROM neighborhood_tracker
    QUALIFY row_number() OVER (
        PARTITION BY region_id, property_type, period_begin ORDER BY last_updated DESC
    ) = 1
),
years AS (
    SELECT
        region_id, property_type, year(period_begin)::INTEGER AS year,
        median(price) AS year_price,
        first(state_code ORDER BY period_begin DESC) FILTER (state_code IS NOT NULL) AS state_code
    FROM newest
    WHERE price IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 6
),
moves AS (
    SELECT c.*, e.year_price AS previous_price, c.year_price / e.year_price - 1 AS growth
    FROM years c JOIN years e ON c.region_id = e.region_id AND c.property_type = e.property_type AND e.year = c.year - 1
)
SELECT
    state_code, year, if(growth > 0, 'up', 'down') AS direction,
    (row_number() OVER (
        PARTITION BY state_code, year, growth > 0 ORDER BY abs(growth) DESC, region_id, property_type
    ))::INTEGER AS place,
    region_id, property_type, year_price, previous_price, growth
FROM moves
WHERE state_code IS NOT NULL AND growth != 0
QUALIFY place <= 5
