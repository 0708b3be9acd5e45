WITH newest AS (
    SELECT *, CASE WHEN isfinite(median_sale_price) AND median_sale_price > 0 THEN median_sale_price END AS price
    FROM county_tracker
    QUALIFY row_number() OVER (
        PARTITION BY region_id, property_type, period_begin ORDER BY last_updated DESC
    ) = 1
),
phased AS (
    SELECT
        *,
        CASE WHEN months_of_supply < 4 THEN 'sellers' WHEN months_of_supply <= 6 THEN 'balanced' ELSE 'buyers' END
            AS phase
    FROM newest
    WHERE isfinite(months_of_supply) AND months_of_supply >= 0
),
marked AS (
    SELECT
        *,
        (lag(phase) OVER series = phase AND lag(period_begin) OVER series = period_begin - INTERVAL 1 MONTH)
            IS NOT TRUE AS begins
    FROM phased
    WINDOW series AS (PARTITION BY region_id, property_type ORDER BY period_begin)
),
spells AS (
    SELECT *, sum(begins::INTEGER) OVER (PARTITION BY region_id, property_type ORDER BY period_begin) AS spell
    FROM marked
)
SELECT
    region_id, property_type, phase,
    min(period_begin) AS first_month,
    max(period_begin) AS last_month,
    count(*) AS n_months,
    avg(months_of_supply) AS mean_supply,
    CASE WHEN count(price) > 1 THEN
        last(price ORDER BY period_begin) FILTER (price IS NOT NULL)
            / first(price ORDER BY period_begin) FILTER (price IS NOT NULL) - 1
    END AS price_change
FROM spells
GROUP BY region_id, property_type, phase, spell
