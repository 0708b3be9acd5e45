WITH newest AS (
    SELECT * FROM zip_tracker
    QUALIFY row_number() OVER (
        PARTITION BY region_id, property_type, period_begin ORDER BY last_updated DESC
    ) = 1
),
levels AS (
    SELECT region_id, property_type, period_begin, median(median_sale_price) OVER last_year AS level
    FROM newest
    WHERE isfinite(median_sale_price) AND median_sale_price > 0
    WINDOW last_year AS (
        PARTITION BY region_id, property_type ORDER BY period_begin RANGE INTERVAL 11 MONTH PRECEDING
    )
    QUALIFY count(*) OVER last_year >= 6
),
peaks AS (
    SELECT * FROM levels
    QUALIFY level = max(level) OVER (PARTITION BY region_id, property_type ORDER BY period_begin)
),
spans AS (
    SELECT
        p.region_id, p.property_type, p.period_begin AS peak_month, p.level AS peak_price,
        min(l.period_begin) FILTER (l.level >= p.level) AS recovery_month
    FROM peaks p JOIN levels l
        ON l.region_id = p.region_id AND l.property_type = p.property_type AND l.period_begin > p.period_begin
    GROUP BY ALL
)
SELECT
    region_id, property_type, peak_month, peak_price,
    first(period_begin ORDER BY level, period_begin) AS trough_month,
    1 - min(level) / peak_price AS depth,
    recovery_month
FROM spans JOIN levels USING (region_id, property_type)
WHERE period_begin > peak_month AND (recovery_month IS NULL OR period_begin < recovery_month)
GROUP BY region_id, property_type, peak_month, peak_price, recovery_month
HAVING depth >= 0.05
