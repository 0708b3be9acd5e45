WITH trackers AS (
    SELECT 'state' AS geo_level, * FROM state_tracker
    UNION ALL BY NAME SELECT 'county' AS geo_level, * FROM county_tracker
    UNION ALL BY NAME SELECT 'zip' AS geo_level, * FROM zip_tracker
    UNION ALL BY NAME SELECT 'neighborhood' AS geo_level, * FROM neighborhood_tracker
),
newest AS (
    SELECT *, CASE WHEN isfinite(median_sale_price) AND median_sale_price > 0 THEN median_sale_price END AS price
    FROM trackers
    QUALIFY row_number() OVER (
        PARTITION BY geo_level, region_id, property_type, period_begin ORDER BY last_updated DESC
    ) = 1
),
timed AS (
    SELECT *,
        date_diff('month', min(period_begin) OVER (PARTITION BY geo_level, region_id, property_type), period_begin) AS t
    FROM newest
    WHERE price IS NOT NULL
)
SELECT
    geo_level, region_id, property_type,
    count(*) AS n_months,
    min(period_begin) AS first_month,
    max(period_begin) AS last_month,
    if(min(price) < max(price), regr_slope(price, t), 0) AS slope,
    regr_intercept(price, t) AS start_price,
    if(min(price) < max(price), corr(price, t) ^ 2, NULL) AS r2
FROM timed
GROUP BY geo_level, region_id, property_type
HAVING count(*) >= 3
