WITH trackers AS (
    SELECT 'state' AS geo_level, * FROM state_tracker
    UNION ALL BY NAME SELECT 'county' AS geo_level, * FROM county_tracker
    UNION ALL BY NAME SELECT 'zip' AS geo_level, * FROM zip_tracker
    UNION ALL BY NAME SELECT 'neighborhood' AS geo_level, * FROM neighborhood_tracker
),
prices AS (
    SELECT geo_level, 'median_sale_price' AS measure, median_sale_price AS price FROM trackers
    UNION ALL SELECT geo_level, 'median_list_price', median_list_price FROM trackers
),
scaled AS (
    SELECT geo_level, measure, unnest(['raw', 'log']) AS target, unnest([price, ln(1 + price)]) AS value
    FROM prices
    WHERE isfinite(price) AND price > 0
),
centered AS (SELECT *, value - avg(value) OVER (PARTITION BY geo_level, measure, target) AS d FROM scaled)
SELECT
    geo_level,
    measure,
    target,
    count(*) AS n_values,
    avg(value) AS mean_value,
    median(value) AS median_value,
    sqrt(avg(d ^ 2)) AS stddev_value,
    if(min(value) < max(value), avg(d ^ 3) / avg(d ^ 2) ^ 1.5, NULL) AS skewness,
    if(min(value) < max(value), avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3, NULL) AS excess_kurtosis
FROM centered
GROUP BY geo_level, measure, target
