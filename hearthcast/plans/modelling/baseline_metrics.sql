WITH trackers AS (
    SELECT 'state' AS geo_level, * FROM state_tracker
    UNION ALL BY NAME SELECT 'county' AS geo_level, * FROM county_tracker
    UNION ALL BY NAME SELECT 'zip' AS geo_level, * FROM zip_tracker
    UNION ALL BY NAME SELECT 'neighborhood' AS geo_level, * FROM neighborhood_tracker
),
newest AS (
    SELECT *
    FROM trackers
    QUALIFY row_number() OVER (
        PARTITION BY geo_level, region_id, property_type, period_begin ORDER BY last_updated DESC
    ) = 1
),
predicted AS (
    SELECT
        c.geo_level,
        c.median_sale_price AS label,
        unnest(['list_price', 'last_month', 'last_year']) AS predictor,
        unnest([c.median_list_price, m.median_sale_price, y.median_sale_price]) AS prediction
    FROM newest c
    LEFT JOIN newest m
        ON c.geo_level = m.geo_level AND c.region_id = m.region_id AND c.property_type = m.property_type
        AND m.period_begin = c.period_begin - INTERVAL 1 MONTH
    LEFT JOIN newest y
        ON c.geo_level = y.geo_level AND c.region_id = y.region_id AND c.property_type = y.property_type
        AND y.period_begin = c.period_begin - INTERVAL 1 YEAR
)
SELECT
    geo_level,
    predictor,
    count(*) AS n_rows,
    sqrt(avg((prediction - label) ^ 2)) AS rmse,
    avg(abs(prediction - label)) AS mae,
    avg(prediction - label) AS bias,
    if(min(label) < max(label), 1 - avg((prediction - label) ^ 2) / var_pop(label), NULL) AS r2
FROM predicted
WHERE isfinite(label) AND isfinite(prediction)
GROUP BY geo_level, predictor
