WITH trackers AS (
    SELECT 'zip' AS geo_level, * FROM zip_tracker
    UNION ALL BY NAME SELECT 'neighborhood' AS geo_level, * FROM neighborhood_tracker
),
newest AS (
    SELECT *
    FROM trackers
    QUALIFY row_number() OVER (
        PARTITION BY geo_level, region_id, property_type, period_begin ORDER BY last_updated DESC
    ) = 1
),
centered AS (
    SELECT *, median_sale_price AS price, median(median_sale_price) OVER series_year AS year_median
    FROM newest
    WHERE isfinite(median_sale_price)
    WINDOW series_year AS (PARTITION BY geo_level, region_id, property_type, year(period_begin))
    QUALIFY count(*) OVER series_year >= 6
),
spread AS (
    SELECT *,
        median(abs(price - year_median))
            OVER (PARTITION BY geo_level, region_id, property_type, year(period_begin)) AS mad
    FROM centered
)
SELECT geo_level, region_id, property_type, period_begin, price, year_median, mad, (price - year_median) / mad AS score
FROM spread
WHERE mad > 0 AND abs(price - year_median) > 6 * mad
