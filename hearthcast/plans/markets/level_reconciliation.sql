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
figures AS (
    SELECT
        geo_level, state_code, property_type, period_begin,
        count(*) AS n_regions,
        coalesce(sum(homes_sold) FILTER (homes_sold > 0), 0)::BIGINT AS sold,
        sum(price * homes_sold) FILTER (homes_sold > 0) / sum(homes_sold) FILTER (homes_sold > 0 AND price > 0) AS price
    FROM newest
    WHERE state_code IS NOT NULL
    GROUP BY 1, 2, 3, 4
),
own AS (SELECT * FROM figures WHERE geo_level != 'state'),
published AS (
    SELECT * EXCLUDE (geo_level), unnest(['county', 'zip', 'neighborhood']) AS geo_level
    FROM figures
    WHERE figures.geo_level = 'state'
)
SELECT
    geo_level, state_code, property_type, period_begin,
    coalesce(own.n_regions, 0) AS n_regions,
    own.sold AS level_sold,
    published.sold AS state_sold,
    own.sold / nullif(published.sold, 0) AS coverage,
    own.price AS level_price,
    published.price AS state_price
FROM own FULL JOIN published USING (geo_level, state_code, property_type, period_begin)
