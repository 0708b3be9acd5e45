SELECT
    region_id, property_type, period_begin, last_updated,
    min(last_updated) OVER month AS first_published,
    count(DISTINCT last_updated) OVER month AS n_versions,
    region, homes_sold, inventory,
    if(isfinite(median_list_price), median_list_price, NULL) AS median_list_price,
    if(isfinite(median_sale_price), median_sale_price, NULL) AS median_sale_price
FROM county_releases
WINDOW month AS (PARTITION BY region_id, property_type, period_begin)
QUALIFY row_number() OVER (month ORDER BY last_updated DESC) = 1
