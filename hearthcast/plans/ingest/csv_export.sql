WITH measured AS (
    SELECT *, [
        homes_sold, pending_sales, new_listings, inventory, median_list_price, median_ppsf, median_list_ppsf,
        avg_sale_to_list, sold_above_list, median_dom, off_market_in_two_weeks, inventory_yoy,
        median_sale_price_yoy, new_listings_yoy, pending_sales_yoy, months_of_supply, price_drops, median_sale_price
    ]::DOUBLE[] AS measures
    FROM neighborhood_tracker
)
SELECT
    year(period_begin)::INTEGER AS year,
    count(*) AS n_rows,
    count(*) FILTER (region IS NULL) AS n_null_region,
    count(*) FILTER (region = '') AS n_empty_region,
    count(DISTINCT region) AS n_names,
    sum(coalesce(strlen(region), 0))::BIGINT AS region_bytes,
    sum(len(list_filter(measures, lambda x: x IS NULL)))::BIGINT AS n_null_cells,
    sum(len(list_filter(measures, lambda x: NOT isfinite(x))))::BIGINT AS n_nonfinite_cells,
    sum(median_sale_price) FILTER (isfinite(median_sale_price)) AS price_sum
FROM measured
GROUP BY ALL
