WITH newest AS (
    SELECT *
    FROM zip_tracker
    QUALIFY row_number() OVER (
        PARTITION BY region_id, property_type, period_begin ORDER BY last_updated DESC
    ) = 1
)
SELECT
    state_code, property_type, date_trunc('quarter', period_begin)::DATE AS quarter_begin,
    count(DISTINCT region_id) AS n_regions,
    coalesce(sum(homes_sold) FILTER (homes_sold > 0), 0)::BIGINT AS homes_sold,
    sum(avg_sale_to_list * homes_sold) FILTER (isfinite(avg_sale_to_list) AND homes_sold > 0)
        / sum(homes_sold) FILTER (isfinite(avg_sale_to_list) AND homes_sold > 0) AS avg_sale_to_list,
    sum(sold_above_list * homes_sold) FILTER (isfinite(sold_above_list) AND homes_sold > 0)
        / sum(homes_sold) FILTER (isfinite(sold_above_list) AND homes_sold > 0) AS sold_above_list,
    sum(median_dom * homes_sold) FILTER (isfinite(median_dom) AND homes_sold > 0)
        / sum(homes_sold) FILTER (isfinite(median_dom) AND homes_sold > 0) AS median_dom,
    sum(off_market_in_two_weeks * pending_sales) FILTER (isfinite(off_market_in_two_weeks) AND pending_sales > 0)
        / sum(pending_sales) FILTER (isfinite(off_market_in_two_weeks) AND pending_sales > 0)
        AS off_market_in_two_weeks,
    sum(price_drops * inventory) FILTER (isfinite(price_drops) AND inventory > 0)
        / sum(inventory) FILTER (isfinite(price_drops) AND inventory > 0) AS price_drops
FROM newest
GROUP BY 1, 2, 3
