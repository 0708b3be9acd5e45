WITH trackers AS (
    SELECT 'state' AS geo_level, * FROM state_tracker
    UNION ALL BY NAME SELECT 'county' AS geo_level, * FROM county_tracker
    UNION ALL BY NAME SELECT 'zip' AS geo_level, * FROM zip_tracker
    UNION ALL BY NAME SELECT 'neighborhood' AS geo_level, * FROM neighborhood_tracker
),
steps AS (
    SELECT *, lag(period_begin) OVER (PARTITION BY geo_level, region_id, property_type ORDER BY period_begin) AS earlier
    FROM trackers
)
SELECT
    geo_level, region_id, property_type,
    (earlier + INTERVAL 1 MONTH)::DATE AS gap_start,
    (period_begin - INTERVAL 1 MONTH)::DATE AS gap_end,
    (date_diff('month', earlier, period_begin) - 1)::INTEGER AS n_months
FROM steps
WHERE n_months > 0
