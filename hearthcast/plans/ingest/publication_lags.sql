WITH trackers AS (
    SELECT 'state' AS geo_level, * FROM state_tracker
    UNION ALL BY NAME SELECT 'county' AS geo_level, * FROM county_tracker
    UNION ALL BY NAME SELECT 'zip' AS geo_level, * FROM zip_tracker
    UNION ALL BY NAME SELECT 'neighborhood' AS geo_level, * FROM neighborhood_tracker
),
months AS (
    SELECT
        geo_level, period_begin,
        count(DISTINCT last_updated) AS n_versions,
        min(last_updated::DATE - last_day(period_begin)) AS first_days,
        max(last_updated::DATE - last_day(period_begin)) AS final_days
    FROM trackers
    GROUP BY geo_level, region_id, property_type, period_begin
)
SELECT
    geo_level, year(period_begin)::INTEGER AS year,
    count(*) AS n_months,
    count(*) FILTER (first_days > 31) AS n_late,
    count(*) FILTER (n_versions > 1) AS n_restated,
    avg(first_days) AS mean_first_days,
    avg(final_days) AS mean_final_days,
    max(final_days)::INTEGER AS max_final_days
FROM months
GROUP BY ALL
