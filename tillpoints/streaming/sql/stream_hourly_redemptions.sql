-- uses: monitored_scans
SELECT mapped_code AS legacy_store_code, day, hour(moment)::INT AS sale_hour,
       count(*) AS line_count, count(*) FILTER (redeems) AS redemption_lines,
       coalesce(sum(points_spent), 0)::BIGINT AS points_spent
FROM monitored_scans
GROUP BY ALL
