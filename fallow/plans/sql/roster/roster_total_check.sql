-- uses: page_entries
SELECT
    listing_id,
    reported_total,
    count(active) AS entries,
    count(DISTINCT user_id) AS accounts,
    count(*) FILTER (active) AS active_users,
    coalesce(accounts = reported_total, false) AS complete
FROM (SELECT DISTINCT listing_id FROM user_pages)
LEFT JOIN (
    SELECT listing_id, max(CAST(page ->> '$.totalResults' AS BIGINT)) AS reported_total FROM counted_pages GROUP BY ALL
) USING (listing_id)
LEFT JOIN page_entries USING (listing_id)
GROUP BY listing_id, reported_total
