-- uses: audit_rows
SELECT
    *,
    CAST(DATE '2024-06-30' - CAST(earliest AS DATE) AS INTEGER) AS span_days,
    coalesce(span_days >= 90, false) AS covers_threshold,
    coalesce(span_days >= 100, false) AS covers_lookback
FROM (
    SELECT
        'all' AS scope, '' AS workspace_id, count(*) AS events, min(happened_at) AS earliest, max(happened_at) AS latest
    FROM audit_rows WHERE of_accounts
    UNION ALL
    SELECT 'workspace', workspace_id, count(*), min(happened_at), max(happened_at)
    FROM audit_rows WHERE of_accounts AND workspace_id IS NOT NULL GROUP BY workspace_id
)
