-- uses: audit_rows
WITH covered AS (
    SELECT DISTINCT workspace_id, happened_on AS day FROM audit_rows
    WHERE of_accounts AND workspace_id IS NOT NULL AND happened_on <= '2024-06-30'
),
silent AS (
    SELECT workspace_id, CAST(unnest(generate_series(min(day), DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day
    FROM covered GROUP BY workspace_id
    EXCEPT
    FROM covered
)
SELECT
    workspace_id,
    min(day) AS gap_start,
    max(day) AS gap_end,
    CAST(count(*) AS INTEGER) AS gap_days,
    gap_end >= '2024-03-22' AS in_lookback
FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY workspace_id ORDER BY day) AS INTEGER) AS run FROM silent)
GROUP BY workspace_id, run
