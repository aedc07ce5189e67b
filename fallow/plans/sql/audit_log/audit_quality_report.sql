-- uses: audit_rows
SELECT
    event_date,
    service_name,
    count(*) AS row_count,
    count(DISTINCT event_id) AS events,
    count(DISTINCT event_id) FILTER (actor IS NULL) AS no_actor,
    count(DISTINCT event_id) FILTER (status_code IS NULL) AS no_status,
    count(DISTINCT event_id) FILTER (workspace_id IS NULL) AS no_workspace,
    count(DISTINCT event_id) FILTER (adds AND target IS NULL) AS no_target,
    count(DISTINCT event_id) FILTER (event_date <> happened_on) AS misdated,
    count(DISTINCT event_id) FILTER (arrived_at > happened_at + INTERVAL 24 HOURS) AS late,
    count(DISTINCT event_id) FILTER (happened_at > arrived_at) AS future_dated
FROM audit_rows
GROUP BY ALL
