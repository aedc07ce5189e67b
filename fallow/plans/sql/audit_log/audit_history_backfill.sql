-- uses: audit_rows, audit_delivery_ingest
SELECT
    coalesce(logged.event_date, delivered.event_date) AS event_date,
    count(*) AS events,
    count(*) FILTER (logged.event_id IS NULL) AS inserted,
    count(*) FILTER (logged.event_id = delivered.event_id) AS matched,
    min(coalesce(happened_at, event_time)) AS earliest,
    max(coalesce(happened_at, event_time)) AS latest
FROM (SELECT DISTINCT event_id, event_date, happened_at FROM audit_rows) AS logged
FULL JOIN audit_delivery_ingest AS delivered USING (event_id)
GROUP BY ALL
