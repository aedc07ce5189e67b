-- uses: accepted_lines
SELECT
    file_name,
    count(*) AS line_count,
    count(*) - count(event_id) AS rejected,
    count(DISTINCT event_id) AS events,
    min(event_time) AS earliest,
    max(event_time) AS latest
FROM audit_delivery LEFT JOIN accepted_lines USING (line_id)
GROUP BY file_name
