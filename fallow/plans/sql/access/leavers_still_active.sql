-- uses: inactive_candidates
SELECT
    user_id, email, left_on,
    CAST(DATE '2024-06-30' - left_on AS INTEGER) AS days_since_leaving,
    (SELECT count(*) FROM login_events WHERE actor = roster_build.email AND happened_on > left_on) AS logins_since,
    user_id IN (SELECT user_id FROM inactive_candidates) AS flagged
FROM roster_build
JOIN (
    SELECT lower(work_email) AS email, max(end_date) AS left_on FROM hr_records
    GROUP BY ALL HAVING count(*) = count(*) FILTER (end_date < '2024-06-30')
) USING (email)
