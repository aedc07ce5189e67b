-- Each email's login days up to the as-of day, with the next one.
-- uses: login_events
SELECT email, day, lead(day) OVER (PARTITION BY email ORDER BY day) AS next_day
FROM (SELECT DISTINCT email, happened_on AS day FROM login_events WHERE happened_on <= DATE '2024-06-30')
