-- uses: login_spells
SELECT
    today AS day,
    count(DISTINCT email) FILTER (today - day < 1) AS users_1d,
    count(DISTINCT email) FILTER (today - day < 7) AS users_7d,
    count(DISTINCT email) FILTER (today - day < 30) AS users_30d,
    count(DISTINCT email) AS users_90d
FROM (
    SELECT CAST(unnest(generate_series(min(day), DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS today FROM login_spells
)
LEFT JOIN login_spells ON day BETWEEN today - 89 AND today
GROUP BY today
