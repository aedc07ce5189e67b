-- uses: login_spells
SELECT
    email,
    count(*) AS login_days,
    CAST(max(next_day - day) AS INTEGER) AS longest_gap,
    first(day ORDER BY next_day - day DESC, day) FILTER (next_day IS NOT NULL) AS longest_gap_start,
    count(*) FILTER (next_day - day >= 30) AS gaps_30,
    count(*) FILTER (next_day - day >= 90) AS gaps_90,
    CAST(DATE '2024-06-30' - max(day) AS INTEGER) AS open_gap
FROM login_spells
GROUP BY email
