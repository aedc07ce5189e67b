-- uses: login_spells
WITH lengths AS (
    SELECT CAST(coalesce(next_day, DATE '2024-06-30') - day AS INTEGER) AS days, next_day FROM login_spells
)
SELECT *, product(1 - returned / at_risk) OVER (ORDER BY days) AS still_away
FROM (
    SELECT
        days,
        (SELECT count(*) FROM lengths AS longer WHERE longer.days >= lengths.days) AS at_risk,
        count(next_day) AS returned,
        count(*) - count(next_day) AS still_open
    FROM lengths WHERE days > 0 GROUP BY days
)
