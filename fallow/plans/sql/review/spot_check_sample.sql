-- uses: based_candidates
SELECT
    basis,
    CAST(row_number() OVER (PARTITION BY basis ORDER BY sha256('2024-06-30:' || user_id), user_id) AS INTEGER) AS draw,
    user_id, email, days_inactive,
    count(*) OVER (PARTITION BY basis) AS stratum_size
FROM based_candidates
QUALIFY draw <= 20
