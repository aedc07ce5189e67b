-- Two texts are at most one edit apart if they agree around one position. This is spelt out
-- because DuckDB's own edit distance counts bytes, not code points.
-- uses: inactive_candidates
SELECT user_id, email, logged_email, CAST(one <> other AS INTEGER) AS distance, stray.last_login_ts
FROM (SELECT *, trim(email, ' ') AS one FROM inactive_candidates WHERE never_logged_in AND contains(email, '@'))
JOIN (
    SELECT email AS logged_email, trim(email, ' ') AS other, last_login_ts
    FROM last_login ANTI JOIN user_export ON email = lower(user_name)
) AS stray ON length(one) BETWEEN length(other) - 1 AND length(other) + 1
WHERE levenshtein(one, other) <= 4 AND list_bool_or([
    left(one, same) = left(other, same) AND (
        substr(one, same + 2) = substr(other, same + 2)
        OR substr(one, same + 1) = substr(other, same + 2)
        OR substr(one, same + 2) = substr(other, same + 1)
    )
    FOR same IN range(length(one) + 1)
])
