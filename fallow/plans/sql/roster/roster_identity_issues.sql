-- uses: inactive_candidates
SELECT user_id, issue, email, accounts, user_id IN (SELECT user_id FROM inactive_candidates) AS flagged
FROM (
    SELECT *, unnest(['no_at_sign', 'padded', 'shared_email']) AS issue
    FROM (SELECT *, count(*) OVER (PARTITION BY email) AS accounts FROM roster_build)
)
WHERE CASE issue
    WHEN 'no_at_sign' THEN NOT contains(email, '@')
    WHEN 'padded' THEN starts_with(email, ' ') OR ends_with(email, ' ')
    ELSE email <> '' AND accounts > 1
END
