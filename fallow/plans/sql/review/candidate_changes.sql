-- uses: previous_candidates, inactive_candidates
SELECT
    user_id,
    coalesce(later.email, earlier.email) AS email,
    CASE
        WHEN later.user_id IS NOT NULL AND earlier.user_id IS NOT NULL THEN 'still'
        WHEN later.user_id IS NOT NULL THEN 'new'
        WHEN earlier.user_id IN (SELECT user_id FROM roster_build) THEN 'cleared'
        ELSE 'left_roster'
    END AS change,
    earlier.days_inactive AS previous_days,
    later.days_inactive AS current_days
FROM previous_candidates AS earlier FULL JOIN inactive_candidates AS later USING (user_id)
