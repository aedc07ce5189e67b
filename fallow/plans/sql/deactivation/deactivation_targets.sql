-- uses: inactive_candidates, protected
SELECT email, user_id FROM inactive_candidates WHERE email NOT IN (FROM protected)
