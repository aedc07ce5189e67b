-- uses: call_states
SELECT
    call_id, email, user_id, patch_status, active,
    CASE active WHEN false THEN 'confirmed' WHEN true THEN 'still_active' ELSE 'unknown' END AS status
FROM call_states
WHERE NOT requested_active
