-- The requests sent to the directory, with the state that was read back.
SELECT
    call_id,
    make_timestamp(epoch_us(called_at)) AS called_at,
    user_id,
    lower(email) AS email,
    requested_active,
    patch_status,
    CASE WHEN json_type(account, '$.active') = 'BOOLEAN' THEN (account ->> '$.active') = 'true' END AS active
FROM (SELECT *, CASE WHEN json_valid(readback) THEN readback END AS account FROM patch_calls)
