-- uses: protected, call_states
SELECT
    lower(user_name) AS email,
    id AS user_id,
    (SELECT max(called_at) FROM call_states WHERE call_states.user_id = id AND NOT requested_active)
        AS last_disable_call_ts,
    'would_enable' AS action,
    '{"schemas":["urn:ietf:params:scim:api:messages:2.0:PatchOp"],'
        || '"Operations":[{"op":"replace","path":"active","value":[{"value":"true"}]}]}' AS payload
FROM user_export
WHERE NOT active AND lower(user_name) IN (FROM protected)
