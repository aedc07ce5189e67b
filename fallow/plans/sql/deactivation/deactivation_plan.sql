-- uses: deactivation_targets
SELECT
    email, user_id, 'would_disable' AS action,
    '{"schemas":["urn:ietf:params:scim:api:messages:2.0:PatchOp"],'
        || '"Operations":[{"op":"replace","path":"active","value":[{"value":"false"}]}]}' AS payload
FROM deactivation_targets
