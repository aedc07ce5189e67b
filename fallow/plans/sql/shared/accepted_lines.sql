-- The delivered lines that hold a well-formed event, flattened.
SELECT
    line_id,
    record ->> '$.eventId' AS event_id,
    epoch_ms(TRY_CAST(record ->> '$.timestamp' AS BIGINT)) AS event_time,
    CAST(event_time AS DATE) AS event_date,
    record ->> '$.serviceName' AS service_name,
    record ->> '$.actionName' AS action_name,
    record ->> '$.workspaceId' AS workspace_id,
    record ->> '$.userIdentity.email' AS actor_email,
    record ->> '$.requestParams.targetUserName' AS target_user_name,
    TRY_CAST(record ->> '$.response.statusCode' AS INTEGER) AS status_code
FROM (SELECT line_id, CASE WHEN json_valid(line) THEN line END AS record FROM audit_delivery)
WHERE json_type(record, '$.eventId') = 'VARCHAR'
    AND json_type(record, '$.serviceName') = 'VARCHAR'
    AND json_type(record, '$.actionName') = 'VARCHAR'
    AND json_type(record, '$.timestamp') IN ('BIGINT', 'UBIGINT')
    AND list_has_all(['OBJECT', 'NULL'], json_type(record, ['$.userIdentity', '$.requestParams', '$.response']))
    AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(record, ['$.workspaceId', '$.response.statusCode']))
    AND list_has_all(['VARCHAR', 'NULL'], json_type(record, '$.requestParams.*'))
    AND list_has_all(
        ['VARCHAR', 'NULL'],
        json_type(record, ['$.sourceIPAddress', '$.userAgent', '$.userIdentity.email', '$.response.errorMessage'])
    )
