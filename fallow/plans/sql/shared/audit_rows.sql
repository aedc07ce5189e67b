-- The audit log, flattened, with what the standard policy makes of each row.
SELECT
    event_id,
    make_timestamp(epoch_us(event_time)) AS happened_at,
    CAST(happened_at AS DATE) AS happened_on,
    event_date,
    make_timestamp(epoch_us(ingested_at)) AS arrived_at,
    service_name,
    action_name,
    workspace_id,
    source_ip_address,
    lower(user_identity.email) AS actor,
    lower(request_params['targetUserName']) AS target,
    lower(request_params['newUserName']) AS new_name,
    response.status_code AS status_code,
    service_name = 'accounts' AS of_accounts,
    action_name IN ('login', 'tokenLogin', 'samlLogin', 'oidcBrowserLogin', 'jwtLogin', 'mfaLogin', 'certLogin')
        AS signs_in,
    action_name IN ('add', 'createUser') AS adds
FROM audit_log
