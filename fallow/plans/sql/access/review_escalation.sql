-- uses: deactivation_targets, latest_employments
WITH RECURSIVE starts AS (
    SELECT user_id, email, employee_id FROM deactivation_targets LEFT JOIN latest_employments USING (email)
),
walk (user_id, reached, visited) AS (
    SELECT user_id, manager_id, [employee_id] FROM starts JOIN hr_records USING (employee_id)
    UNION ALL
    SELECT user_id, manager_id, list_append(visited, employee_id)
    FROM walk JOIN hr_records ON employee_id = reached
    WHERE NOT list_contains(visited, reached)
),
nearest AS (
    SELECT user_id, reached AS reviewer_id, lower(work_email) AS reviewer_email, CAST(len(visited) AS INTEGER) AS hops
    FROM walk JOIN hr_records ON employee_id = reached
    WHERE NOT list_contains(visited, reached)
        AND coalesce(end_date >= '2024-06-30', true)
        AND lower(work_email) IN (SELECT email FROM roster_build EXCEPT SELECT email FROM inactive_candidates)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY hops) = 1
)
SELECT * FROM starts LEFT JOIN nearest USING (user_id)
