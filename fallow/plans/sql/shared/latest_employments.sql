-- Each email's employment that started last.
SELECT lower(work_email) AS email, employee_id, lower(department) AS department
FROM hr_records
QUALIFY row_number() OVER (PARTITION BY lower(work_email) ORDER BY start_date DESC NULLS LAST, employee_id DESC) = 1
