-- The emails that the safelist protects.
SELECT DISTINCT lower(email) AS email FROM safelist WHERE email IS NOT NULL
