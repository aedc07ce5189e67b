-- uses: roster_build, roster_from_pages
SELECT
    user_id,
    email,
    coalesce(exported.n, 0) AS export_rows,
    coalesce(paged.n, 0) AS page_rows,
    CASE WHEN page_rows = 0 THEN 'export_only' WHEN export_rows = 0 THEN 'pages_only' ELSE 'repeated' END AS difference
FROM (SELECT user_id, email, count(*) AS n FROM roster_build GROUP BY ALL) AS exported
FULL JOIN (
    SELECT user_id, email, count(*) AS n FROM roster_from_pages WHERE user_id IS NOT NULL GROUP BY ALL
) AS paged USING (user_id, email)
WHERE export_rows <> page_rows
