-- The last readable fetch of each page.
SELECT listing_id, page_id, page
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS page FROM user_pages)
WHERE json_type(page) = 'OBJECT'
    AND list_has_all(
        ['BIGINT', 'UBIGINT', 'NULL'], json_type(page, ['$.totalResults', '$.startIndex', '$.itemsPerPage'])
    )
    AND list_has_all(['ARRAY', 'NULL'], json_type(page, ['$.Resources']))
    AND list_has_all(['OBJECT', 'NULL'], json_type(page, '$.Resources[*]'))
    AND list_has_all(['VARCHAR', 'NULL'], json_type(page, '$.Resources[*].id'))
    AND list_has_all(['VARCHAR', 'NULL'], json_type(page, '$.Resources[*].userName'))
    AND list_has_all(['BOOLEAN', 'NULL'], json_type(page, '$.Resources[*].active'))
QUALIFY row_number() OVER (PARTITION BY listing_id, start_index ORDER BY page_id DESC) = 1
