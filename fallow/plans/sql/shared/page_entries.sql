-- The account objects of the counted pages.
-- uses: counted_pages
SELECT
    listing_id,
    page_id,
    entry ->> '$.id' AS user_id,
    lower(coalesce(entry ->> '$.userName', '')) AS email,
    coalesce((entry ->> '$.active') = 'true', json_type(entry, '$.active') IS NULL) AS active
FROM (SELECT listing_id, page_id, unnest(json_extract(page, '$.Resources[*]')) AS entry FROM counted_pages)
WHERE json_type(entry) = 'OBJECT'
