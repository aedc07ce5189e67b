-- uses: page_entries
SELECT email, user_id FROM page_entries WHERE active
