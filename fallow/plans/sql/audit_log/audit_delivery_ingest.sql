-- uses: accepted_lines
SELECT * EXCLUDE line_id FROM accepted_lines QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY line_id) = 1
