-- uses: inactive_candidates
SELECT * FROM inactive_candidates
