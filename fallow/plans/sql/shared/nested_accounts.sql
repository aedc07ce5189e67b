-- Each group's direct and nested accounts, with their least depth. No shortest path is longer
-- than the number of entries that name a group.
-- uses: group_listings
WITH RECURSIVE reach (group_id, inner_id, depth) AS (
    SELECT group_id, group_id, 1 FROM account_groups
    UNION
    SELECT reach.group_id, member_id, depth + 1
    FROM reach JOIN group_listings ON group_listings.group_id = inner_id AND member_type = 'Group'
    WHERE depth <= (SELECT count(*) FROM group_listings WHERE member_type = 'Group')
)
SELECT reach.group_id, member_id AS user_id, min(depth) AS depth
FROM reach JOIN group_listings ON group_listings.group_id = inner_id AND member_type = 'User'
GROUP BY ALL
