-- The distinct entries of the groups' member lists.
SELECT DISTINCT group_id, member.member_id, member.member_type
FROM (SELECT group_id, unnest(members) AS member FROM account_groups)
