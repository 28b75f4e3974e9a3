-- Role list of every user: split on commas, untrimmed; empty or null means user.
SELECT id, CASE WHEN roles IS NULL OR roles = '' THEN ['user'] ELSE string_split(roles, ',') END AS role_list
FROM users
