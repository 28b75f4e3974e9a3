-- Users whose parsed role list holds 'admin' exactly.
SELECT id, role_list FROM (
  SELECT id, CASE WHEN roles IS NULL OR roles = '' THEN ['user'] ELSE string_split(roles, ',') END AS role_list
  FROM users
) WHERE list_contains(role_list, 'admin')
