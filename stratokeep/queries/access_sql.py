"""DuckDB reference SQL for ``queries.access``."""

from stratokeep.queries.shared_sql import CSV_LINES_CTES, field, listing

_ENTITLEMENTS_CTE = """
holdings AS (
  SELECT user_name, 'access_key' AS kind, unnest(access_keys).credential_id AS target FROM iam_users
  UNION SELECT user_name, 'ssh_key', unnest(ssh_keys).credential_id FROM iam_users
  UNION SELECT user_name, 'codecommit',
    unnest([c.credential_id FOR c IN service_credentials IF c.service = 'codecommit'])
    FROM iam_users
  UNION SELECT user_name, 'console', NULL FROM iam_users WHERE has_login_profile
  UNION SELECT user_name, 'mfa', unnest(mfa_serials) FROM iam_users
  UNION SELECT user_name, 'attached', unnest(attached_policies) FROM iam_users
  UNION SELECT user_name, 'inline', unnest(inline_policies) FROM iam_users
  UNION SELECT user_name, 'group', unnest(group_names) FROM iam_users
  UNION SELECT user_name, 'user', NULL FROM iam_users
)"""


def _build_offboarding_sql(steps: str) -> str:
    """Build the offboarding query for the listed users from (step, action, entitlement kind) rows."""
    return f"""
WITH {CSV_LINES_CTES}, {_ENTITLEMENTS_CTE},
listed AS (
  SELECT DISTINCT coalesce({field("user")}, {field("username")}) AS user_name
  FROM records WHERE kind = 'user_list' AND user_name <> ''
),
steps(step, action, kind) AS (VALUES {steps})
SELECT user_name, step, action, target
FROM listed JOIN holdings USING (user_name) JOIN steps USING (kind)
WHERE action <> 'delete_virtual_mfa' OR contains(target, 'mfa/')
UNION ALL
SELECT user_name, 0, 'unknown_user', NULL FROM listed ANTI JOIN iam_users USING (user_name)
"""


DISABLE_LISTED_USERS = _build_offboarding_sql("""
  (1, 'deactivate_access_key', 'access_key'), (2, 'delete_login_profile', 'console'),
  (3, 'deactivate_ssh_key', 'ssh_key'), (4, 'deactivate_service_credential', 'codecommit'),
  (5, 'deactivate_mfa', 'mfa')""")

DELETE_LISTED_USERS = _build_offboarding_sql("""
  (1, 'deactivate_access_key', 'access_key'), (2, 'delete_access_key', 'access_key'),
  (3, 'delete_login_profile', 'console'),
  (4, 'deactivate_ssh_key', 'ssh_key'), (5, 'delete_ssh_key', 'ssh_key'),
  (6, 'deactivate_service_credential', 'codecommit'),
  (7, 'delete_service_credential', 'codecommit'),
  (8, 'deactivate_mfa', 'mfa'), (9, 'delete_virtual_mfa', 'mfa'),
  (10, 'detach_policy', 'attached'), (11, 'delete_inline_policy', 'inline'),
  (12, 'leave_group', 'group'), (13, 'delete_user', 'user')""")

CREDENTIAL_DEACTIVATION_PLAN = f"""
WITH {_ENTITLEMENTS_CTE},
held_keys AS (FROM holdings WHERE kind IN ('access_key', 'ssh_key', 'codecommit'))
SELECT kind AS command, *, unnest(['deactivate', 'delete']) AS action FROM held_keys
UNION ALL SELECT 'all', *, 'deactivate' FROM held_keys
UNION ALL SELECT unnest(['console', 'all']), *, 'delete' FROM holdings WHERE kind = 'console'
"""

SSO_USER_ASSIGNMENT_REMOVAL = f"""
WITH {listing("account_assignments", "AccountAssignments")}
SELECT DISTINCT scope_id AS account_id, entry ->> '$.PermissionSetArn' AS permission_set_arn,
                entry ->> '$.PrincipalId' AS principal_id
FROM account_assignments
WHERE (entry ->> '$.PrincipalType') = 'USER' AND principal_id IS NOT NULL
  AND permission_set_arn IN (
    'arn:cloud:sso:::permissionSet/admin', 'arn:cloud:sso:::permissionSet/billing')
"""

SSO_EFFECTIVE_ACCESS = f"""
WITH {listing("account_assignments", "AccountAssignments")},
{listing("group_memberships", "GroupMemberships")}, {listing("identity_users", "Users")},
assigned AS (
  SELECT scope_id AS account_id, entry ->> '$.PermissionSetArn' AS permission_set_arn,
         entry ->> '$.PrincipalType' AS kind, entry ->> '$.PrincipalId' AS principal
  FROM account_assignments WHERE permission_set_arn <> '' AND principal <> ''
),
grants AS (
  SELECT assigned.*, principal AS user_id FROM assigned WHERE kind = 'USER'
  UNION ALL
  SELECT assigned.*, entry ->> '$.MemberId.UserId'
  FROM assigned JOIN group_memberships ON scope_id = principal WHERE kind = 'GROUP'
)
SELECT account_id, permission_set_arn, user_id,
       (SELECT min(entry ->> '$.UserName') FROM identity_users
        WHERE (entry ->> '$.UserId') = user_id) AS user_name,
       bool_or(kind = 'USER') AS direct,
       count(DISTINCT principal) FILTER (kind = 'GROUP') AS group_count,
       CASE WHEN count(removed.principal_id) = 0 THEN 'unaffected'
            WHEN group_count > 0 THEN 'kept' ELSE 'lost' END AS after_removal
FROM grants
LEFT JOIN (SELECT *, principal_id AS user_id FROM ({SSO_USER_ASSIGNMENT_REMOVAL})) removed
  USING (account_id, permission_set_arn, user_id)
WHERE user_id <> '' GROUP BY account_id, permission_set_arn, user_id
"""
