"""DuckDB SQL reference queries for ``queries.imports``."""

from stratokeep.queries.shared_sql import CSV_LINES_CTES, field, listing

_LISTED_USERS_CTES = f"""{CSV_LINES_CTES}, {listing("identity_users", "Users")},
directory AS (
  SELECT entry ->> '$.UserName' AS user_name, scope_id AS store, entry ->> '$.UserId' AS user_id
  FROM identity_users WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY scope_id, page_no, pos) = 1
),
listed AS (
  SELECT * FROM (SELECT DISTINCT fields[1] AS user_name FROM records WHERE kind = 'sso_user_list')
  LEFT JOIN directory USING (user_name) WHERE user_name <> ''
)"""

IDENTITY_USER_IMPORT_IDS = f"""
WITH {_LISTED_USERS_CTES}
SELECT user_name, user_id IS NOT NULL AS found,
       if(found, 'directory_user.people["' || user_name || '"]', NULL) AS address,
       store || '/' || user_id AS import_id
FROM listed
"""

GROUP_MEMBERSHIP_IMPORT_IDS = f"""
WITH {_LISTED_USERS_CTES}, {listing("group_memberships", "GroupMemberships")},
memberships AS (
  SELECT scope_id AS group_id, entry ->> '$.MemberId.UserId' AS user_id,
         entry ->> '$.MembershipId' AS membership
  FROM group_memberships
  QUALIFY row_number() OVER (PARTITION BY scope_id, user_id ORDER BY page_no, pos) = 1
)
SELECT user_name, group_id, 'ok' AS status,
       'directory_membership.members["' || user_name || '"]' AS address,
       store || '/' || membership AS import_id
FROM listed JOIN memberships USING (user_id) WHERE membership <> ''
UNION ALL SELECT user_name, NULL, 'unknown_user', NULL, NULL FROM listed WHERE user_id IS NULL
"""

SG_RULE_IMPORT_IDS = f"""
WITH {CSV_LINES_CTES},
rules AS (
  SELECT file_name, line_no, nullif({field("security_group")}, '') AS target,
         coalesce(nullif({field("rule_type")}, ''), 'ingress') AS direction,
         coalesce(nullif({field("protocol")}, ''), 'tcp') AS protocol,
         concat('0', {field("start_port")}) AS low_text, TRY_CAST(low_text AS USMALLINT) AS low,
         concat('0', {field("end_port")}) AS high_text, TRY_CAST(high_text AS USMALLINT) AS high,
         nullif({field("source_security_group")}, '') AS peer,
         nullif({field("cidr")}, '') AS v4, nullif({field("ipv6_cidr")}, '') AS v6,
         {field("import_default_egress")} = 'true' AS default_egress
  FROM records WHERE kind = 'sg_rules'
),
judged AS (
  SELECT *, CASE WHEN target IS NULL THEN 'security_group'
                 WHEN default_egress THEN NULL
                 WHEN peer IS NOT NULL AND coalesce(v4, v6) IS NOT NULL THEN 'both_sources'
                 WHEN coalesce(peer, v4, v6) IS NULL THEN 'no_source'
                 WHEN direction NOT IN ('ingress', 'egress') THEN 'rule_type'
                 WHEN protocol NOT IN ('all', 'tcp', 'udp') THEN 'protocol'
                 WHEN low IS NULL OR regexp_matches(low_text, '[^0-9]') THEN 'start_port'
                 WHEN high IS NULL OR regexp_matches(high_text, '[^0-9]') THEN 'end_port'
            END AS error
  FROM rules
)
SELECT file_name, line_no,
       CASE WHEN error IS NOT NULL THEN NULL
            WHEN default_egress THEN target || '_egress_all_0_0_0.0.0.0/0_::/0'
            ELSE concat_ws('_', target, direction, protocol, low, if(high = 0, low, high),
                           peer, v4, v6) END AS import_id,
       error
FROM judged
"""

INFRASTRUCTURE_IMPORT_PLAN = f"""
SELECT 'user' AS kind, address, import_id FROM ({IDENTITY_USER_IMPORT_IDS}) WHERE found
UNION
SELECT 'membership', 'directory_membership.group_' || group_id || '["' || user_name || '"]',
       import_id
FROM ({GROUP_MEMBERSHIP_IMPORT_IDS}) WHERE status = 'ok'
UNION
SELECT 'rule', 'security_group_rule.rules["' || import_id || '"]', import_id
FROM ({SG_RULE_IMPORT_IDS}) WHERE error IS NULL
"""
