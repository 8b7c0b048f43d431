"""DuckDB SQL equivalents of the queries in ``queries.cdn``."""

from stratokeep.queries.shared_sql import CSV_LINES_CTES, join_with_commas, tags_text

_ORIGINS_CTE = """
origins AS (
  SELECT *, origin.origin_id AS origin_id, origin.domain_name AS old_domain
  FROM (SELECT *, generate_subscripts(origins, 1)::INT AS origin_pos, unnest(origins) AS origin
        FROM cdn_distributions)
)"""

_PRIMARY = ("prod", "xa-west-1")
_STANDBY = ("dr", "xa-south-1")


def _site_switch_sql(
    origins: str,
    source: tuple[str, str],
    target: tuple[str, str],
    skip_expr: str,
    exclude_expr: str,
) -> str:
    """Build SQL that remaps origin domains between sites, each given as (environment, region)."""
    (source_env, source_region), (target_env, target_region) = source, target
    return f"""
SELECT distribution_id, origin_pos, origin_id, old_domain,
       CASE outcome
         WHEN 'bucket'
           THEN replace(replace(old_domain, '{source_region}', '{target_region}'), bucket, twin)
         WHEN 'backend' THEN 'backend-{target_env}.{target_region}.elb.cloud.example'
         ELSE old_domain END AS new_domain,
       outcome
FROM (
  SELECT *, CASE WHEN {skip_expr} THEN 'skipped'
                 WHEN regexp_matches(old_domain, '[.]s3[.-]') AND NOT {exclude_expr}
                   THEN if(bucket <> '' AND twin IS NOT NULL, 'bucket', 'no_match')
                 WHEN contains(old_domain, '.elb.') THEN 'backend' ELSE 'kept' END AS outcome
  FROM (
    SELECT *, (SELECT min(bucketname) FROM storage_buckets WHERE starts_with(bucketname, replace(
      translate(bucket, '0123456789', ''), '{source_env}', '{target_env}'))) AS twin
    FROM (SELECT *, string_split(old_domain, '.')[1] AS bucket FROM {origins})))
"""


_FAILOVER = _site_switch_sql(
    "origins",
    _PRIMARY,
    _STANDBY,
    "contains(old_domain, 'dr')",
    "contains(old_domain, '-logs-')",
)
_NOT_ON_STANDBY = "old_domain IS NULL OR NOT contains(old_domain, 'dr')"
_ERROR_PAGES = "(old_domain = 'shared-errors-dr-1009.s3.xa-south-1.cloud.example')"

CDN_FAILOVER = f"WITH {_ORIGINS_CTE} {_FAILOVER}"

CDN_FAILBACK = f"""
WITH {_ORIGINS_CTE} {_site_switch_sql("origins", _STANDBY, _PRIMARY, _NOT_ON_STANDBY, _ERROR_PAGES)}
"""

CDN_FAILOVER_ROUND_TRIP = f"""
WITH {_ORIGINS_CTE},
away AS ({_FAILOVER}),
standby AS (SELECT distribution_id, origin_pos, origin_id, new_domain AS old_domain FROM away),
back AS ({_site_switch_sql("standby", _STANDBY, _PRIMARY, _NOT_ON_STANDBY, "false")})
SELECT distribution_id, origin_pos, away.old_domain, away.new_domain AS standby_domain,
       back.new_domain AS final_domain
FROM away JOIN back USING (distribution_id, origin_pos) WHERE back.new_domain <> away.old_domain
"""

# DuckDB's parser accepts trailing commas, which are invalid JSON, so check for them explicitly.
_OVERRIDES_CTES = rf"""{_ORIGINS_CTE},
files AS (
  SELECT file_name, TRY_CAST(string_agg(line, chr(10) ORDER BY line_no) AS JSON) AS doc,
         regexp_matches(regexp_replace(doc, '"([^"\\]|\\.)*"', 's', 'g'), ',\s*[]}}]') AS dangling
  FROM input_lines WHERE kind = 'origin_overrides' GROUP BY file_name
),
elements AS (
  SELECT file_name, (e.key::INT + 1) AS entry_pos, e.value AS element, e.type
  FROM (FROM files WHERE json_type(doc) = 'ARRAY'), json_each(doc) e
),
all_members AS (
  SELECT file_name, entry_pos, m.id, m.key AS name, m.value ->> '$' AS content, m.type
  FROM elements, json_each(element) m
),
unreadable AS (
  SELECT file_name FROM files WHERE json_type(doc) IS DISTINCT FROM 'ARRAY' OR dangling
  UNION SELECT file_name FROM elements WHERE type <> 'OBJECT'
  UNION SELECT file_name FROM all_members WHERE type NOT IN ('VARCHAR', 'NULL')
),
members AS (
  SELECT * FROM all_members
  QUALIFY id = max(id) OVER (PARTITION BY file_name, entry_pos, name)
),
entries AS (
  SELECT file_name, entry_pos, content AS distribution_id
  FROM (FROM elements ANTI JOIN unreadable USING (file_name))
  LEFT JOIN (FROM members WHERE name = 'distribution_id') USING (file_name, entry_pos)
),
settings AS (
  SELECT file_name, entry_pos, distribution_id, name AS origin_id, content
  FROM entries JOIN members USING (file_name, entry_pos) WHERE name <> 'distribution_id'
)"""

CDN_APPLY_OVERRIDES = f"""
WITH {_OVERRIDES_CTES},
winners AS (
  SELECT * FROM settings WHERE content <> '' QUALIFY row_number() OVER (
    PARTITION BY distribution_id, origin_id ORDER BY file_name DESC, entry_pos DESC) = 1
)
SELECT distribution_id, origin_pos, origin_id, old_domain,
       coalesce(content, old_domain) AS new_domain,
       new_domain IS DISTINCT FROM old_domain AS changed
FROM origins LEFT JOIN winners USING (distribution_id, origin_id)
WHERE distribution_id IN (SELECT distribution_id FROM entries)
"""

ORIGIN_OVERRIDE_REJECTS = f"""
WITH {_OVERRIDES_CTES}
SELECT file_name, entry_pos, distribution_id, origin_id, 'empty_domain' AS reason
FROM settings SEMI JOIN origins USING (distribution_id, origin_id) WHERE coalesce(content, '') = ''
UNION ALL
SELECT file_name, entry_pos, distribution_id, origin_id, 'unknown_origin'
FROM settings ANTI JOIN origins USING (distribution_id, origin_id)
WHERE distribution_id IN (SELECT distribution_id FROM cdn_distributions)
UNION ALL
SELECT *, NULL, if(distribution_id IS NULL, 'missing_id', 'unknown_distribution')
FROM entries ANTI JOIN cdn_distributions USING (distribution_id)
UNION ALL SELECT file_name, NULL, NULL, NULL, 'unreadable_file' FROM unreadable
UNION ALL SELECT file_name, NULL, NULL, NULL, 'empty_file' FROM files
WHERE json_type(doc) = 'ARRAY' AND json_array_length(doc) = 0
"""

CDN_TLS_PLAN = """
SELECT distribution_id, etag, tls_version AS current_version, 'TLSv1.2_2021' AS target_version
FROM cdn_distributions WHERE tls_version <> 'TLSv1.2_2021'
"""

_OTHER_TAGS = "[t FOR t IN tags IF t.key <> 'WebACL']"
_STANDARD_TAG = "[{'key': 'WebACL', 'value': 'Centralized-Public-Base-Global'}]"

CDN_MAINTENANCE_MODE = f"""
SELECT distribution_id, 'on' AS mode, etag, 'acl-maintenance' AS web_acl_id,
       {tags_text(_OTHER_TAGS)} AS tags_text
FROM cdn_distributions
UNION ALL
SELECT distribution_id, 'off', etag, web_acl_id,
       {tags_text(f"list_concat({_OTHER_TAGS}, {_STANDARD_TAG})")}
FROM cdn_distributions
"""

CDN_FIREWALL_ASSIGNMENT = f"""
WITH {CSV_LINES_CTES},
taken AS (
  SELECT 'listed' AS run, * FROM cdn_distributions
  WHERE distribution_id IN (SELECT fields[1] FROM records WHERE kind = 'distribution_list')
  UNION ALL SELECT 'unprotected', * FROM cdn_distributions WHERE coalesce(web_acl_id, '') = ''
)
SELECT run, distribution_id, etag, web_acl_id AS old_acl_id, 'acl-public-base' AS new_acl_id
FROM taken
"""

_PRIVATE_ORIGINS_CTES = f"""{_ORIGINS_CTE},
behaviors AS (
  SELECT distribution_id, 0 AS behavior_pos, unnest(default_behavior) FROM cdn_distributions
  UNION ALL BY NAME
  SELECT distribution_id, generate_subscripts(cache_behaviors, 1)::INT AS behavior_pos,
         unnest(cache_behaviors, max_depth := 2)
  FROM cdn_distributions
),
serving AS (
  SELECT *, target_origin_id AS origin_id,
         trusted_signers IS TRUE OR trusted_key_groups IS TRUE AS viewers_restricted
  FROM behaviors
  QUALIFY behavior_pos = min(behavior_pos) OVER (PARTITION BY distribution_id, target_origin_id)
),
private_origins AS (
  SELECT *, string_split(old_domain, '.')[1] AS bucketname
  FROM origins LEFT JOIN serving USING (distribution_id, origin_id)
  WHERE origin.access_identity <> ''
)"""

CDN_IDENTITY_ORIGINS = f"""
WITH {_PRIVATE_ORIGINS_CTES}
SELECT distribution_id, origin_pos, origin_id, bucketname, behavior_pos,
       if(behavior_pos IS NULL, NULL, {join_with_commas("allowed_methods")}) AS allowed_methods,
       viewers_restricted
FROM private_origins
"""

WILDCARD_POLICIES = """
WITH policies AS (
  SELECT bucketname, TRY_CAST(policy_json AS JSON) AS doc
  FROM storage_buckets WHERE policy_json IS NOT NULL
),
wild AS (
  SELECT bucketname FROM policies, json_tree(doc) node
  WHERE regexp_full_match(node.fullkey, '[$][.]Statement(.[0-9]+.)?[.]Action(.[0-9]+.)?')
    AND node.type = 'VARCHAR' AND contains(node.value ->> '$', '*')
)
SELECT bucketname,
       CASE WHEN json_type(doc) = 'OBJECT' THEN bucketname IN (FROM wild) END AS has_wildcard
FROM policies
"""

CDN_ORIGIN_SECURITY_AUDIT = f"""
WITH {_PRIVATE_ORIGINS_CTES}
SELECT distribution_id, origin_pos, bucketname, {join_with_commas("aliases")} AS aliases,
       CASE WHEN has_wildcard THEN 'insecure_policy'
            WHEN list_has_any(allowed_methods, ['DELETE', 'PUT']) THEN 'insecure_method'
            WHEN viewers_restricted IS NOT TRUE THEN 'insecure_access_viewer' END AS issue
FROM private_origins LEFT JOIN ({WILDCARD_POLICIES}) USING (bucketname)
WHERE issue IS NOT NULL
"""
