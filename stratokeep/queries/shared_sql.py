"""DuckDB SQL fragments shared by the reference queries.

The reference queries implement the definitions directly, using windows, self-joins and recursion,
so that they verify the Spark jobs independently instead of duplicating their logic.
"""

from stratokeep.queries.settings import SNAPSHOT_TIME

SNAPSHOT = f"'{SNAPSHOT_TIME}'"

IS_VALID_EVENT_TIME = """coalesce(
  strftime(try_strptime(eventtime, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = eventtime,
  false)"""

# Object events, with the sequencer normalized as ``digits`` (lowercase, no leading zeros).
LOG_CTE = """
log AS (
  SELECT *, CASE WHEN regexp_full_match(sequencer, '[0-9a-fA-F]+')
                 THEN ltrim(lower(sequencer), '0') ELSE '' END AS digits
  FROM object_events WHERE key <> ''
)"""

NEWEST_FIRST = """eventtime DESC, length(digits) DESC, digits DESC, version DESC NULLS LAST,
  eventname DESC"""

IS_LAST_EVENT = (
    f"row_number() OVER (PARTITION BY bucketname, key ORDER BY {NEWEST_FIRST}) = 1"
)

# Deduplicated versions of each object, ranked latest first.
LISTING_CTES = """
listing AS (
  SELECT *, row_number() OVER (
    PARTITION BY bucketname, key
    ORDER BY coalesce(is_latest, false) DESC, last_modified DESC, version_id DESC NULLS LAST
  ) AS place
  FROM (SELECT DISTINCT * FROM object_versions)
),
latest AS (SELECT * FROM listing WHERE place = 1)"""

IN_VERSIONED_BUCKET = """bucketname IN (
  SELECT bucketname FROM storage_buckets WHERE versioning_status = 'Enabled')"""

# CSV list lines parsed into fields, with each file's column names and header validation result.
CSV_LINES_CTES = """
split_lines AS (
  SELECT *, len(regexp_extract_all(line, '"')) % 2 = 1 AS broken,
         kind <> 'distribution_list'
           AND line_no = min(line_no) OVER (PARTITION BY kind, file_name) AS is_header,
         [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
          FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
  FROM (FROM input_lines UNION ALL BY NAME FROM setup_lines)
  WHERE kind NOT IN ('event_json', 'origin_overrides', 'instance_list')
),
headers AS (
  SELECT kind, file_name, fields AS names, kind = 'sso_user_list' OR NOT broken AND CASE kind
    WHEN 'object_list' THEN list_has_all(fields, ['bucketName', 'key'])
    WHEN 'item_csv' THEN list_has(fields, 'id')
    WHEN 'resource_map' THEN list_has_all(fields, ['source_resource', 'dst_resource'])
    WHEN 'db_list' THEN list_has_all(fields, ['db_name', 'db_host'])
    WHEN 'db_users' THEN list_has_all(fields, ['username', 'pwd', 'db'])
    WHEN 'sg_rules' THEN list_has(fields, 'security_group')
    WHEN 'user_list' THEN list_has(fields, 'user') <> list_has(fields, 'username')
  END AS accepted
  FROM split_lines WHERE is_header
),
csv_lines AS (
  SELECT l.*, h.names, coalesce(h.accepted, true) AS accepted
  FROM split_lines l LEFT JOIN headers h USING (kind, file_name)
),
records AS (SELECT * FROM csv_lines WHERE accepted AND NOT (is_header OR broken OR line = ''))"""


def field(column_name: str) -> str:
    """Return SQL for a CSV field in ``records``, using the last match if a header is duplicated."""
    return f"fields[list_max([i FOR n, i IN names IF n = '{column_name}'])]"


def tag(key: str) -> str:
    """Return SQL that looks up a row's tag value by key."""
    return f"[t.value FOR t IN tags IF t.key = '{key}'][1]"


def join_with_commas(list_expr: str) -> str:
    """Return SQL that joins a list of strings with commas, defaulting to an empty string."""
    return f"coalesce(array_to_string({list_expr}, ','), '')"


def tags_text(tags_expr: str) -> str:
    """Return SQL that formats tags as sorted, comma-separated ``key=value`` pairs."""
    return join_with_commas(
        f"[t.key || '=' || coalesce(t.value, '') FOR t IN list_sort({tags_expr})]"
    )


def listing(name: str, array_field: str) -> str:
    """Return two CTEs that parse a paginated JSON listing.

    ``{name}_pages`` holds the pages, with null ``entries`` for those that cannot be parsed.
    ``{name}`` explodes them into one row per entry.
    """
    return f"""
{name}_pages AS (
  SELECT scope_id, page_no, page,
         CASE WHEN json_type(page, '$.{array_field}') = 'ARRAY'
              THEN json_extract(page, '$.{array_field}[*]') END AS entries
  FROM (SELECT DISTINCT scope_id, page_no, TRY_CAST(body AS JSON) AS page
        FROM listing_pages WHERE listing = '{name}')
),
{name} AS (
  SELECT scope_id, page_no, generate_subscripts(entries, 1) AS pos, unnest(entries) AS entry
  FROM {name}_pages
)"""
