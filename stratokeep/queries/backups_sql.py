"""DuckDB SQL equivalents of the queries in ``queries.backups``."""

from stratokeep.queries.shared_sql import (
    CSV_LINES_CTES,
    LISTING_CTES,
    field,
    join_with_commas,
    listing,
)


def _build_mapping_sql(kind: str, key_col: str, value_col: str) -> str:
    """Build SQL that selects the last non-empty value per key from CSV lists of the given kind."""
    return f"""
  SELECT {field(key_col)} AS {key_col}, {field(value_col)} AS {value_col}
  FROM records WHERE kind = '{kind}' AND {key_col} <> '' AND {value_col} <> ''
  QUALIFY row_number() OVER (PARTITION BY {key_col} ORDER BY file_name DESC, line_no DESC) = 1"""


_JOBS_CTE = f"""{CSV_LINES_CTES},
targets AS ({_build_mapping_sql("resource_map", "source_resource", "dst_resource")}),
jobs AS (
  SELECT *, if(is_encrypted AND encryption_key_arn <> '', encryption_key_arn, NULL) AS key_arn,
         key_arn IS NOT NULL AS keyed,
         coalesce(keyed AND key_manager = 'CUSTOMER', false) AS own_key
  FROM targets JOIN recovery_points ON resource_name = source_resource
  WHERE vault_name = 'vault-main' AND status = 'COMPLETED'
  QUALIFY row_number() OVER (
    PARTITION BY source_resource ORDER BY listing_pos, recovery_point_arn) = 1
)"""

SELECT_RECOVERY_POINT = """
SELECT resource_name, resource_type, recovery_point_arn, created_at
FROM recovery_points
WHERE vault_name = 'vault-main' AND status = 'COMPLETED' AND resource_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY resource_name ORDER BY listing_pos, recovery_point_arn) = 1
"""

BACKUP_RESTORE_JOBS = f"""
WITH {_JOBS_CTE}
SELECT source_resource, dst_resource, recovery_point_arn, resource_type, iam_role_arn, key_arn,
       resource_type IN ('S3', 'DynamoDB', 'EFS') AS supported
FROM jobs
"""

RESTORE_METADATA = f"""
WITH {_JOBS_CTE},
rules AS (
  SELECT source_resource, resource_type, unnest([
    ('DynamoDB', 'targetTableName', dst_resource, true),
    ('DynamoDB', 'encryptionType', if(keyed, 'KMS', 'Default'), true),
    ('DynamoDB', 'kmsMasterKeyArn', key_arn, own_key),
    ('EFS', 'newFileSystem', 'false', true),
    ('EFS', 'file-system-id', dst_resource, true),
    ('EFS', 'Encrypted', keyed::VARCHAR, true),
    ('EFS', 'KmsKeyId', key_arn, own_key),
    ('S3', 'DestinationBucketName', dst_resource, true),
    ('S3', 'NewBucket', 'false', true),
    ('S3', 'CreationToken', 'bucket-restore', true),
    ('S3', 'Encrypted', keyed::VARCHAR, true),
    ('S3', 'EncryptionType', if(own_key, 'SSE-KMS', 'SSE-S3'), keyed),
    ('S3', 'KMSKey', key_arn, own_key)]) AS rule
  FROM jobs
),
settings AS (
  SELECT source_resource, rule[2] AS entry_key, rule[3] AS entry_value
  FROM rules WHERE rule[1] = resource_type AND rule[4]
),
stored AS (
  SELECT source_resource, pair.key AS entry_key, pair.value AS entry_value
  FROM (SELECT source_resource, unnest(restore_metadata) AS pair
        FROM jobs SEMI JOIN settings USING (source_resource))
)
SELECT * FROM settings
UNION ALL SELECT * FROM stored ANTI JOIN settings USING (source_resource, entry_key)
UNION ALL
SELECT source_resource, 'error', 'unsupported service'
FROM jobs ANTI JOIN settings USING (source_resource)
"""

MISSING_RESTORE_TARGETS = f"""
WITH {_JOBS_CTE}
SELECT source_resource, dst_resource,
       CASE WHEN source_resource IN (SELECT resource_name FROM recovery_points
                                     WHERE vault_name = 'vault-main') THEN 'not_completed'
            WHEN source_resource IN (SELECT resource_name FROM recovery_points) THEN 'other_vault'
            ELSE 'no_backup' END AS reason
FROM targets ANTI JOIN jobs USING (source_resource)
"""

DATABASE_DUMP_SELECTION = f"""
WITH {CSV_LINES_CTES}, {LISTING_CTES},
listed AS ({_build_mapping_sql("db_list", "db_name", "db_host")})
SELECT key, db_name, db_host
FROM latest JOIN listed ON contains(key, db_name) AND contains(key, replace(db_host, '.', '_'))
WHERE bucketname = 'docstore-dumps-prod-1006' AND NOT is_delete_marker
"""

_SNAPSHOTS_CTE = f"""{listing("index_snapshots", "snapshots")},
snapshots AS (
  SELECT scope_id AS repository, page_no, pos, entry ->> '$.snapshot' AS snapshot,
         (entry ->> '$.end_time_in_millis')::BIGINT AS end_time_in_millis,
         entry ->> '$.state' AS state, entry ->> '$.indices[*]' AS names,
         {join_with_commas("[n FOR n IN names IF NOT starts_with(n, '.')]")} AS indices
  FROM index_snapshots
),
newest AS (
  SELECT * FROM snapshots QUALIFY row_number() OVER (
    PARTITION BY repository ORDER BY end_time_in_millis DESC NULLS LAST, page_no, pos) = 1
)"""

RESTORABLE_INDICES = f"""
WITH {_SNAPSHOTS_CTE}
SELECT repository, snapshot, indices,
       len([n FOR n IN names IF starts_with(n, '.')])::INT AS hidden_count
FROM snapshots WHERE snapshot IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY repository, snapshot ORDER BY page_no, pos) = 1
"""

LATEST_INDEX_SNAPSHOT = f"""
WITH {_SNAPSHOTS_CTE}
SELECT repository, snapshot, state, end_time_in_millis FROM newest
"""

RESTORE_LATEST_INDEX_SNAPSHOT = f"""
WITH {_SNAPSHOTS_CTE}
SELECT repository, snapshot, end_time_in_millis, indices, false AS include_global_state FROM newest
"""

DATABASE_USER_PLAN = f"""
WITH {CSV_LINES_CTES},
users AS (
  SELECT file_name, line_no, {field("username")} AS username, {field("db")} AS db,
         coalesce(username <> '' AND db <> '' AND {field("pwd")} <> '', false) AS complete
  FROM records WHERE kind = 'db_users'
),
judged AS (
  SELECT *, CASE WHEN NOT complete THEN 'invalid'
                 WHEN row_number() OVER (
                   PARTITION BY username, complete ORDER BY file_name, line_no) > 1 THEN 'duplicate'
                 ELSE 'create' END AS status
  FROM users
),
restored AS (
  SELECT {field("db_name")} AS db_name FROM records
  WHERE kind = 'db_list' AND db_name <> '' AND {field("db_host")} <> ''
)
SELECT file_name, line_no, username, db, status, if(status = 'create', 'readWrite', NULL) AS role,
       coalesce(db IN (FROM restored), false) AS db_listed
FROM judged
"""
