"""DuckDB SQL reference queries for ``queries.recovery``."""

from stratokeep.queries.shared_sql import (
    IN_VERSIONED_BUCKET,
    IS_LAST_EVENT,
    LISTING_CTES,
    LOG_CTE,
    NEWEST_FIRST,
    SNAPSHOT,
    tag,
)

# Build the recovery plan for each timestamp ``t`` in a caller-defined ``times`` CTE.
_RECOVERY_CTES = f"""{LOG_CTE},
past AS (
  SELECT * FROM log JOIN times ON eventtime <= t
  QUALIFY eventtime = max(eventtime) OVER (PARTITION BY t, bucketname, key)
),
present AS (
  SELECT * FROM log QUALIFY eventtime = max(eventtime) OVER (PARTITION BY bucketname, key)
),
candidates AS (
  SELECT * FROM past ANTI JOIN present USING (bucketname, key, version)
  WHERE eventname <> 'Object Deleted' AND version IS NOT NULL
),
highest AS (
  SELECT DISTINCT t, bucketname, key, version, digits FROM candidates
  QUALIFY rank() OVER (
    PARTITION BY t, bucketname, key ORDER BY length(digits) DESC, digits DESC) = 1
),
copies AS (SELECT * FROM highest QUALIFY count(*) OVER (PARTITION BY t, bucketname, key) = 1),
conflicts AS (SELECT * FROM highest QUALIFY count(*) OVER (PARTITION BY t, bucketname, key) > 1),
top_then AS (
  SELECT * FROM past
  QUALIFY row_number() OVER (PARTITION BY t, bucketname, key ORDER BY {NEWEST_FIRST}) = 1
),
top_now AS (SELECT * FROM present QUALIFY {IS_LAST_EVENT}),
deletes AS (
  SELECT t, bucketname, key FROM top_now JOIN times ON eventtime > t
  WHERE eventname = 'Object Created'
  EXCEPT SELECT t, bucketname, key FROM top_then WHERE eventname <> 'Object Deleted'
),
plan AS (
  SELECT t, 'copy' AS action, bucketname, key, version FROM copies
  UNION ALL SELECT t, 'delete', bucketname, key, NULL FROM deletes
)"""

_RECOVERY_WITH_CLAUSE = f"WITH times AS (SELECT {SNAPSHOT} AS t), {_RECOVERY_CTES}"

POINT_IN_TIME_RECOVERY = (
    f"{_RECOVERY_WITH_CLAUSE} SELECT action, bucketname, key, version FROM plan"
)

RECOVERY_RESTORE_ONLY = f"""{_RECOVERY_WITH_CLAUSE}
SELECT bucketname, key, version FROM copies
WHERE bucketname IN (
  'portal-uploads-prod-1002', 'ledger-exports-prod-1003', 'fleet-heartbeat-prod-1001')
"""

RECOVERY_STRICT_RUN = f"""{_RECOVERY_WITH_CLAUSE},
conflicted AS (SELECT DISTINCT bucketname, key FROM conflicts)
SELECT 'restore' AS action,
       CASE WHEN EXISTS (FROM conflicted) THEN 'failed' ELSE 'written' END AS status,
       (SELECT count(*) FROM conflicted) AS conflicts,
       count(DISTINCT bucketname) AS manifests, count(*) AS objects
FROM copies WHERE NOT EXISTS (FROM conflicted)
UNION ALL
SELECT 'delete', 'written', 0, count(DISTINCT bucketname), count(*) FROM deletes
"""

RECOVERY_BATCH_JOB_SPECS = f"""{_RECOVERY_WITH_CLAUSE},
layouts(action, suffix, operation, manifest_fields, storage_class) AS (VALUES
  ('copy', '_restore.csv', 'S3PutObjectCopy', 'Bucket,Key,VersionId', 'INTELLIGENT_TIERING'),
  ('delete', '_delete.csv', 'LambdaInvoke', 'Bucket,Key', NULL))
SELECT bucketname, action, 'manifests/' || bucketname || suffix AS manifest, operation,
       manifest_fields, storage_class, 10 AS priority, true AS confirmation_required,
       action || ' with PITR bucket ' || bucketname AS description, count(*) AS objects
FROM plan JOIN layouts USING (action) GROUP BY ALL
"""

RECOVERY_JOB_REQUESTS = rf"""{_RECOVERY_WITH_CLAUSE},
records AS (
  SELECT bucketname, action, key,
         (row_number() OVER (PARTITION BY bucketname, action ORDER BY key) + 999) // 1000 AS part,
         array_to_string(
           [CASE WHEN regexp_matches(f, '[,"\r\n]') THEN '"' || replace(f, '"', '""') || '"'
                 ELSE f END FOR f IN [bucketname, key, version] IF f IS NOT NULL], ',')
           || chr(13) || chr(10) AS record
  FROM plan
)
SELECT bucketname, action, part::INT AS part, count(*) AS objects,
       sum(strlen(record))::BIGINT AS size_bytes, md5(string_agg(record, '' ORDER BY key)) AS etag,
       CASE action WHEN 'copy' THEN 'S3PutObjectCopy' ELSE 'LambdaInvoke' END AS operation,
       CASE action WHEN 'delete' THEN '1.0' END AS invocation_schema_version
FROM records GROUP BY bucketname, action, part
"""

# Compaction must not change the plan.
RECOVERY_FROM_COMPACTED_LOG = POINT_IN_TIME_RECOVERY

RECOVERY_BY_TAG = f"""{POINT_IN_TIME_RECOVERY}
WHERE {IN_VERSIONED_BUCKET}
  AND bucketname IN (SELECT bucketname FROM storage_buckets WHERE {tag("Recovery")} = 'enabled')
"""

RECOVERY_FROM_INVENTORY = f"""
WITH {LISTING_CTES},
old AS (SELECT * FROM listing WHERE date_trunc('second', last_modified) <= {SNAPSHOT}),
at_snapshot AS (
  SELECT bucketname, key, NOT is_delete_marker AS present, version_id AS wanted FROM old
  QUALIFY row_number() OVER (
    PARTITION BY bucketname, key ORDER BY last_modified DESC, version_id DESC NULLS LAST) = 1
)
SELECT bucketname, key,
       CASE WHEN present THEN 'copy' WHEN NOT is_delete_marker THEN 'delete' END AS action,
       CASE WHEN present THEN coalesce(wanted, 'null') END AS version,
       present IS NULL AS no_history
FROM (FROM latest EXCEPT FROM old) LEFT JOIN at_snapshot USING (bucketname, key)
WHERE key <> '' AND {IN_VERSIONED_BUCKET} AND action IS NOT NULL
"""

FILES_TO_RESTORE = f"""{_RECOVERY_WITH_CLAUSE}
SELECT DISTINCT bucketname, key, version, sequencer FROM candidates
"""

FILES_TO_RESTORE_GLOBAL = f"""{_RECOVERY_WITH_CLAUSE}
SELECT DISTINCT bucketname, key, version, sequencer FROM past
WHERE {IN_VERSIONED_BUCKET} AND eventname <> 'Object Deleted'
  AND version <> ALL (SELECT version FROM present WHERE {IN_VERSIONED_BUCKET})
"""

RESOLVE_BY_SEQUENCER = (
    f"{_RECOVERY_WITH_CLAUSE} SELECT bucketname, key, version FROM copies"
)

VERSION_CONFLICTS = f"""{_RECOVERY_WITH_CLAUSE}
SELECT bucketname, key, version, coalesce(nullif(digits, ''), '0') AS sequencer FROM conflicts
"""

_STORED_VERSIONS_CTE = """
stored AS (
  SELECT DISTINCT bucketname, key, version_id AS version, last_modified, size_bytes
  FROM object_versions WHERE NOT is_delete_marker
)"""

REPAIR_VERSION_CONFLICTS = f"""{_RECOVERY_WITH_CLAUSE}, {_STORED_VERSIONS_CTE},
timed AS (
  SELECT *, last_modified = max(last_modified) OVER (PARTITION BY bucketname, key) AS newest
  FROM conflicts LEFT JOIN stored USING (bucketname, key, version)
)
SELECT bucketname, key, count(*) AS version_count, count(last_modified) AS listed_count,
       CASE WHEN count(*) FILTER (newest) = 1 THEN max(version) FILTER (newest) END
         AS chosen_version
FROM timed GROUP BY bucketname, key
"""

RECOVERY_WITH_REPAIRS = f"""
SELECT *, 'recovery' AS kind FROM ({POINT_IN_TIME_RECOVERY})
UNION ALL
SELECT 'copy', bucketname, key, chosen_version, 'repair' FROM ({REPAIR_VERSION_CONFLICTS})
WHERE chosen_version IS NOT NULL
"""

RECOVERY_FEASIBILITY = f"""{_RECOVERY_WITH_CLAUSE}, {_STORED_VERSIONS_CTE}
SELECT bucketname, key, version, last_modified IS NOT NULL AS available, size_bytes
FROM copies LEFT JOIN stored USING (bucketname, key, version)
"""

RECOVERY_TIME_SWEEP = f"""
WITH times AS (SELECT printf('2024-01-%02dT00:00:00Z', range) AS t FROM range(1, 31)),
{_RECOVERY_CTES},
outcomes AS (
  SELECT t, action, bucketname, key FROM plan
  UNION SELECT t, 'conflict', bucketname, key FROM conflicts
)
SELECT t AS snapshot_time, bucketname, count(*) FILTER (action = 'copy') AS copies,
       count(*) FILTER (action = 'conflict') AS conflicts,
       count(*) FILTER (action = 'delete') AS deletes
FROM outcomes GROUP BY t, bucketname
"""

RECOVERY_RESIDUALS = f"""{_RECOVERY_WITH_CLAUSE},
wanted AS (
  SELECT bucketname, key, coalesce(version, 'null') AS wanted_version
  FROM top_then WHERE eventname <> 'Object Deleted'
),
untouched AS (
  SELECT * FROM top_now ANTI JOIN plan USING (bucketname, key) WHERE eventname <> 'Object Deleted'
),
reached AS (
  SELECT bucketname, key, version AS reached_version
  FROM copies ANTI JOIN deletes USING (bucketname, key)
  UNION ALL SELECT bucketname, key, coalesce(version, 'null') FROM untouched
)
SELECT bucketname, key, wanted_version, reached_version
FROM wanted FULL JOIN reached USING (bucketname, key)
WHERE wanted_version IS DISTINCT FROM reached_version
"""

RECOVERY_READINESS = f"""
WITH {LISTING_CTES},
live AS (SELECT * FROM latest WHERE NOT is_delete_marker),
unlogged AS (SELECT * FROM live ANTI JOIN object_events USING (bucketname, key)),
facts AS (
  SELECT bucketname, coalesce(versioning_status = 'Enabled', false) AS versioned,
         coalesce(notifications_on, false) AS notified,
         (SELECT count(*) FROM live WHERE bucketname = b.bucketname) AS live_objects,
         (SELECT count(*) FROM unlogged WHERE bucketname = b.bucketname) AS unlogged_objects,
         (SELECT max(eventtime) FROM object_events WHERE bucketname = b.bucketname)
           AS last_eventtime
  FROM storage_buckets b
)
SELECT *, versioned AND notified AND unlogged_objects = 0 AS ready FROM facts
"""

RECONCILE_LOG_WITH_LISTING = f"""
WITH {LOG_CTE}, {LISTING_CTES},
logged AS (
  SELECT bucketname, key, coalesce(version, 'null') AS log_version
  FROM log QUALIFY {IS_LAST_EVENT} AND eventname <> 'Object Deleted'
),
listed AS (
  SELECT bucketname, key, coalesce(version_id, 'null') AS listed_version
  FROM latest WHERE key <> '' AND NOT is_delete_marker
)
SELECT bucketname, key,
       CASE WHEN listed_version IS NULL THEN 'only_in_log'
            WHEN log_version IS NULL THEN 'only_in_listing' ELSE 'version_differs' END AS problem,
       log_version, listed_version
FROM logged FULL JOIN listed USING (bucketname, key)
WHERE log_version IS DISTINCT FROM listed_version
"""
