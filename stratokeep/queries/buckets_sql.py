"""DuckDB SQL equivalents of the queries in ``queries.buckets``."""

from stratokeep.queries.shared_sql import IN_VERSIONED_BUCKET, LISTING_CTES, tag

_TAGGED_CTE = f"""
tagged AS (
  SELECT *, {tag("Recovery")} = 'enabled' AS opted_in
  FROM storage_buckets WHERE {tag("Recovery")} IN ('enabled', 'disabled')
)"""

VERSIONED_BUCKETS = """
SELECT bucketname FROM storage_buckets
WHERE versioning_status = 'Enabled' AND NOT regexp_matches(lower(bucketname), 'website|src|source')
"""

BUCKETS_BY_TAG = f"""
WITH {_TAGGED_CTE}
SELECT bucketname, account_id, region_name FROM tagged WHERE opted_in
"""

BUCKET_VERSIONING_PLAN = f"""
WITH {_TAGGED_CTE}
SELECT bucketname, coalesce(versioning_status, 'NotEnabled') AS current_status,
       if(opted_in, 'Enabled', 'Suspended') AS target_status,
       current_status <> target_status AS changed
FROM tagged
"""

BUCKET_NOTIFICATION_PLAN = f"""
WITH {_TAGGED_CTE}
SELECT bucketname, if(opted_in, 'enable', 'disable') AS action,
       if(opted_in, '{{"EventBridgeConfiguration":{{}}}}', '{{}}') AS configuration,
       coalesce(notifications_on, false) AS was_on, was_on <> opted_in AS changed
FROM tagged
"""

BUCKET_INVENTORY_PLAN = f"""
WITH {_TAGGED_CTE},
checked AS (SELECT *, coalesce(list_has(inventory_ids, 'weekly-listing'), false) AS has FROM tagged)
SELECT bucketname, 'add' AS action, has AS skipped, 'audit-inventory-prod-1007' AS destination,
       'inventory/' || bucketname AS report_prefix, 'All' AS included_versions,
       'CSV' AS report_format, 'Weekly' AS frequency
FROM checked WHERE opted_in AND bucketname <> 'audit-inventory-prod-1007'
UNION ALL BY NAME
SELECT bucketname, 'remove' AS action, NOT has AS skipped FROM checked WHERE NOT opted_in
"""

INVENTORY_DELIVERY_GRANTS = f"""
SELECT destination, account_id AS source_account, 's3:PutObject' AS allowed_action,
       count(*) AS source_buckets
FROM ({BUCKET_INVENTORY_PLAN}) JOIN storage_buckets USING (bucketname)
WHERE action = 'add' GROUP BY destination, account_id
"""

RECOVERY_SETUP_PLAN = f"""
WITH {_TAGGED_CTE}, {LISTING_CTES},
selected AS (FROM tagged WHERE opted_in),
sources AS (FROM selected WHERE bucketname <> 'audit-inventory-prod-1007'),
unlogged AS (
  FROM latest ANTI JOIN object_events USING (bucketname, key)
  WHERE key <> '' AND NOT is_delete_marker
)
SELECT 1 AS step, 'enable_versioning' AS action, bucketname, account_id, NULL::BIGINT AS item_count
FROM selected WHERE versioning_status IS DISTINCT FROM 'Enabled'
UNION ALL
SELECT 2, 'enable_notifications', bucketname, account_id, NULL
FROM selected WHERE notifications_on IS NOT true
UNION ALL
SELECT 3, 'seed_log', bucketname, account_id, count(*)
FROM selected JOIN unlogged USING (bucketname) GROUP BY bucketname, account_id
UNION ALL
SELECT 4, 'grant_delivery', 'audit-inventory-prod-1007', account_id, count(*)
FROM sources GROUP BY account_id
UNION ALL
SELECT 5, 'add_inventory', bucketname, account_id, NULL
FROM sources WHERE list_has(inventory_ids, 'weekly-listing') IS NOT true
"""

LATEST_OBJECT_VERSION = f"""
WITH {LISTING_CTES}
SELECT bucketname, key, version_id, is_delete_marker, last_modified, size_bytes FROM latest
"""

UNDELETE_ALL_OBJECTS = f"""
SELECT DISTINCT bucketname, key, version_id
FROM object_versions WHERE is_delete_marker AND {IN_VERSIONED_BUCKET}
"""

UNDELETE_CURRENT_ONLY = f"""
WITH {LISTING_CTES},
beneath AS (SELECT * FROM listing WHERE place = 2 AND NOT is_delete_marker)
SELECT bucketname, key, latest.version_id AS marker_version_id,
       beneath.place IS NOT NULL AS revived, beneath.version_id AS revived_version_id
FROM latest LEFT JOIN beneath USING (bucketname, key)
WHERE latest.is_delete_marker AND {IN_VERSIONED_BUCKET}
"""

UNDELETE_SUMMARY = f"""
WITH {LISTING_CTES},
markers AS (
  SELECT *, bool_or(NOT is_delete_marker) OVER (PARTITION BY bucketname, key) AS has_content
  FROM listing QUALIFY is_delete_marker
)
SELECT bucketname, count(key) AS markers_found, count(DISTINCT key) AS objects_marked,
       count(*) FILTER (place = 1 AND has_content) AS objects_revived
FROM storage_buckets LEFT JOIN markers USING (bucketname)
WHERE versioning_status = 'Enabled' GROUP BY bucketname
"""
