"""DuckDB SQL equivalents of the queries in ``queries.disks``."""

from stratokeep.queries.shared_sql import tag, tags_text

_DISKS_CTES = """
volumes AS (SELECT DISTINCT * FROM disk_volumes),
described AS (
  SELECT DISTINCT *, [l[length('Created by CreateImage(') + 1:]
                      FOR l IN string_split(description, chr(10))
                      IF l LIKE 'Created by CreateImage(%) for ami-%'][1] AS origin
  FROM disk_snapshots
),
named AS (
  SELECT *, string_split(origin, ') for ami-')[1] AS instance_id,
         string_split(origin[length(instance_id) + length(') for ') + 1:], ' ')[1] AS ami_id
  FROM described
),
images AS (SELECT resource_id FROM cloud_resources WHERE resource_type = 'ec2:image'),
instances AS (SELECT DISTINCT * FROM cloud_resources WHERE resource_type = 'ec2:instance'),
snapshots AS (
  SELECT *, coalesce(ami_id IN (FROM images) OR regexp_matches(lower(description), 'backup|copied'),
                     false) AS protected
  FROM named
)"""

SNAPSHOT_REPORT = f"""
WITH {_DISKS_CTES}
SELECT snapshot_id AS id, volume_id,
       coalesce(nullif(volume_id, '') IN (SELECT volume_id FROM volumes), false) AS volume_exists,
       ami_id, CASE WHEN ami_id <> '' THEN ami_id IN (FROM images) END AS ami_exists, instance_id,
       CASE WHEN instance_id <> '' THEN instance_id IN (SELECT resource_id FROM instances) END
         AS instance_exists,
       size_gb || 'gb' AS size, start_time, description
FROM snapshots
"""

SNAPSHOT_CLEANUP = f"""
WITH {_DISKS_CTES}
SELECT snapshot_id, account_id, region_name, ami_id, size_gb FROM snapshots WHERE NOT protected
"""

VOLUME_CLEANUP = f"""
WITH unattached AS (
  SELECT DISTINCT *, CASE WHEN snapshot_id <> ''
    THEN snapshot_id IN (SELECT snapshot_id FROM disk_snapshots) END AS snapshot_exists
  FROM disk_volumes WHERE state = 'available'
)
SELECT volume_id, size_gb || 'gb' AS size,
       strftime(make_timestamp(epoch_us(create_time)), '%Y-%m-%d') AS created, snapshot_id,
       snapshot_exists, snapshot_exists IS NOT TRUE AS deletable, {tags_text("tags")} AS tags_text
FROM unattached
"""

RECLAIMABLE_DISK_STORAGE = f"""
WITH {_DISKS_CTES},
sizes AS (
  SELECT account_id, region_name, if(protected, NULL, size_gb) AS snapshot FROM snapshots
  UNION ALL BY NAME
  SELECT account_id, region_name, if(deletable, size_gb, NULL) AS volume
  FROM volumes LEFT JOIN ({VOLUME_CLEANUP}) USING (volume_id)
)
SELECT account_id, region_name,
       count(snapshot) AS snapshot_count, coalesce(sum(snapshot), 0)::BIGINT AS snapshot_gb,
       count(volume) AS volume_count, coalesce(sum(volume), 0)::BIGINT AS volume_gb
FROM sizes GROUP BY account_id, region_name
"""

DISK_CLEANUP_CASCADE = f"""
WITH RECURSIVE {_DISKS_CTES},
inventory AS (
  SELECT 'volume' AS kind, volume_id AS resource_id, nullif(snapshot_id, '') AS source, size_gb,
         state = 'available' AS removable
  FROM volumes
  UNION ALL
  SELECT 'snapshot', snapshot_id, nullif(volume_id, ''), size_gb, NOT protected FROM snapshots
),
removed AS (
  SELECT kind, resource_id, 1 AS round_no, size_gb FROM inventory i
  WHERE removable AND NOT EXISTS (FROM inventory WHERE resource_id = i.source AND kind <> i.kind)
  UNION ALL
  SELECT i.kind, i.resource_id, round_no + 1, i.size_gb
  FROM removed r JOIN inventory i ON i.source = r.resource_id AND i.kind <> r.kind
  WHERE removable
)
SELECT * FROM removed
"""

SNAPSHOT_LINEAGE_ROOTS = """
WITH RECURSIVE parents AS (
  SELECT DISTINCT s.snapshot_id, v.snapshot_id AS parent
  FROM disk_snapshots s JOIN disk_volumes v USING (volume_id)
  WHERE volume_id <> '' AND nullif(v.snapshot_id, '') IN (SELECT snapshot_id FROM disk_snapshots)
),
lineage AS (
  SELECT DISTINCT snapshot_id, snapshot_id AS root_snapshot_id, 0 AS depth
  FROM disk_snapshots ANTI JOIN parents USING (snapshot_id)
  UNION ALL
  SELECT p.snapshot_id, root_snapshot_id, depth + 1
  FROM lineage l JOIN parents p ON p.parent = l.snapshot_id
)
SELECT DISTINCT snapshot_id, root_snapshot_id, depth
FROM disk_snapshots LEFT JOIN lineage USING (snapshot_id)
"""

GP2_VOLUME_REPORT = """
SELECT volume_id, generate_subscripts(attachments, 1)::INT AS attachment_pos, iops,
       unnest(attachments).instance_id AS instance_id
FROM (SELECT DISTINCT * FROM disk_volumes) WHERE volume_type = 'gp2'
"""

GP3_MIGRATION_PLAN = f"""
WITH {_DISKS_CTES},
environments AS (
  SELECT resource_id AS instance_id, lower({tag("Environment")}) AS environment FROM instances
)
SELECT volume_id, attachment_pos, instance_id, environment,
       if(environment = 'prod', 'migrate', 'skip') AS action, iops,
       if(environment = 'prod' AND iops >= 3000, iops, NULL) AS target_iops
FROM ({GP2_VOLUME_REPORT}) LEFT JOIN environments USING (instance_id)
"""
