"""DuckDB SQL equivalents of the queries in ``queries.compute``."""

INSTANCE_TOKEN_PLAN = """
WITH listed AS (
  SELECT DISTINCT trim(line, ' ' || chr(9)) AS instance_id
  FROM setup_lines WHERE kind = 'instance_list'
),
scans AS (
  SELECT instance_id, options.http_tokens AS current_tokens,
         options.http_endpoint AS current_endpoint
  FROM instance_options
  QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY scanned_at DESC) = 1
),
instances AS (SELECT DISTINCT resource_id FROM cloud_resources WHERE resource_type = 'ec2:instance')
SELECT instance_id,
       CASE WHEN resource_id IS NULL THEN 'unknown'
            WHEN current_tokens = 'required' AND current_endpoint = 'enabled' THEN 'unchanged'
            ELSE 'modify' END AS status,
       current_tokens, current_endpoint,
       if(status = 'modify', 'required', NULL) AS target_tokens,
       if(status = 'modify', 'enabled', NULL) AS target_endpoint
FROM listed LEFT JOIN scans USING (instance_id) LEFT JOIN instances ON resource_id = instance_id
WHERE instance_id <> ''
"""

IMAGE_REPLICATION_PLAN = """
WITH pointers AS (
  SELECT * FROM (SELECT *, unnest(image_tags) AS image_tag FROM container_images)
  WHERE image_tag <> ''
  QUALIFY row_number() OVER (
    PARTITION BY account_id, region_name, repository, image_tag
    ORDER BY pushed_at DESC, digest DESC) = 1
),
replicas AS (
  SELECT account_id, repository, image_tag, digest AS replica_digest
  FROM pointers WHERE region_name = 'xa-south-1'
)
SELECT account_id, repository, image_tag, digest, size_bytes, replica_digest,
       CASE WHEN replica_digest IS NULL THEN 'missing'
            WHEN replica_digest = digest THEN 'replicated' ELSE 'differs' END AS status
FROM pointers LEFT JOIN replicas USING (account_id, repository, image_tag)
WHERE region_name = 'xa-west-1'
"""
