"""DuckDB SQL reference queries for ``queries.resources``."""

from stratokeep.queries.shared_sql import listing, tag

_PENDING_JOBS_CTES = rf"""{listing("batch_jobs", "Jobs")},
jobs AS (
  SELECT scope_id AS account_id, entry ->> '$.JobId' AS job_id, entry ->> '$.Status' AS status,
         entry ->> '$.CreationTime' AS created
  FROM batch_jobs WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY scope_id, job_id ORDER BY page_no, pos) = 1
),
pending AS (
  SELECT account_id, job_id,
         CASE WHEN regexp_full_match(created, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
              THEN TRY_CAST(created AS TIMESTAMPTZ) END AS creation_time,
         creation_time < TIMESTAMPTZ '2024-01-15 00:00:00+00' AS stale
  FROM jobs WHERE status = 'Suspended'
)"""

CANCEL_STALE_BATCH_JOBS = f"""
WITH {_PENDING_JOBS_CTES}
SELECT account_id, job_id, creation_time, 'Cancelled' AS requested_status FROM pending WHERE stale
"""

STALE_BATCH_JOB_SUMMARY = f"""
WITH {_PENDING_JOBS_CTES}
SELECT scope_id AS account_id,
       (SELECT count(*) FROM pending p WHERE p.account_id = scope_id) AS pending_scanned,
       (SELECT count(*) FROM pending p WHERE p.account_id = scope_id AND stale) AS to_cancel,
       count(*) FILTER (entries IS NULL) AS unreadable_pages
FROM batch_jobs_pages GROUP BY scope_id
"""

RESOURCES_BY_TAGS = f"""
SELECT DISTINCT resource_arn FROM cloud_resources
WHERE resource_type IN ('ec2:instance', 'elasticfilesystem:file-system')
  AND {tag("Environment")} IN ('prod', 'staging') AND {tag("Team")} IN ('platform', 'payments')
"""

FIND_PARAMETERS = f"""
WITH {listing("parameters", "Parameters")},
firsts AS (
  SELECT scope_id AS account_id, entry ->> '$.Name' AS name, entry ->> '$.Value' AS content
  FROM parameters
  QUALIFY row_number() OVER (PARTITION BY scope_id, name ORDER BY page_no, pos) = 1
)
SELECT account_id, name, content = 'db-main.internal.example' AS exact_match
FROM firsts WHERE starts_with(name, '/prod/') AND contains(content, 'db-main.internal.example')
"""
