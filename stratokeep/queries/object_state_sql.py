"""DuckDB SQL reference queries for ``queries.object_state``."""

from stratokeep.queries.shared_sql import IS_LAST_EVENT, LOG_CTE, SNAPSHOT

CURRENT_STATE = f"""
WITH {LOG_CTE}
SELECT bucketname, key, version, eventname, eventtime FROM log QUALIFY {IS_LAST_EVENT}
"""

STATE_ASOF = f"""
WITH {LOG_CTE}
SELECT bucketname, key, version, eventname, eventtime
FROM log WHERE eventtime <= {SNAPSHOT} QUALIFY {IS_LAST_EVENT}
"""

LATEST_ROWS_WITH_TIES = f"""
WITH {LOG_CTE},
views AS (
  SELECT 'snapshot' AS as_of, * FROM log WHERE eventtime <= {SNAPSHOT}
  UNION ALL SELECT 'now', * FROM log
)
SELECT DISTINCT as_of, bucketname, key, version, eventname, eventtime, sequencer
FROM views QUALIFY eventtime = max(eventtime) OVER (PARTITION BY as_of, bucketname, key)
"""

LAST_EVENT_TIME = f"""
SELECT bucketname, key, max(eventtime) AS last_time,
       max(eventtime) FILTER (eventtime <= {SNAPSHOT}) AS last_time_at_snapshot,
       max(eventtime) FILTER (eventtime <= {SNAPSHOT} AND eventname = 'Object Deleted')
         AS last_delete_at_snapshot
FROM object_events WHERE key <> '' GROUP BY bucketname, key
"""

SNAPSHOT_DIFF = f"""
WITH changed AS (
  SELECT bucketname, key, old.eventname AS was, new.eventname AS became
  FROM ({CURRENT_STATE}) new LEFT JOIN ({STATE_ASOF}) old USING (bucketname, key)
  WHERE new.eventtime > {SNAPSHOT}
)
SELECT bucketname, key, 'DELETED_SINCE_SNAPSHOT' AS status
FROM changed WHERE was = 'Object Created' AND became = 'Object Deleted'
UNION ALL
SELECT bucketname, key, 'NEWLY_CREATED_SINCE_SNAPSHOT'
FROM changed WHERE became = 'Object Created' AND (was IS NULL OR was = 'Object Deleted')
"""

FILES_TO_DELETE = f"""
SELECT bucketname, key FROM ({SNAPSHOT_DIFF}) WHERE status = 'NEWLY_CREATED_SINCE_SNAPSHOT'
"""

FILES_TO_DELETE_LEGACY = f"""
WITH {LOG_CTE},
key_spans AS (
  SELECT key, min(eventtime) AS first_seen,
         max(eventtime) FILTER (eventname = 'Object Created') AS last_created
  FROM log GROUP BY key
)
SELECT DISTINCT bucketname, key
FROM log JOIN key_spans USING (key)
WHERE CASE eventname
  WHEN 'Object Deleted' THEN eventtime <= {SNAPSHOT} AND last_created > {SNAPSHOT}
  WHEN 'Object Created' THEN first_seen > {SNAPSHOT}
END
"""
