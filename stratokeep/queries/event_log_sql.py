"""DuckDB SQL equivalents of the queries in ``queries.event_log``.

DuckDB cannot decode invalid UTF-8, so object ingestion is validated in plain Python instead.
"""

from stratokeep.queries.shared_sql import (
    IN_VERSIONED_BUCKET,
    LISTING_CTES,
    LOG_CTE,
    NEWEST_FIRST,
    IS_VALID_EVENT_TIME,
)

_EVENT_COLUMNS = "bucketname, key, version, eventname, eventtime, sequencer"

LOAD_EVENT_FILES = f"""
WITH documents AS (
  SELECT file_name, line_no, TRY_CAST(line AS JSON) AS doc
  FROM input_lines WHERE kind = 'event_json' AND line <> ''
),
parsed AS (
  SELECT file_name, line_no, json_type(doc) IS DISTINCT FROM 'OBJECT' AS corrupt,
         doc ->> '$.bucketName' AS bucketname, doc ->> '$.key' AS key,
         doc ->> '$.version' AS version, doc ->> '$.eventName' AS eventname,
         doc ->> '$.eventTime' AS eventtime, doc ->> '$.sequencer' AS sequencer
  FROM documents
)
SELECT file_name, line_no,
       CASE WHEN corrupt THEN 'corrupt'
            WHEN '' IN (coalesce(bucketname, ''), coalesce(key, ''), coalesce(eventname, ''))
              OR NOT {IS_VALID_EVENT_TIME}
              OR NOT regexp_full_match(coalesce(sequencer, ''), '[0-9a-fA-F]*') THEN 'invalid'
            WHEN row_number() OVER (PARTITION BY {_EVENT_COLUMNS} ORDER BY file_name, line_no) > 1
              OR json_array({_EVENT_COLUMNS}) IN (SELECT json_array({_EVENT_COLUMNS}) FROM object_events)
              THEN 'duplicate'
            ELSE 'loaded' END AS status,
       {_EVENT_COLUMNS}
FROM parsed
"""

BOOTSTRAP_LOG_FROM_LISTING = f"""
WITH {LISTING_CTES}
SELECT bucketname, key, coalesce(version_id, 'null') AS version, 'Object Created' AS eventname,
       strftime(make_timestamp(epoch_us(last_modified)), '%Y-%m-%dT%H:%M:%SZ') AS eventtime
FROM latest ANTI JOIN object_events USING (bucketname, key)
WHERE key <> '' AND NOT is_delete_marker AND {IN_VERSIONED_BUCKET}
"""

COMPACT_EVENT_LOG = f"""
WITH cutoffs AS (
  SELECT bucketname, key, max(eventtime) AS keep_from
  FROM object_events WHERE eventtime <= '2024-01-15T00:00:00Z' GROUP BY bucketname, key
)
SELECT {_EVENT_COLUMNS}, min(received_at) AS received_at
FROM object_events LEFT JOIN cutoffs USING (bucketname, key)
WHERE key <> '' AND (keep_from IS NULL OR eventtime >= keep_from) GROUP BY ALL
"""

OBJECT_STATE_HISTORY = f"""
WITH {LOG_CTE},
states AS (
  SELECT * FROM log
  QUALIFY row_number() OVER (PARTITION BY bucketname, key, eventtime ORDER BY {NEWEST_FIRST}) = 1
)
SELECT bucketname, key, eventtime AS valid_from,
       lead(eventtime) OVER (PARTITION BY bucketname, key ORDER BY eventtime) AS valid_to,
       version, eventname
FROM states
"""

INCREMENTAL_STATE_MERGE = f"""
WITH {LOG_CTE},
aged AS (
  SELECT bucketname, key,
         date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start,
         dense_rank() OVER (PARTITION BY bucketname, key ORDER BY {NEWEST_FIRST}) AS age
  FROM log
),
weekly AS (
  SELECT bucketname, key, week_start, min(age) AS age, count(*) AS event_rows FROM aged GROUP BY ALL
),
compared AS (
  SELECT *, (SELECT min(age) FROM weekly
             WHERE bucketname = w.bucketname AND key = w.key AND week_start < w.week_start) AS held
  FROM weekly w
)
SELECT week_start, sum(event_rows)::BIGINT AS event_rows,
       count(*) FILTER (held IS NULL) AS inserted, count(*) FILTER (age < held) AS updated,
       count(*) FILTER (age >= held) AS unchanged
FROM compared GROUP BY week_start
"""
