"""DuckDB SQL equivalents of the queries in ``queries.dns``."""

from stratokeep.queries.shared_sql import listing

_RECORDS_CTES = f"""{listing("dns_records", "ResourceRecordSets")},
record_sets AS (
  SELECT *, entry ->> '$.Name' AS name, entry ->> '$.Type' AS record_type,
         entry ->> '$.AliasTarget.DNSName' AS alias_name,
         [r ->> '$.Value' FOR r IN json_extract(entry, '$.ResourceRecords[*]')] AS contents
  FROM dns_records
)"""

DNS_ZONE_EXPORT = f"""
WITH {_RECORDS_CTES},
blocks AS (
  SELECT scope_id, page_no, 0 AS pos,
         [concat('; Zone file for ', page ->> '$.ZoneName'),
          '; Exported on 2024-01-31T00:00:00 UTC', ''] AS lines
  FROM dns_records_pages WHERE entries IS NOT NULL
  QUALIFY page_no = min(page_no) OVER (PARTITION BY scope_id)
  UNION ALL
  SELECT scope_id, page_no, pos,
         [concat(name, chr(9), coalesce(entry ->> '$.TTL', '300'), 's', chr(9), 'IN', chr(9),
                 record_type, chr(9), content)
          FOR content IN list_concat(contents, CASE WHEN json_exists(entry, '$.AliasTarget')
                                                    THEN [concat(alias_name, ' ; Alias')] END)]
  FROM record_sets
)
SELECT scope_id AS zone_id,
       row_number() OVER (PARTITION BY scope_id ORDER BY page_no, pos, place) AS line_no, line
FROM (SELECT *, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM blocks)
"""

DNS_ALIAS_RESOLUTION = f"""
WITH RECURSIVE {_RECORDS_CTES},
pointers AS (
  SELECT DISTINCT regexp_replace(lower(name), '[.]$', '') AS name,
                  regexp_replace(lower(target), '[.]$', '') AS target
  FROM (SELECT name, unnest(list_concat([alias_name], if(record_type = 'CNAME', contents, [])))
          AS target
        FROM record_sets)
  WHERE name IS NOT NULL AND target IS NOT NULL
),
walks AS (
  SELECT name, target AS reached, [name] AS visited FROM pointers
  UNION ALL
  SELECT w.name, p.target, list_append(visited, p.name)
  FROM walks w JOIN pointers p ON p.name = w.reached WHERE NOT list_has(visited, p.name)
),
endpoints AS (
  SELECT name, reached AS endpoint, min(len(visited))::INT AS hops
  FROM walks WHERE reached NOT IN (SELECT name FROM pointers) GROUP BY name, reached
)
SELECT name, endpoint, hops,
       (SELECT min(distribution_id) FROM cdn_distributions
        WHERE regexp_replace(lower(domain_name), '[.]$', '') = endpoint) AS distribution_id
FROM (SELECT DISTINCT name FROM pointers) LEFT JOIN endpoints USING (name)
"""
