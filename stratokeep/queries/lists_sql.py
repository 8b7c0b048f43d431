"""DuckDB SQL reference query for ``queries.lists``."""

from stratokeep.queries.shared_sql import CSV_LINES_CTES

VALIDATE_LIST_FILES = f"""
WITH {CSV_LINES_CTES}
SELECT kind, file_name, accepted,
       (SELECT count(*) FROM records WHERE kind = l.kind AND file_name = l.file_name)
         AS record_count,
       count(*) FILTER (line = '' AND NOT is_header) AS empty_lines,
       count(*) FILTER (broken AND NOT is_header) AS broken_lines
FROM csv_lines l WHERE kind <> 'db_users' GROUP BY kind, file_name, accepted
"""
