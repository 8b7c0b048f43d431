"""DuckDB SQL reference queries for ``queries.items``."""

from stratokeep.queries.shared_sql import CSV_LINES_CTES, field

# Attributes from the last CSV record per id. An item with none gets one row of null attributes.
_CSV_ITEMS_CTES = rf"""{CSV_LINES_CTES},
puts AS (
  SELECT *, {field("id")} AS item_id FROM records WHERE kind = 'item_csv' AND item_id <> ''
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY file_name DESC, line_no DESC) = 1
),
cells AS (
  SELECT item_id, name, fields[place] AS attr_value,
         if(regexp_full_match(attr_value, '\pN+'), 'N', 'S') AS attr_type
  FROM (SELECT *, generate_subscripts(names, 1) AS place, unnest(names) AS name FROM puts)
  WHERE name <> 'id'
  QUALIFY place = max(place) OVER (PARTITION BY item_id, name) AND attr_value IS NOT NULL
),
csv_items AS (
  SELECT item_id, name, attr_type, attr_value, file_name, line_no
  FROM puts LEFT JOIN cells USING (item_id)
)"""

_STORED_ITEMS_CTES = """
items AS (SELECT DISTINCT * FROM table_items),
typed AS (
  SELECT table_name, item_id, a.name, if(a.n IS NULL, 'S', 'N') AS attr_type,
         coalesce(a.n, a.s) AS attr_value
  FROM (SELECT *, unnest(attributes) AS a FROM items)
),
stored AS (SELECT * EXCLUDE (attributes) FROM items LEFT JOIN typed USING (table_name, item_id)),
live AS (SELECT * EXCLUDE (table_name) FROM stored WHERE table_name = 'catalog_live'),
standby AS (SELECT * EXCLUDE (table_name) FROM stored WHERE table_name = 'catalog_standby')"""

TYPED_ITEMS = f"WITH {_CSV_ITEMS_CTES} SELECT * FROM csv_items"

IMPORT_ITEMS_FROM_CSV = f"""
WITH {_CSV_ITEMS_CTES}, {_STORED_ITEMS_CTES}
SELECT item_id, name, attr_type, attr_value FROM csv_items
UNION ALL SELECT * FROM live ANTI JOIN csv_items USING (item_id)
"""

COPY_ITEM_TABLE = f"""
WITH {_STORED_ITEMS_CTES}
SELECT *, true AS copied FROM live
UNION ALL SELECT *, false FROM standby ANTI JOIN live USING (item_id)
"""

ITEM_TABLE_DRIFT = f"""
WITH {_STORED_ITEMS_CTES},
unmatched AS ((FROM live EXCEPT FROM standby) UNION ALL (FROM standby EXCEPT FROM live))
SELECT item_id,
       CASE WHEN item_id NOT IN (SELECT item_id FROM standby) THEN 'only_source'
            WHEN item_id NOT IN (SELECT item_id FROM live) THEN 'only_destination'
            ELSE 'different' END AS status,
       count(DISTINCT name)::INT AS differing_attributes
FROM unmatched GROUP BY item_id
"""
