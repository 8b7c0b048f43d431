"""Data lake reader for a directory with one Parquet table per raw dataset."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stratokeep.arguments import Names, validate_choice, check_time, parse_name_list
from stratokeep.sources.csv_lists import REQUIRED_COLUMNS
from stratokeep.sources.event_log import check_horizon, load_events, union_event_loads
from stratokeep.sources.inventory import Inventory, read_inventory
from stratokeep.sources.item_copies import with_item_copies
from stratokeep.sources.lines import read_lines
from stratokeep.sources.listings import parse_pages
from stratokeep.sources.schemas import SCHEMAS

# Jobs must preserve all other settings when writing these tables back, so read undeclared columns too.
_OPEN_SCHEMA_TABLES = {"cdn_distributions"}
_FILE_KINDS = [*REQUIRED_COLUMNS, "event_json", "origin_overrides", "instance_list"]
# File kinds stored in setup_lines; all others are stored in input_lines.
_SETUP_KINDS = {"db_users", "instance_list"}

EVENT_LOADS = "event_loads"
INVENTORY_REPORTS = "inventory_reports"
ITEM_COPIES = "item_copies"
_INPUTS = [*SCHEMAS, *_FILE_KINDS, EVENT_LOADS, INVENTORY_REPORTS, ITEM_COPIES]


@dataclass(frozen=True)
class Lake:
    """Resolves and reads a job's inputs.

    Table ``name`` is read from ``{root}/{name}.parquet`` unless ``locations`` overrides the path.
    ``locations`` may also map an input file kind, such as ``user_list``, to text files, which are
    then read instead of that kind's stored lines. Three additional keys are supported:

    - ``event_loads``: comma-separated event load output directories to union with the event log;
    - ``inventory_reports``: a prefix of CSV reports of all versions, read as the version listing;
    - ``item_copies``: output directories of item imports or copies, whose tables replace the scans.
    """

    spark: SparkSession
    root: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # A misspelled key would make a job fall back to the lake's lists instead of the given ones.
        for name in self.locations:
            validate_choice("an input", name, _INPUTS)

    def location(self, name: str) -> str:
        """Return the path of a table."""
        validate_choice("the table", name, SCHEMAS)
        if name in self.locations:
            return self.locations[name]
        if self.root is None:
            raise ValueError(f"no location is given for table {name}")
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if name == "object_versions" and INVENTORY_REPORTS in self.locations:
            return read_inventory(self.spark, self.locations[INVENTORY_REPORTS])
        location = self.location(name)
        reader = self.spark.read
        if name == "object_events":
            return union_event_loads(
                load_events(reader, location, "parquet"), self.event_loads()
            )
        df = (
            reader if name in _OPEN_SCHEMA_TABLES else reader.schema(SCHEMAS[name])
        ).parquet(location)
        if name == "table_items":
            return with_item_copies(
                df, parse_name_list(self.locations.get(ITEM_COPIES, ""))
            )
        return df

    def log_back_to(self, *timestamps: str) -> DataFrame:
        """Read the event log, checking that it has not been compacted past any given timestamp."""
        if timestamps:
            check_horizon(
                self.spark,
                self.location("object_events"),
                min(map(check_time, timestamps)),
            )
        return self.table("object_events")

    def inventory(self) -> Inventory | None:
        """Return the inventory reports used as the version listing, or None if not configured."""
        prefix = self.locations.get(INVENTORY_REPORTS)
        return Inventory.open(self.spark, prefix) if prefix else None

    def event_loads(self) -> list[str]:
        """Return the output directories of the loads included in the event log."""
        return parse_name_list(self.locations.get(EVENT_LOADS, ""))

    def lines(self, *kinds: str) -> DataFrame:
        """Read input files of the given kinds as file_name, kind, line_no and line."""
        stored_kinds = set(kinds) - set(self.locations)
        dfs = [
            read_lines(self.spark, self.locations[kind], kind)
            for kind in kinds
            if kind in self.locations
        ]
        kinds_by_table = {
            "input_lines": stored_kinds - _SETUP_KINDS,
            "setup_lines": stored_kinds & _SETUP_KINDS,
        }
        for table_name, table_kinds in kinds_by_table.items():
            if table_kinds:
                dfs.append(
                    self.table(table_name).filter(col("kind").isin(sorted(table_kinds)))
                )
        return reduce(DataFrame.unionByName, dfs)

    def pages(self, listing: str, scopes: Names = "") -> DataFrame:
        """Return a listing's parsed pages, optionally filtered by scope; see ``parse_pages``."""
        pages = self.table("listing_pages")
        scopes = parse_name_list(scopes)
        if scopes:
            pages = pages.filter(col("scope_id").isin(scopes))
        return parse_pages(pages, listing)
