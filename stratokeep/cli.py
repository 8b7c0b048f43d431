"""Command-line interface with one command per job and options derived from its parameters."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratokeep.functions.tags import TagFilters
from stratokeep.plans import (
    access,
    activity,
    backups,
    buckets,
    cdn,
    compute,
    disks,
    dns,
    event_log,
    follow_up,
    imports,
    inventory,
    items,
    lists,
    recovery,
    resources,
)
from stratokeep.session import build_session
from stratokeep.sinks.runs import list_finished_runs
from stratokeep.sources.lake import Lake
from stratokeep.streaming import events as event_streams
from stratokeep.streaming import items as item_streams

COMMANDS: dict[str, dict[str, Callable]] = {
    "recovery": {
        "set-up": buckets.set_up_recovery,
        "run": recovery.recover,
        "run-by-tag": recovery.recover_by_tag,
        "load-and-run": recovery.load_and_recover,
        "from-inventory": recovery.recover_from_inventory,
        "repair-conflicts": recovery.repair_conflicts,
        "verify-requests": recovery.verify_requests,
        "progress": follow_up.report_progress,
        "retry": follow_up.retry_tasks,
        "readiness": recovery.check_readiness,
        "check": recovery.check_recovery,
        "compare-times": recovery.compare_snapshot_times,
        "suggest-time": activity.suggest_snapshot_times,
    },
    "log": {
        "load": event_log.load_event_files,
        "ingest": event_log.ingest_existing_objects,
        "bootstrap": event_log.bootstrap_log,
        "compact": event_log.compact_log,
        "history": event_log.build_state_history,
        "merge-state": event_log.merge_weekly_arrivals,
        "profile": activity.profile_log,
        "anomalies": activity.flag_unusual_hours,
    },
    "stream": {
        "deduplicate": event_streams.deduplicate_events,
        "state": event_streams.track_current_state,
        "recovery-plan": event_streams.track_recovery_plan,
        "delete-bursts": event_streams.watch_delete_bursts,
        "items": item_streams.load_item_files,
    },
    "buckets": {
        "list-versioned": buckets.list_versioned_buckets,
        "versioning": buckets.set_versioning,
        "notifications": buckets.set_notifications,
        "add-inventory": buckets.add_inventory,
        "remove-inventory": buckets.remove_inventory,
        "load-inventory": inventory.load_deliveries,
        "undelete": buckets.undelete,
        "cancel-batch-jobs": resources.cancel_stale_batch_jobs,
    },
    "cdn": {
        "failover": cdn.fail_over,
        "failback": cdn.fail_back,
        "check-overrides": cdn.check_overrides,
        "apply-overrides": cdn.apply_overrides,
        "tls": cdn.set_tls_version,
        "maintenance": cdn.set_maintenance,
        "firewall": cdn.assign_firewall,
        "audit": cdn.audit_origins,
    },
    "disks": {
        "snapshot-report": disks.report_snapshots,
        "clean-snapshots": disks.clean_up_snapshots,
        "clean-volumes": disks.clean_up_volumes,
        "clean-cascade": disks.clean_up_in_cascade,
        "lineage": disks.trace_lineage,
        "gp2-report": disks.report_gp2_volumes,
        "migrate-to-gp3": disks.migrate_to_gp3,
    },
    "compute": {
        "require-tokens": compute.require_session_tokens,
        "replicate-images": compute.replicate_images,
    },
    "dns": {"export": dns.export_zones, "resolve": dns.resolve_aliases},
    "restore": {
        "backups": backups.restore_backups,
        "database-dumps": backups.select_database_dumps,
        "database-users": backups.create_database_users,
        "indices": backups.restore_indices,
    },
    "items": {
        "import": items.import_items,
        "copy": items.copy_table,
        "drift": items.compare_tables,
    },
    "access": {
        "offboard": access.offboard_users,
        "credentials": access.revoke_credentials,
        "assignments": access.remove_user_assignments,
        "review": access.review_access,
    },
    "imports": {
        "users": imports.import_directory_users,
        "memberships": imports.import_group_memberships,
        "security-group-rules": imports.import_security_group_rules,
        "all": imports.import_everything,
    },
    "find": {
        "resources": resources.find_resources,
        "parameters": resources.find_parameters,
    },
    "lists": {"validate": lists.validate_lists},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for ``stratokeep GROUP COMMAND [options]``."""
    parser = argparse.ArgumentParser(prog="stratokeep", description=__doc__)
    groups = parser.add_subparsers(required=True, metavar="GROUP")
    for group, jobs in COMMANDS.items():
        commands = groups.add_parser(group, help=", ".join(jobs)).add_subparsers(
            required=True, metavar="COMMAND"
        )
        for name, job in jobs.items():
            doc = inspect.getdoc(job).replace("``", "")
            command = commands.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            command.set_defaults(job=job)
            for parameter in inspect.signature(job).parameters.values():
                _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    hint = parameter.annotation
    flag = "--" + parameter.name.replace("_", "-")
    if hint is Lake:
        command.add_argument(
            "--data-dir", help="the folder that holds the lake's tables"
        )
        command.add_argument(
            "--input",
            action="append",
            default=[],
            type=_named_location,
            metavar="NAME=PATH",
            help="another place for a table, or plain files for a kind of list",
        )
    elif hint is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif hint == TagFilters:
        command.add_argument(flag, type=json.loads, required=True, metavar="JSON")
    elif hint not in (SparkSession, DataFrame | None):
        arg_type = next(
            (type_ for type_ in (int, float) if type_ in (hint, *get_args(hint))), None
        )
        if parameter.default is parameter.empty:
            command.add_argument(flag, type=arg_type, required=True)
        else:
            help_text = (
                "default: %(default)s"
                if parameter.default not in (None, "")
                else "optional"
            )
            command.add_argument(
                flag, type=arg_type, default=parameter.default, help=help_text
            )


def _named_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if not location:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH; got {text!r}")
    return name, location


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job. Return 0, or 1 if the run recorded an error; exit with 2 on invalid options."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    spark = spark or build_session(f"stratokeep {job.__name__}")
    try:
        if "input" in arguments:
            lake = Lake(spark, arguments.pop("data_dir"), dict(arguments.pop("input")))
            result = job(lake, **arguments)
        else:
            result = job(spark, **arguments)
    except ValueError as error:
        parser.exit(2, f"stratokeep: {error}\n")
    if isinstance(result, recovery.Recovery):
        return 1 if result.error else 0
    if arguments.get("dry_run"):
        return 0
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    runs = list_finished_runs(spark, arguments["output_dir"])
    return 1 if runs and "error" in runs[-1].summary(spark) else 0
