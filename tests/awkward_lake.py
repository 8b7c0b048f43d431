"""Generate a small random data lake dense in ties, duplicates, nulls, cycles and unusual strings.

All data is synthetic, including the credentials and corrupted files. Values are drawn from
small pools to force collisions; only the tables' key constraints are preserved.
"""

import csv
import io
import json
from random import Random

from tests.support import (
    AFTER,
    BEFORE,
    CREATED,
    DELETED,
    EARLY,
    LATE,
    SNAPSHOT,
    TAGGED,
    event,
    file_lines,
    instant,
    version,
)

VERSIONED_BUCKETS = [
    "portal-uploads-prod-1002",
    "portal-media-prod-1004",
    "docstore-dumps-prod-1006",
]
BUCKETS = [
    *VERSIONED_BUCKETS,
    "web-prod-7",
    "web-dr-12",
    "web-dr-3",
    "Re-SOURCES-1",
    "9",
]
EDGE_CASE_STRINGS = [
    " a ",
    "A",
    "a,b",
    'say "hi"',
    "100%+",
    "back\\",
    "two\nlines",
    "cr\r\n",
    "é😀",
    "#",
]
KEYS = [*EDGE_CASE_STRINGS, "", "null", *[f"k{number}" for number in range(40)]]
TIMES = [EARLY, "2024-01-15T00:00:00Z", BEFORE, BEFORE, SNAPSHOT, AFTER, AFTER, LATE]
SEQUENCERS = [
    None,
    "",
    "0",
    "0A",
    "a",
    "9",
    "10",
    "00FF" * 6,
    "ff" + "00ff" * 5,
    "1" + "0" * 22,
]
DOMAINS = [
    None,
    "",
    "nodot",
    "web-prod-7.s3.xa-west-1.cloud.example",
    "web-prod-55.s3-xa-west-1.web-prod-55.example",
    "web-dr-3.s3.xa-south-1.cloud.example",
    "web-logs-prod-1.s3.xa-west-1.elb.cloud.example",
    "lost-prod-1.s3.xa-west-1.cloud.example",
    "lost-dr-1.s3.xa-south-1.cloud.example",
    "shared-errors-dr-1009.s3.xa-south-1.cloud.example",
    ".s3.xa-west-1.cloud.example",
    "123.s3.xa-west-1.cloud.example",
    "api-prod.xa-west-1.elb.cloud.example",
    "hydra.xa-west-1.elb.cloud.example",
    "9.example",
]
ORIGIN_IDS = ["static", "Static", "route.0", 'odd"{id']
USERS = ["ada", "Ada", " ada", "bo,b", *[f"u{number}" for number in range(12)]]
RESOURCES = [f"r{number}" for number in range(30)]


class _RandomDataGenerator(Random):
    def one(self, *options):
        return self.choice(options)

    def some(self, factory, max_size: int = 3) -> list | None:
        return self.one(
            None, *[[factory() for _ in range(size)] for size in range(max_size + 1)]
        )

    def named(self, **options: list) -> list[tuple] | None:
        """Return None or randomly ordered (name, sampled value) pairs with distinct names."""
        names = self.sample(
            list(options), self.randint(len(options) // 2, len(options))
        )
        return (
            None
            if self.random() < 0.1
            else [(n, self.choice(options[n])) for n in names]
        )

    def pairs(self, **options: list) -> list[dict] | None:
        entries = self.named(**options)
        return entries and [{"key": key, "value": value} for key, value in entries]

    def sparse(self, **fields) -> dict:
        return {name: value for name, value in fields.items() if self.random() < 0.88}

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 3)
        return self.sample(rows, len(rows))

    def damaged(self, text: str) -> str:
        if self.random() > 0.15:
            return text
        return self.one(
            text[:-1], text[: len(text) // 2], text + " x", text + "}", "null", "7"
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    events = _generate_events(rng)
    return {
        "object_events": rng.repeated(events),
        "object_versions": rng.repeated(_generate_versions(rng)),
        "storage_buckets": _generate_buckets(rng),
        "cloud_resources": rng.repeated(_generate_resources(rng)),
        "disk_volumes": rng.repeated(_generate_volumes(rng)),
        "disk_snapshots": rng.repeated(_generate_snapshots(rng)),
        "cdn_distributions": _generate_distributions(rng),
        "recovery_points": _generate_recovery_points(rng),
        "table_items": rng.repeated(_generate_items(rng)),
        "iam_users": _generate_users(rng),
        "input_lines": _generate_csv_files(rng)
        + _generate_event_files(rng, events)
        + _generate_override_files(rng),
        "listing_pages": rng.repeated(_pages(rng)),
        "setup_lines": _generate_setup_files(rng),
        "instance_options": rng.repeated(_generate_scans(rng)),
        "container_images": rng.repeated(_generate_images(rng)),
    }


def _generate_events(rng: _RandomDataGenerator) -> list[dict]:
    events = []
    for _ in range(1500):
        bucket = rng.one(*BUCKETS[:4], "unlisted")
        key = rng.one(None, *KEYS)
        versions = ["null", "", "v1", "v2", f"own-{key}", f"other-{key}"]
        events.append(
            event(
                key,
                rng.choice(TIMES),
                rng.choice(
                    versions if bucket in VERSIONED_BUCKETS else [None, *versions]
                ),
                rng.one(CREATED, CREATED, CREATED, DELETED, TAGGED),
                rng.choice(SEQUENCERS),
                bucket,
                rng.one(EARLY, "2024-01-21T23:59:59.9", "2024-01-22T00:00:00", LATE),
            )
        )
    return events


def _generate_versions(rng: _RandomDataGenerator) -> list[dict]:
    dump_keys = [
        f"{host}/{name}.gz"
        for host in ["h_1", "h.1", "h2"]
        for name in ["db", "db2", "d%"]
    ]
    times = [
        BEFORE,
        "2024-01-19T12:00:00.999999",
        "2023-03-12T02:30:00",
        "1969-12-31T23:59:59.5",
    ]
    snapshot_boundary_times = [BEFORE, "2024-01-20T00:00:00.999999", AFTER, LATE]
    return [
        version(
            key,
            version_id,
            rng.choice(snapshot_boundary_times if bucket == BUCKETS[1] else times),
            rng.one(None, False, False, True),
            rng.random() < 0.3,
            bucket,
            rng.one(None, 0, 2**40),
        )
        for bucket in [*BUCKETS[:5], "unlisted"]
        for key in KEYS[:42] + dump_keys
        for version_id in rng.sample(
            [None, "null", "", "v1", "v2", f"own-{key}"], rng.one(1, 4)
        )
    ]


def _generate_account_region(rng: _RandomDataGenerator) -> dict:
    return {
        "account_id": rng.one("1", "2", "3"),
        "region_name": rng.one("west", "south"),
    }


def _generate_buckets(rng: _RandomDataGenerator) -> list[dict]:
    def make_statement() -> dict:
        action = rng.one("s3:Get", "s3:Get", "s3:*", ["s3:Get"], ["a", "b*"], [])
        return {
            rng.one("Action", "Action", "NotAction", "action"): action,
            "Resource": "*",
        }

    def make_policy() -> str:
        text = json.dumps(
            rng.sparse(Statement=rng.one(make_statement(), rng.some(make_statement)))
        )
        return rng.damaged(text.replace("*", rng.one("*", "\\u002a")))

    return [
        {
            "bucketname": name,
            **_generate_account_region(rng),
            "versioning_status": (
                "Enabled"
                if name in VERSIONED_BUCKETS
                else rng.one(None, "Suspended", "enabled")
            ),
            "notifications_on": rng.one(None, True, False),
            "inventory_ids": rng.some(
                lambda: rng.one("weekly-listing", "Weekly-Listing")
            ),
            "policy_json": rng.one(
                None, "", make_policy(), make_policy(), make_policy(), make_policy()
            ),
            "tags": rng.pairs(
                Recovery=["enabled", "enabled", "disabled", None], recovery=["x"]
            ),
        }
        for name in [
            *BUCKETS,
            "audit-inventory-prod-1007",
            *[f"spare-{n}" for n in range(40)],
        ]
    ]


def _generate_resources(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "resource_id": f"{prefix}-{number}",
            "resource_arn": f"arn-{rng.randrange(15)}",
            "resource_type": rng.one(
                default_type,
                default_type,
                default_type,
                "elasticfilesystem:file-system",
            ),
            "tags": rng.pairs(
                Environment=["prod", "PROD", " prod", "staging", None],
                Team=["platform", "other"],
            ),
        }
        for prefix, default_type in [("i", "ec2:instance"), ("ami", "ec2:image")]
        for number in range(40)
    ]


def _generate_disk_id(rng: _RandomDataGenerator, prefix: str) -> str | None:
    return rng.one(None, "") if rng.random() < 0.06 else f"{prefix}-{rng.randrange(84)}"


def _generate_volumes(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "volume_id": volume_id,
            **_generate_account_region(rng),
            "state": rng.one("in-use", *["available"] * 9),
            "volume_type": rng.one("gp2", "gp2", "GP2", "gp3"),
            "iops": rng.one(None, 500, 2999, 3000, 16000),
            "size_gb": rng.one(1, 2**31 - 1),
            "snapshot_id": _generate_disk_id(rng, "snap"),
            "create_time": instant(rng.one(SNAPSHOT, "2023-12-31T23:59:59.9")),
            "attachments": rng.some(
                lambda: {"instance_id": rng.one(None, "i-1", "i-2", "i-99")}
            ),
            "tags": rng.pairs(
                **{"a": [None, ""], "B": ["x=y,z"], "é": ["1"], "a-b": ["2"]}
            ),
        }
        for volume_id in ["", *[f"vol-{number}" for number in range(80)]]
    ]


def _generate_snapshots(rng: _RandomDataGenerator) -> list[dict]:
    def make_line() -> str:
        instance = rng.one("", "i-1", "i-99", "a) b")
        image = rng.one("", "1", "98", "99", "97\r")
        prefix = rng.one("", "", "", " ", "x\r")
        suffix = rng.one("", " from vol-1", ") for ami-2")
        return f"{prefix}Created by CreateImage({instance}) for ami-{image}{suffix}"

    return [
        {
            "snapshot_id": snapshot_id,
            **_generate_account_region(rng),
            "volume_id": _generate_disk_id(rng, "vol"),
            "description": rng.one(
                None,
                "",
                "BackUp",
                make_line(),
                make_line(),
                f"{make_line()}\n{make_line()}",
                *rng.sample(EDGE_CASE_STRINGS, 4),
            ),
            "start_time": instant("2024-01-19T12:00:00.000001"),
            "size_gb": rng.one(8, 2**31 - 1),
        }
        for snapshot_id in ["", *[f"snap-{number}" for number in range(80)]]
    ]


def _generate_distributions(rng: _RandomDataGenerator) -> list[dict]:
    def make_origin() -> dict:
        return {
            "origin_id": rng.one(None, *ORIGIN_IDS),
            "domain_name": rng.choice(DOMAINS),
            "access_identity": rng.one(None, "", "identity", "identity"),
        }

    def make_behavior() -> dict:
        return {
            "target_origin_id": rng.one(None, *ORIGIN_IDS),
            "allowed_methods": rng.some(
                lambda: rng.one("GET", "GET", "put", "PUT", "DELETE"), 2
            ),
            "trusted_signers": rng.one(None, True, False),
            "trusted_key_groups": rng.one(None, True, False),
        }

    return [
        {
            "distribution_id": f"E{number}",
            "domain_name": rng.one("N38", "n39.", "n39", "elsewhere"),
            "etag": "etag",
            "aliases": rng.some(lambda: rng.one("a.example", "")),
            "web_acl_id": rng.one(None, "", " ", "acl-public-base"),
            "tls_version": rng.one(None, "", "TLSv1", "TLSv1.2_2021"),
            "origins": rng.some(make_origin, 5),
            "default_behavior": rng.one(None, make_behavior(), make_behavior()),
            "cache_behaviors": rng.some(make_behavior),
            "tags": rng.pairs(WebACL=["old", None], webacl=["x"], A=[None]),
        }
        for number in range(60)
    ]


def _generate_recovery_points(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "recovery_point_arn": f"point-{number}",
            "vault_name": rng.one("vault-main", "vault-main", "vault-other"),
            "listing_pos": rng.randrange(3),
            "resource_name": rng.one(None, "", *RESOURCES[:26]),
            "resource_type": rng.one("S3", "DynamoDB", "EFS", "RDS"),
            "status": rng.one("COMPLETED", "COMPLETED", "PARTIAL"),
            "created_at": instant(rng.choice(TIMES)),
            "iam_role_arn": rng.one(None, "role"),
            "is_encrypted": rng.one(None, False, True, True, True),
            "encryption_key_arn": rng.one(None, "", "key", "key", "key"),
            "key_manager": rng.one(None, "CUSTOMER", "CUSTOMER", "PROVIDER"),
            "restore_metadata": rng.pairs(
                KMSKey=["old"], Encrypted=[None], encrypted=[None, "x"]
            ),
        }
        for number in range(70)
    ]


def _generate_items(rng: _RandomDataGenerator) -> list[dict]:
    values = [("1", None), ("1", "ignored"), (None, "1"), (None, None)]

    def make_attributes() -> list[dict] | None:
        entries = rng.named(size=values, note=values[:2])
        return entries and [{"name": name, "n": n, "s": s} for name, (n, s) in entries]

    return [
        {
            "table_name": table,
            "item_id": item_id,
            "attributes": rng.one([], make_attributes()),
        }
        for table in ["catalog_live", "catalog_standby", "other"]
        for item_id in rng.sample(KEYS, 40)
    ]


def _generate_users(rng: _RandomDataGenerator) -> list[dict]:
    def make_credential() -> dict:
        return {
            "credential_id": rng.one(None, "made-up-1", "made-up-2"),
            "status": rng.one("Active", "Inactive"),
            "service": rng.one(None, "codecommit", "codecommit", "CodeCommit"),
        }

    def make_name() -> str:
        return rng.one("x", "arn:mfa/x", "MFA/x")

    credential_columns = ["access_keys", "ssh_keys", "service_credentials"]
    name_columns = [
        "mfa_serials",
        "attached_policies",
        "inline_policies",
        "group_names",
    ]
    return [
        {
            "user_name": user_name,
            "has_login_profile": rng.one(None, True, False),
            **{column: rng.some(make_credential) for column in credential_columns},
            **{column: rng.some(make_name) for column in name_columns},
        }
        for user_name in USERS[1:]
    ]


def _generate_csv_files(rng: _RandomDataGenerator) -> list[dict]:
    ports = [
        "",
        "",
        "0",
        "80",
        "0000000443",
        "65535",
        "65536",
        "-1",
        " 1",
        "٣",
        "9" * 30,
    ]
    columns = {
        "object_list": {
            "bucketName": BUCKETS[:4],
            "key": ["k1", "%6B1", "a%2Cb", "100%+", "%FF"],
        },
        "item_csv": {
            "id": KEYS[10:30],
            "size": ["007", "-1", "1.5", "½", "Ⅳ", "四", " 1"],
            "note": EDGE_CASE_STRINGS[:6],
            "": ["x"],
        },
        "resource_map": {
            "source_resource": RESOURCES,
            "dst_resource": EDGE_CASE_STRINGS[:6],
        },
        "db_list": {
            "db_name": ["db", "db2", "d%", "d.", "b", "DB"],
            "db_host": ["h.1", "h2", "h"],
        },
        "user_list": {"user": USERS},
        "sso_user_list": {"login": USERS, "team": ["x"]},
        "distribution_list": {"E0": [f"E{number}" for number in range(50, 70)]},
        "sg_rules": {
            "security_group": ["sg-1"] * 9,
            "rule_type": ["ingress", "egress", "egress", "Egress"],
            "protocol": ["all", "udp", "tcp", "icmp"],
            "start_port": ports,
            "end_port": ports,
            "source_security_group": ["", "", "sg-2"],
            "cidr": ["10.0.0.0/8"],
            "ipv6_cidr": ["", "::/0"],
            "import_default_egress": ["true", "True", "", ""],
        },
    }
    extra_lines = file_lines(
        "user_list", "other.csv", ["team,username", "x,ada", 'a"b",u1']
    )
    return _generate_list_files(rng, columns) + extra_lines


def _generate_setup_files(rng: _RandomDataGenerator) -> list[dict]:
    columns = {
        "username": USERS,
        "pwd": ["made-up", " "],
        "db": ["db", "DB", "d%", "unlisted"],
    }
    ids = [rng.one("", " ", "\t", "\xa0") + f"i-{rng.randrange(45)}" for _ in range(90)]
    return _generate_list_files(rng, {"db_users": columns}) + file_lines(
        "instance_list", "ids", [*ids, "", " "]
    )


def _generate_scans(rng: _RandomDataGenerator) -> list[dict]:
    def make_options() -> dict:
        return rng.sparse(
            http_tokens=rng.one("required", "required", "optional"),
            http_endpoint=rng.one("enabled", "enabled", "disabled"),
        )

    return [
        {
            "instance_id": f"i-{number}",
            "scanned_at": instant(time),
            "options": rng.one(None, make_options(), make_options(), make_options()),
        }
        for number in range(45)
        for time in rng.sample([EARLY, BEFORE, LATE], rng.randrange(4))
    ]


def _generate_images(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "account_id": account,
            "region_name": region,
            "repository": repository,
            "digest": digest,
            "image_tags": rng.some(lambda: rng.one("latest", "Latest", "v1", " ", "")),
            "pushed_at": instant(rng.one(EARLY, LATE)),
            "size_bytes": rng.one(None, 2**40),
        }
        for account in "12"
        for region in ["xa-west-1", "xa-south-1", "xa-north-1"]
        for repository in ["", "app", "App"]
        for digest in rng.sample(["", "a", "B", "c"], 3)
    ]


def _generate_list_files(
    rng: _RandomDataGenerator, columns: dict[str, dict[str, list[str]]]
) -> list[dict]:
    def to_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=rng.one(csv.QUOTE_ALL, csv.QUOTE_MINIMAL)).writerow(
            fields
        )
        return buffer.getvalue().removesuffix("\r\n")

    def make_record(pools: list[list[str]]) -> str:
        fields = [rng.one("", *pool) for pool in pools]
        malformed = [
            "",
            to_csv_line(fields) + ',"cut',
            to_csv_line(fields[:-1]),
            to_csv_line([*fields, "surplus"]),
        ]
        return rng.one(*malformed, *[to_csv_line(fields)] * 12)

    lines = []
    for kind, pools in columns.items():
        names = list(pools)
        headers = [
            names,
            names[::-1],
            [*names, names[0]],
            names[1:],
            [*names, "username"],
            names,
        ]
        for number, header in enumerate(headers):
            body = [
                make_record([pools.get(name, USERS) for name in header])
                for _ in range(25)
            ]
            header_line = to_csv_line(header) + ('"' if number == 5 else "")
            lines += file_lines(
                kind, f"{number}.csv", [header_line, *body], step=rng.one(1, 7)
            )
    return lines


def _generate_event_files(
    rng: _RandomDataGenerator, logged_events: list[dict]
) -> list[dict]:
    def make_line() -> str:
        source_event = rng.choice(logged_events[:25])
        fields = {
            "eventTime": source_event["eventtime"],
            "bucketName": source_event["bucketname"],
            "key": source_event["key"],
            "version": rng.one(source_event["version"], "new"),
            "eventName": source_event["eventname"],
            "sequencer": source_event["sequencer"],
        }
        if rng.random() < 0.3:
            fields |= rng.one(
                {
                    "eventTime": rng.one(
                        "2024-02-30T00:00:00Z", SNAPSHOT + "\n", SNAPSHOT[:-1]
                    )
                },
                {
                    "eventTime": rng.one(
                        "2024-01-01T24:00:00Z", "2024-01-01T23:59:60Z", None
                    )
                },
                {"sequencer": rng.one("0x1", "a\n", " ")},
                {rng.one("bucketName", "eventName"): rng.one("", None)},
                {"KEY": "other", "detail": {"key": [1]}},
            )
        return rng.one("", " ", "{}", "[{}]", *[rng.damaged(json.dumps(fields))] * 30)

    return [
        row
        for name in "aB"
        for row in file_lines("event_json", name, _repeat_call(make_line, 120))
    ]


def _repeat_call(factory, count: int) -> list:
    return [factory() for _ in range(count)]


def _generate_override_files(rng: _RandomDataGenerator) -> list[dict]:
    def make_entry() -> str:
        members = [
            ("distribution_id", rng.one(None, "", "E99", *[f"E{n}" for n in range(12)]))
        ]
        for _ in range(rng.randrange(4)):
            members.append(
                (rng.one("x", *ORIGIN_IDS), rng.one(None, "", "a.example", "}, {]"))
            )
        members = rng.sample(members, len(members)) + rng.one([], [], members[:1])
        padding = rng.one("", " ", "\n", "\n\n")
        texts = [
            f"{json.dumps(name)}{padding}:{padding}{json.dumps(value)}"
            for name, value in members
        ]
        return (
            "{"
            + padding
            + f",{padding}".join(texts[rng.one(0, 0, 0, 1) :])
            + padding
            + "}"
        )

    def make_array() -> str:
        return (
            "["
            + rng.one(",", ",\n", "\n,").join(_repeat_call(make_entry, 12))
            + rng.one("]", "\n]\n")
        )

    malformed = [
        "",
        "{}",
        "[1]",
        "[{}",
        "[{},]",
        "[{}] {}",
        '[{"a":1}]',
        '[{"a":{}}]',
        '[{"\n":""}]',
    ]
    texts = [
        *_repeat_call(make_array, 4),
        "[]",
        " [\n] ",
        make_array()[:-9],
        *malformed,
    ]
    return [
        row
        for number, text in enumerate(texts)
        for row in file_lines(
            "origin_overrides", f"{number}", text.split("\n"), rng.one(1, 9000)
        )
    ]


def _pages(rng: _RandomDataGenerator) -> list[dict]:
    def make_host() -> str:
        return rng.one("n", "N") + str(rng.randrange(40)) + rng.one("", ".")

    def make_job() -> dict:
        time = rng.one(
            "2024-01-14T23:59:59", "2024-01-15T00:00:00", "2024-02-31T00:00:00"
        )
        return rng.sparse(
            JobId=f"job-{rng.randrange(12)}",
            Status=rng.one("Suspended", "Suspended", "suspended"),
            CreationTime=time + rng.one("Z", "+02:00", "-05:00", ""),
        )

    def make_parameter() -> dict:
        value = "db-main.internal.example"
        return rng.sparse(
            Name=rng.one(
                "/prod", "/prod/", "/prod/a", "/prod/a/b", "/production/a", "/Prod/a"
            ),
            Value=rng.one(value, f" {value}", value.upper(), value.replace(".", "x")),
        )

    def make_assignment() -> dict:
        return rng.sparse(
            PermissionSetArn="arn:cloud:sso:::permissionSet/"
            + rng.one("admin", "admin-old"),
            PrincipalType=rng.one("USER", "GROUP"),
            PrincipalId=rng.one("p1", "p2"),
        )

    def make_snapshot() -> dict:
        return rng.sparse(
            snapshot=f"s{rng.randrange(6)}",
            state=rng.one("SUCCESS", "FAILED"),
            end_time_in_millis=rng.one(-1, 0, 2**50),
            indices=rng.choices([".hidden", "logs", "a.b", ""], k=rng.randrange(4)),
        )

    def make_user() -> dict:
        return rng.sparse(
            UserName=rng.choice(USERS[:-3]), UserId=f"id-{rng.randrange(8)}"
        )

    def make_membership() -> dict:
        return rng.sparse(
            MembershipId=rng.one("", "m1", "m2", "m3"),
            MemberId=rng.sparse(UserId=f"id-{rng.randrange(8)}"),
        )

    def make_record_set() -> dict:
        values = _repeat_call(
            lambda: rng.sparse(Value=make_host()), rng.one(0, 1, 1, 1, 2)
        )
        record = rng.sparse(
            Name=make_host(),
            Type=rng.one("CNAME", "A"),
            TTL=rng.one(0, 60),
            ResourceRecords=values,
        )
        return record | rng.one(
            {}, {}, {"AliasTarget": rng.sparse(DNSName=make_host())}
        )

    listings = {
        "batch_jobs": ("Jobs", make_job),
        "parameters": ("Parameters", make_parameter),
        "account_assignments": ("AccountAssignments", make_assignment),
        "index_snapshots": ("snapshots", make_snapshot),
        "identity_users": ("Users", make_user),
        "group_memberships": ("GroupMemberships", make_membership),
        "dns_records": ("ResourceRecordSets", make_record_set),
    }
    pages = []
    for listing, (array_key, make_entry) in listings.items():
        pages.append(
            {"listing": listing, "scope_id": "lost", "page_no": 1, "body": None}
        )
        for scope in ["a", "B", "/zone/../c"]:
            for page_no in [-5, 2, 10, 40_000, 2**40]:
                body = {
                    array_key: _repeat_call(make_entry, rng.randrange(9)),
                    **rng.sparse(ZoneName=make_host()),
                }
                body = rng.one({array_key.upper(): []}, {array_key: {}}, *[body] * 20)
                text = rng.damaged(json.dumps(body))
                pages.append(
                    {
                        "listing": listing,
                        "scope_id": scope,
                        "page_no": page_no,
                        "body": text,
                    }
                )
    return pages
