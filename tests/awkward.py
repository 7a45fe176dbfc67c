"""Generate a small edge-case export with nulls, ties, duplicates, boundary values, cycles and skewed keys.

All values, including the user names and the malformed amounts and markers, are synthetic test data. Values are
sampled from small pools to force collisions, and timestamps span a daylight-saving gap.
"""

import random
from datetime import date, datetime
from pathlib import Path

from tests.support import at, write_export

JURISDICTIONS = ["eu", "eu", "eu", "us", " EU ", "eu\t", "É", "é", "", None]
TEXTS = ["", " ", "a", "b", "two\r\nlines", "ß😀", "😀" * 2000, "x" * 2001]
PRINCIPALS = ["ann", "Ann", "ann ", "bo"]
REF_CODES = [
    "RF-00001",
    "rf-00001",
    "RF-00001 ",
    " RF-00001",
    "RF-00001\n",
    "RF-123456",
    "É-00001",
    "é-00001",
    "",
    None,
]
AMOUNTS = [
    "12.50",
    " 12.5 ",
    "-0.00",
    "-.5",
    "007",
    "-0.07",
    "1.234",
    "1e3",
    "１２",
    "3\n",
    "\t3",
    "",
    None,
]
AMOUNTS += ["9" * 15 + ".99", "9" * 16]
QUANTITIES = [0, 1, -1, 32767, 32768, -32768, -32769, 2**31 - 1, -(2**31), None]
QUOTAS = [3, 1, 2, 7, 30, 0, -1, None, 2**31 - 1]
NULLABLE_BOOLEANS = [True, False, False, None]
OBJECTS = [("core", "orders"), ("core", "Orders"), ("a]b", "é"), ("core", "scratch")]
INDEX_NAMES = ["ix_a", "ix_b", "IX_A", "ix_old"]
COLUMN_NAMES = ["c1", "c2", "C1", "p]"]
COLUMN_TYPES = ["int", "int", "Zip"]
HTML = [
    "<!-- CSS -->",
    "<!-- css -->",
    "<!-- End CSS -->",
    "<!-- END CSS -->",
    "<!-- Cſſ -->",
    "<p>😀</p>",
    "\r\n",
]
STYLESHEETS = ["", "\n", "a{}\r\nb{}\rc{}\n\n", "$1 \\ $0", "<!-- End CSS -->", None]
PATHS = [
    "a.html",
    "B.HTML",
    "_drafts/a.html",
    "xlayouts/a.html",
    "_Layouts/a.html",
    "a.html.bak",
    "a.html\n",
    "axhtml",
]
GAP_SECONDS = 2 * 3600


def write_edge_case_export(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    tenant_rows = _generate_tenant_rows(rng)
    return write_export(
        output_dir,
        shards=_generate_shards(rng),
        tenants=_generate_tenants(rng),
        tenant_rows=tenant_rows,
        logins=_generate_logins(rng),
        session_details=_sessions(rng),
        row_writes=_with_duplicates(rng, _generate_writes(rng, tenant_rows)),
        api_requests=_with_duplicates(rng, _requests(rng)),
        desired_state=_generate_desired_state(rng),
        index_changes=_generate_index_changes(rng),
        site_files=_generate_site_files(rng),
        **_generate_catalogs(rng),
    )


def _random_skewed_int(rng: random.Random, max_value: int) -> int:
    return 1 if rng.random() < 0.35 else rng.randint(-1, max_value)


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.12 else value


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    duplicated_rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 50
    return rng.sample(duplicated_rows, len(duplicated_rows))


def _generate_shards(rng: random.Random) -> list[dict]:
    return [
        {
            "shard_id": shard_id,
            "jurisdiction": rng.choice(JURISDICTIONS) if shard_id > 4 else "eu",
            "capacity_rows": rng.choice([-1, 0, 15, 40, 120]),
            "synced_version": _maybe_null(rng, rng.randint(0, 60)),
        }
        for shard_id in range(-1, 9)
    ]


def _generate_tenants(rng: random.Random) -> list[dict]:
    return [
        {
            "tenant_id": tenant_id,
            "shard_id": _maybe_null(rng, _random_skewed_int(rng, 10)),
            "jurisdiction": rng.choice(JURISDICTIONS),
            "plan_name": rng.choice(["free", "Free", "team"]),
            "minute_quota": QUOTAS[(tenant_id - 1) % len(QUOTAS)],
            "erase_requested_at": (
                at(rng.choice([-30, -22, 0]) * 86400) if tenant_id % 7 == 3 else None
            ),
            "had_incident": rng.choice(NULLABLE_BOOLEANS),
        }
        for tenant_id in range(0, 46)
    ]


def _generate_tenant_rows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "row_id": row_id,
            "tenant_id": _random_skewed_int(rng, 36),
            "shard_id": _random_skewed_int(rng, 10),
            "parent_row_id": rng.choice(
                [None, None, None, 1, row_id, rng.randint(-5, 420)]
            ),
            "ref_code": rng.choice(REF_CODES),
            "row_state": rng.choice(
                ["active", "active", "Active", "draft", "archived", None]
            ),
            "owner_name": _maybe_null(rng, rng.choice(PRINCIPALS)),
            "quantity": rng.choice(QUANTITIES),
            "amount_text": rng.choice(AMOUNTS),
            "content_text": rng.choice(TEXTS),
            "updated_at": (
                at(0)
                if row_id == 1
                else rng.choice([at(0), at(1), datetime(1969, 12, 31), None])
            ),
            "row_version": rng.choice([rng.randint(-3, 60), 2**40]),
        }
        for row_id in range(-1, 400)
    ]
    chain = [
        {
            "row_id": 500 + n,
            "tenant_id": 3 if n == 0 else 100 + n,
            "parent_row_id": 499 + n,
        }
        for n in range(70)
    ]
    cycle = [
        {"row_id": 600 + n, "tenant_id": 200 + n, "parent_row_id": 600 + (n + 1) % 3}
        for n in range(3)
    ]
    return rows + [{**row, "row_version": 5} for row in chain + cycle]


def _generate_logins(rng: random.Random) -> list[dict]:
    return [
        {
            "session_id": rng.choice(
                [_random_skewed_int(rng, 40), _random_skewed_int(rng, 40), 40_000]
            ),
            "principal": rng.choice(PRINCIPALS),
            "tenant_id": _maybe_null(rng, _random_skewed_int(rng, 6)),
            "login_at": at(GAP_SECONDS + 10 * rng.randint(0, 30)),
            **{
                role_flag: rng.choice(NULLABLE_BOOLEANS)
                for role_flag in ("is_reader", "is_owner", "is_admin")
            },
        }
        for _ in range(200)
    ]


def _sessions(rng: random.Random) -> list[dict]:
    return [
        {
            "session_id": session_id,
            "read_all": rng.random() < 0.4,
            "tenant_id": _maybe_null(rng, _random_skewed_int(rng, 6)),
            "login_id": _maybe_null(rng, session_id),
        }
        for session_id in range(0, 50)
        if session_id % 11 != 5
    ]


def _generate_writes(rng: random.Random, tenant_rows: list[dict]) -> list[dict]:
    versions = {row["row_id"]: row["row_version"] for row in tenant_rows}
    return [
        {
            "write_id": write_id,
            "write_kind": rng.choices(
                ["insert", "update", "delete", "UPDATE"], [5, 14, 1, 1]
            )[0],
            "row_id": (
                row_id := _maybe_null(
                    rng,
                    rng.choice(
                        [_random_skewed_int(rng, 30), _random_skewed_int(rng, 430)]
                    ),
                )
            ),
            "tenant_id": _maybe_null(rng, _random_skewed_int(rng, 50)),
            "content_text": _maybe_null(rng, rng.choice(TEXTS)),
            "session_id": (session_id := _random_skewed_int(rng, 12)),
            "login_id": rng.choice([session_id] * 6 + [0, None]),
            "read_version": _maybe_null(
                rng, rng.choice([versions.get(row_id), versions.get(row_id), 7])
            ),
            "read_stamp": _maybe_null(rng, at(rng.randint(0, 2))),
            "new_stamp": rng.choice([None, at(rng.randint(0, 2))]),
            "read_at": _maybe_null(rng, at(rng.randint(0, 100))),
            "write_at": at(rng.randint(0, 100)),
            "received_at": at(rng.randint(0, 1000)),
            "app_release": rng.choice(["1.0", "1.0 ", "unknown", None]),
        }
        for write_id in range(-2, 700)
    ]


def _requests(rng: random.Random) -> list[dict]:
    def random_offset_seconds() -> float:
        clustered_offsets = [
            rng.randint(0, 3),
            10 * rng.randint(0, 30),
            rng.randint(0, 400_000_000) / 1e6,
        ]
        return GAP_SECONDS + rng.choice(
            [*clustered_offsets, 86400 * rng.choice([1, 2, 4]) + rng.randint(0, 70)]
        )

    versions = [
        b"",
        b"7 bytes",
        b"nine byte",
        *(n.to_bytes(8, signed=True) for n in (-1, -(2**63), 2**31, 30)),
    ]
    return [
        {
            "request_id": request_id,
            "tenant_id": _maybe_null(
                rng,
                rng.choice([_random_skewed_int(rng, 5), _random_skewed_int(rng, 48)]),
            ),
            "shard_id": _random_skewed_int(rng, 4),
            "session_id": _maybe_null(rng, _random_skewed_int(rng, 45)),
            "route": rng.choice(["get", "GET", "save"]),
            "status_code": rng.choice([200, 200, 399, 400, None]),
            "duration_ms": _maybe_null(
                rng, rng.choice([rng.randint(0, 500), 2**31 - 1])
            ),
            "response_bytes": rng.choice([0, 2**31 - 1, 2**31, -(2**31) - 1, None]),
            "row_id": _maybe_null(rng, _random_skewed_int(rng, 430)),
            "version_bytes": _maybe_null(rng, rng.choice(versions)),
            "requested_at": at(request_offset := random_offset_seconds()),
            "received_at": at(
                request_offset + rng.choice([-1, 0, 0, 3600, 3600.000001])
            ),
            **({"tenant_id": 1, "shard_id": 1} if request_id % 5 == 0 else {}),
        }
        for request_id in range(-2, 1200)
    ]


def _generate_index_column_attrs(rng: random.Random) -> dict:
    ordinal = rng.choice([0, 1, 1, 1, 2])
    return {
        "key_ordinal": ordinal,
        "is_included": ordinal == 0,
        "is_descending": rng.random() < 0.1,
    }


def _generate_index_name(rng: random.Random) -> dict:
    schema, table = rng.choice(OBJECTS)
    return {
        "schema_name": schema,
        "object_name": table,
        "index_name": rng.choice(INDEX_NAMES),
    }


def _generate_desired_state(rng: random.Random) -> list[dict]:
    entries = []
    for (schema, table), index, kind, columns in [
        (OBJECTS[0], "ix_a", "index", ["c1"]),
        (OBJECTS[0], "ix_b", "index", ["c1", "c2"]),
        (OBJECTS[0], "ix_old", "index", []),
        (OBJECTS[2], "ix_a", "index", ["p]", None]),
        (OBJECTS[2], "ix_b", "Index", ["c1"]),
    ]:
        index_key = {"schema_name": schema, "object_name": table, "index_name": index}
        entries.append({**index_key, "entry_kind": kind})
        entries += (
            {
                **index_key,
                "entry_kind": "column",
                "column_name": column,
                **_generate_index_column_attrs(rng),
            }
            for column in columns
        )
    return entries


def _generate_catalogs(rng: random.Random) -> dict[str, list[dict]]:
    objects, indexes = [], []
    for shard_id in range(0, 12):
        for object_id, (schema, table) in enumerate(
            rng.sample(OBJECTS, rng.randint(3, 4))
        ):
            columns = [
                {
                    "column_id": n,
                    "column_name": name,
                    "type_name": rng.choice(COLUMN_TYPES),
                    "is_nullable": n > 0,
                }
                for n, name in enumerate(
                    rng.sample(COLUMN_NAMES, rng.choice([0, 3, 4, 4, 4]))
                )
            ]
            object_key = {"shard_id": shard_id, "object_id": object_id}
            object_attrs = {
                "schema_name": schema,
                "object_name": table,
                "is_system": rng.random() < 0.1,
            }
            objects.append({**object_key, **object_attrs, "object_columns": columns})
            for index_id in range(4):
                index_columns = [
                    {
                        "index_column_id": n,
                        "column_id": rng.randint(0, 4),
                        **_generate_index_column_attrs(rng),
                    }
                    for n in range(rng.randint(0, 6))
                ]
                name = _maybe_null(rng, rng.choice(INDEX_NAMES))
                indexes.append(
                    {
                        **object_key,
                        "index_id": index_id,
                        "index_name": name,
                        "index_columns": index_columns,
                    }
                )
    return {"catalog_objects": objects[1:], "catalog_indexes": indexes}


def _generate_index_changes(rng: random.Random) -> list[dict]:
    def generate_index_column() -> dict | None:
        column = {
            "column_name": _maybe_null(rng, rng.choice(COLUMN_NAMES)),
            **_generate_index_column_attrs(rng),
        }
        return rng.choice(
            [column] * 12
            + [{**column, "key_ordinal": -1}, {**column, "key_ordinal": None}, None]
        )

    return [
        {
            "shard_id": _random_skewed_int(rng, 13),
            "change_kind": rng.choice(
                ["create", "create", "drop", "rename", "rename", "DROP"]
            ),
            **_generate_index_name(rng),
            "new_name": _maybe_null(rng, rng.choice(INDEX_NAMES)),
            "new_columns": _maybe_null(
                rng, [generate_index_column() for _ in range(rng.randint(0, 5))]
            ),
            "guard_on": rng.random() < 0.4,
            "issued_at": at(rng.randint(0, 100)),
        }
        for _ in range(400)
    ]


def _generate_site_files(rng: random.Random) -> list[dict]:
    def generate_front_matter() -> dict:
        return {
            "layout": rng.choice(["post", "post", "Post", None]),
            "title": rng.choice(["<b>&", "", " ", None]),
            "lang": rng.choice(["de", "", None]),
            "post_date": rng.choice([date(2023, 3, 5), date(2024, 12, 31), None]),
            "tags": rng.choice([["a"], ["a", None, ""], [None], [], None]),
        }

    def generate_file(site_id: int, path: str) -> dict:
        html = _maybe_null(rng, "".join(rng.choices(HTML, k=rng.randint(0, 9))))
        text = STYLESHEETS[site_id] if path == "style.css" else html
        return {
            "site_id": site_id,
            "file_path": path,
            "file_text": text,
            "front_matter": _maybe_null(rng, generate_front_matter()),
        }

    return [
        generate_file(site_id, path)
        for site_id in range(len(STYLESHEETS) + 1)
        for path in PATHS
        + (
            ["style.css", "_config.yml"]
            if site_id < len(STYLESHEETS)
            else ["Style.css"]
        )
    ]
