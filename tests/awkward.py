"""Generators for small synthetic logs with edge cases and deliberately malformed rows.

Values are drawn from small pools, so ties, duplicates and near matches are common. Timestamps
cluster around the boundaries that the jobs depend on and are not ordered by id.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from random import Random

from tests.builders import (
    make_bulk_page,
    make_crm_page,
    make_landed_file,
    to_parquet_bytes,
    make_signed_request,
)
from weirhouse.model import objects
from weirhouse.model.objects import FieldType

# Includes tenant ids that look numeric, need escaping in a path, or are empty.
TENANTS = ["org1", "org1", "org1", "007", "a/b=c %20ü ", ""]
IDS = ["1", "2", "3", "4", "5", "10", " ", "é", ""]
STATUSES = ["PENDING", "RUNNING", "RUNNING", "PAUSED", "FAILED", "CANCELLED"]
CURSORS = [None, "", "a", "b", "c"]
CHANNELS = ["C1", "C1", "C2", "C:3", ""]
USERS = ["U1", "U2", "U3", "", None]

_BOUNDARY_DATES = [datetime(2026, 2, 16), datetime(2026, 3, 1), datetime(2026, 3, 4)]
_OFFSET_SECONDS = [
    -86400,
    -60.001,
    -60,
    -0.000001,
    0,
    0,
    0.005,
    300,
    3599.5,
    3600,
    11 * 86400 - 30,
]
TIMES = [
    day + timedelta(seconds=offset)
    for day in _BOUNDARY_DATES
    for offset in _OFFSET_SECONDS
]

_VALID_NUMBERS = [
    "1",
    "2.50",
    "2.5",
    " 7 ",
    "-3.9",
    "3e2",
    ".5",
    "5.",
    "2147483648",
    "-2147483648.5",
]
_INVALID_NUMBERS = ["", " ", "NaN", "inf", "5d", "1,200", "1e999", "0x1F", "٣"]
_EDGE_CASE_TIMES = [
    *(
        "",
        " ",
        "tbd",
        "2026-02-30",
        "2026-02-10T25:00:00Z",
        "2026-03-01Z",
        "2026-3-1",
        "0",
    ),
    *("1772323140000", "17723231400000", "2026-03-01 05:29:00+05:30", "\t2026-03-01\n"),
    *("2026-02-28T15:58:59.999999999-0800", "1969-12-31T23:59:59.9995Z", "0001-01-02"),
]
_FREE_FORM_TIMES = [
    *(
        "Wed, 4 Mar 2026 3:30 pm GMT",
        "March 4, 2026",
        "13/3/2026",
        "3/13/2026 12:05AM",
        "4.3.2026",
    ),
    *(
        "2026/3/4 7:08:09.1239 +0530",
        "20260304153000",
        "1772323140.5",
        "31-Feb-2026",
        "1/1/1899",
    ),
]
_NAMES = [
    "Acme Ltd",
    "ACME LTD",
    "Acme Ltd ",
    "Acme Ldt",
    "Société Ü",
    "SOCIÉTÉ Ü",
    "Zed",
    " ",
    "",
]
_TEXTS = [
    "plain",
    "a,b",
    'say "hi"',
    "two\n\nlines",
    "back\\",
    " padded ",
    "😀",
    "",
    "null",
]
_VALUES_BY_FIELD = {
    "name": _NAMES
    + [f"Firm {word}" for word in ("North", "Norse", "South", "Eastern")],
    "domain": [
        "a.example",
        "WWW.A.example ",
        "www.www.b.example",
        "b.example",
        "www.",
        "",
        "",
    ],
    "email": [
        "x@a.example",
        " X@A.Example",
        "y@z@b.example",
        "x@mail.example",
        "x@",
        "none",
        "",
    ],
    "stage": ["closedwon", "closedlost", "open", "ClosedWon", ""],
    "status": ["Closed", "closed", "New", ""],
    "industry": ["Retail", "Energy", ""],
}
_MESSAGE_TS = [f"{time.replace(tzinfo=UTC).timestamp():.6f}" for time in TIMES]
_EDGE_CASE_TS = [
    "999999999.000001",
    "1772323200",
    "01772323200.0",
    "99999999999.5",
    "pending",
    "1,5",
    "",
]
_MESSAGES = [
    "hello",
    "Hello",
    "CONFIDENTIAL guaranteeguarantee",
    "off  the record",
    "",
    None,
]


def _random_value(random: Random, field: str, field_type: FieldType) -> str:
    if field_type is objects.DATETIME:
        return random.choice(_EDGE_CASE_TIMES + [time.isoformat() for time in TIMES])
    if field_type is objects.BOOL:
        return random.choice(["true", " YES ", "1", "false", "y", " ", ""])
    if field_type is not objects.STRING:
        return random.choice(_VALID_NUMBERS * 2 + _INVALID_NUMBERS)
    is_id = field.endswith("id") or field == "pipeline"
    return random.choice(IDS if is_id else _VALUES_BY_FIELD.get(field, _TEXTS))


def _random_fetch_metadata(random: Random) -> dict:
    return {
        "run_id": random.randint(1, 4),
        "org_id": random.choice(TENANTS),
        "fetched_at": random.choice(TIMES),
    }


def _random_bulk_page(random: Random, page_id: int) -> dict:
    obj = random.choice(objects.BULK_OBJECTS + objects.BULK_OBJECTS[:3])
    fields = {
        "id": objects.STRING,
        **obj.fields,
        "extra__c": objects.STRING,
        "": objects.STRING,
    }
    columns = [
        name
        for name in random.sample(list(fields), len(fields))
        if random.random() < 0.9
    ]
    if page_id % 5 == 0:
        columns.append(columns[0])
    buffer = io.StringIO()
    quoting = random.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(buffer, lineterminator="\n", quoting=quoting)
    writer.writerow(
        [name.removesuffix("_months").title().replace("_", "") for name in columns]
    )
    for _ in range(random.randint(0, 6)):
        values = [_random_value(random, name, fields[name]) for name in columns]
        writer.writerow(
            random.choice([values] * 8 + [values[:2], [*values, "surplus"], []])
        )
    body = random.choice(
        [buffer.getvalue()] * 15 + [buffer.getvalue()[:-1], None, "", "\n"]
    )
    object_name = random.choice([obj.name] * 20 + [obj.name.lower()])
    return make_bulk_page(
        page_id,
        body,
        object_name,
        page_no=random.randint(1, 2),
        **_random_fetch_metadata(random),
    )


def _random_legacy_bulk_page(random: Random, page_id: int) -> dict:
    lines = [
        f'old{random.randrange(30)},"{time}"'
        for time in random.sample(_FREE_FORM_TIMES, 5)
    ]
    body = "\r\n".join(["Id,CreatedDate", "", *lines, "1,20260304", ""])
    return make_bulk_page(
        page_id, random.choice([body] * 5 + [None]), run_id=-(page_id // 2)
    )


def _random_crm_result(random: Random) -> dict | None:
    """Generate a result with every CRM object's properties; jobs must ignore other objects'."""
    fields = {
        **objects.merge_fields(objects.CRM_OBJECTS),
        "hs_lastmodifieddate": objects.DATETIME,
    }
    value_rng = Random(random.randrange(12))
    properties = {
        name: _random_value(value_rng, name, field_type)
        for name, field_type in fields.items()
    }
    result = {
        "id": random.choice([*IDS, None]),
        "properties": random.choice([properties] * 9 + [None]),
        "updatedAt": _random_value(random, "updated_at", objects.DATETIME),
    }
    return random.choice([result] * 30 + [None])


def _random_crm_page(random: Random, page_id: int) -> dict:
    object_name = random.choice(
        [*objects.get_object_names(objects.CRM_OBJECTS), "Deals", "Companies", "Notes"]
    )
    results = [_random_crm_result(random) for _ in range(random.randint(0, 5))]
    page = make_crm_page(
        page_id,
        results,
        random.choice(CURSORS),
        object_name,
        **_random_fetch_metadata(random),
    )
    body = page["body"]
    invalid_bodies = [
        None,
        "",
        body[:-1],
        body + "<html>",
        f"[{body}]",
        '{"status":"error"}',
    ]
    return {
        **page,
        "endpoint": random.choice(["list", "search"]),
        "page_cursor": random.choice(CURSORS),
        "body": random.choice([body] * 30 + invalid_bodies),
    }


def _random_history_row(random: Random, row_id: int) -> dict:
    def random_nullable_list(factory):
        entries = [
            random.choice([factory(), factory(), None])
            for _ in range(random.randint(0, 3))
        ]
        return random.choice([entries, None])

    def random_file():
        metadata = {
            key: random.choice(["b.txt", "A.txt", None]) for key in ("name", "filetype")
        }
        return {
            "id": random.choice([*IDS, None]),
            "size": random.choice([2**40, None]),
            **metadata,
        }

    def random_reaction():
        users = random_nullable_list(lambda: random.choice(USERS))
        return {
            "name": random.choice(["+1", "eyes", "", None]),
            "count": 9,
            "users": users,
        }

    ts, other_ts = random.choices(_MESSAGE_TS + _EDGE_CASE_TS, k=2)
    return {
        **_random_fetch_metadata(random),
        "fetched_at": random.choice(TIMES[::4]),
        "row_id": row_id,
        "channel_id": random.choice(CHANNELS),
        "page_cursor": random.choice(CURSORS),
        "next_cursor": random.choice(CURSORS),
        "ts": ts,
        "parent_ts": random.choice([None, None, None, "", ts, other_ts]),
        "thread_ts": random.choice([None, None, "", ts, other_ts]),
        "user_id": random.choice(USERS),
        "bot_id": random.choice([None, None, "", "B1"]),
        "subtype": random.choice([None, None, "", "channel_join"]),
        "text": random.choice(_MESSAGES),
        "files": random_nullable_list(random_file),
        "reactions": random_nullable_list(random_reaction),
    }


def _random_webhook_request(random: Random, delivery_id: int) -> dict:
    def biased_choice(default, *edge_cases):
        return default if random.random() < 0.92 else random.choice(edge_cases)

    ts, other_ts = random.choices(
        _MESSAGE_TS[:18] + _EDGE_CASE_TS[:3] + _EDGE_CASE_TS[4:], k=2
    )
    event = {
        "type": biased_choice("message", "reaction_added", None),
        "channel": random.choice(CHANNELS),
        "user": random.choice(USERS),
        "text": random.choice(_MESSAGES),
        "ts": biased_choice(ts, None),
        "thread_ts": random.choice([None, None, "", ts, other_ts]),
        "subtype": biased_choice(None, "", "message_changed"),
        "bot_id": biased_choice(None, "", "B1"),
    }
    payload_type = biased_choice("event_callback", "url_verification", "other", None)
    body = json.dumps(
        {"type": payload_type, "event": biased_choice(event, None)}, ensure_ascii=False
    )
    body = biased_choice(body, None, "", "null", body[:-1], body + "}", f"[{body}]")
    received_at = random.choice(TIMES)
    now = int(received_at.replace(tzinfo=UTC).timestamp())
    timestamp = biased_choice(
        f"{now}", f"{now - 300}", f"{now + 300}", f"00{now}", f"{now}\n", "9" * 30, ""
    )
    request = make_signed_request(
        delivery_id, body, received_at, random.choice(TENANTS), timestamp
    )
    signature = request["signature"]
    return {
        **request,
        "signature": biased_choice(signature, signature.upper(), None, "v0=0"),
    }


def _random_listing(random: Random, listing_id: int, ids: list) -> dict:
    names = {
        key: random.choice([f"n{listing_id}"] * 3 + ["", None])
        for key in ("name", "real_name")
    }
    return {
        **_random_fetch_metadata(random),
        "listing_id": listing_id,
        "id": random.choice(ids),
        **names,
    }


def _random_state_change(random: Random, change_id: int) -> dict:
    return {
        "change_id": change_id,
        "org_id": random.choice(TENANTS),
        "changed_at": random.choice(TIMES[:-6]),
        "status": random.choice(STATUSES),
    }


def _random_sync_run(random: Random, run_id: int) -> dict:
    checkpoint = '{"resume_cursor":"7","since":"then","completed":false}'
    return {
        "run_id": run_id,
        "service": random.choice(["hubspot", "slack", "Slack "]),
        "object_name": random.choice(["realtime", "realtime", "", None]),
        "org_id": random.choice([*TENANTS, None]),
        "status": (
            "COMPLETED" if run_id < 4 else random.choice(STATUSES + ["COMPLETED"] * 4)
        ),
        "checkpoint": random.choice(
            [checkpoint, checkpoint[:-1], '{"completed":true}', "[]", "7", None]
        ),
        "row_count": random.choice([None, 0, 2**40]),
        "retry_count": random.randint(0, 3),
        "error": random.choice([None, f"error {run_id}"]),
        "control": random.choice([None, None, "pause", "cancel"]),
        "heartbeat_at": random.choice([None, TIMES[0], TIMES[-1]]),
        "created_at": random.choice(TIMES),
        "updated_at": random.choice(TIMES[:20]),
    }


def _random_audit_entry(random: Random, audit_id: int) -> dict:
    transition = "{} -> {}.".format(*random.choices(STATUSES, k=2))
    return {
        "audit_id": audit_id,
        "run_id": random.choice([1, 1, 2, 4, 5, 6]),
        "event": random.choice(["STATUS_CHANGE"] * 5 + ["CREATED", "ERROR"]),
        "detail": random.choice(
            [transition] * 4
            + [f"{transition} a\nb", f"x\n{transition}", transition[:-1], None]
        ),
        "created_at": random.choice(TIMES),
    }


def _random_sync_request(random: Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "org_id": random.choice(TENANTS),
        "object_name": random.choice(
            ["Deals", "Deals", "Companies", "Tickets", "Owners", "deals"]
        ),
        "action": random.choice(
            ["sync"] * 12 + ["full_refresh", "reset_mark", "other"]
        ),
        "requested_at": random.choice(TIMES),
    }


def _random_landed_file(random: Random, number: int) -> dict:
    def random_deal():
        fields = {
            "id": random.choice(IDS),
            "organisation_id": random.choice(TENANTS),
            "extra": 1,
        }
        updated_at = _random_value(random, "updated_at", objects.DATETIME)
        return {
            **fields,
            "stage": random.choice(_VALUES_BY_FIELD["stage"]),
            "amount": amount,
            "updated_at": updated_at,
        }

    def random_message():
        inserted_at = random.choice(TIMES[:4]).replace(tzinfo=UTC)
        return {
            "message_id": random.choice(IDS),
            "channel_id": "C9",
            "inserted_at": inserted_at,
        }

    amount = random.choice([number, number + 0.1])
    deals = [random_deal() for _ in range(random.randint(1, 7))]
    folder, extension, content = random.choice(
        [
            ("hubspot/org1/deals/year=2026", "parquet", to_parquet_bytes(deals)),
            ("hubspot/o 2/deals", "json", json.dumps(deals).encode()),
            (
                "hubspot/org1/deals/x",
                "jsonl",
                "\n\n".join(map(json.dumps, deals)).encode(),
            ),
            ("hubspot/org1/deals", "dat", json.dumps(deals[0], indent=1).encode()),
            (
                "salesforce/Accounts/org1",
                "json",
                random.choice([b" \n", b"[1]", b"[]", b"\xff"]),
            ),
            (
                "slack/notes",
                "txt",
                random.choice(["x" + "é" * 1200, "short"]).encode() + b"\xf0\x9f",
            ),
            *(
                (
                    f"slack/realtime/{subdir}",
                    "parquet",
                    to_parquet_bytes([random_message(), random_message()]),
                )
                for subdir in (
                    "org1/channel_id=C1/processing_date=2026-02-01",
                    "_odd place/..",
                )
            ),
        ]
    )
    content = random.choice([content] * 8 + [content[:-3], b""])
    return make_landed_file(
        f"{folder}/part {number}.{extension}", content, random.randint(0, 2)
    )


def generate_edge_case_logs(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)

    def generate_rows(factory, count, *args):
        return [factory(random, row_id, *args) for row_id in range(1, count + 1)]

    history = generate_rows(_random_history_row, 600)
    return {
        "bulk_pages": generate_rows(_random_bulk_page, 250),
        "crm_pages": generate_rows(_random_crm_page, 400),
        "chat_history": history + history[::9],
        "chat_webhooks": generate_rows(_random_webhook_request, 600),
        "chat_users": generate_rows(_random_listing, 40, USERS),
        "chat_channels": generate_rows(_random_listing, 25, [*CHANNELS, None]),
        "stream_states": generate_rows(_random_state_change, 40),
        "sync_runs": [
            run for run in generate_rows(_random_sync_run, 150) if run["run_id"] != 4
        ],
        "run_audit": generate_rows(_random_audit_entry, 150),
        "sync_requests": generate_rows(_random_sync_request, 150),
        "landed_files": generate_rows(_random_landed_file, 80),
        "legacy_bulk_pages": generate_rows(_random_legacy_bulk_page, 12),
        "legacy_crm_pages": [
            {**page, "run_id": -page["page_id"]}
            for page in generate_rows(_random_crm_page, 40)
        ],
        "legacy_run_audit": [
            {**entry, "run_id": -1} for entry in generate_rows(_random_audit_entry, 20)
        ],
    }
