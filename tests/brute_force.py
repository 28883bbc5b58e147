"""Brute-force Python reference implementations of logic that SQL cannot express."""

from __future__ import annotations

import io
import json
import re
from collections import defaultdict
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import run_statement

_ISO_TIME_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:?\d\d)?)?"
)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def parse_time(text: str | None) -> datetime | None:
    text = (text or "").strip(" \t\r\n")
    if re.fullmatch(r"[0-9]{1,13}", text):
        return datetime(1970, 1, 1) + timedelta(milliseconds=int(text))
    if not re.fullmatch(_ISO_TIME_PATTERN, text, re.ASCII):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    parsed = parsed.astimezone(UTC) if parsed.tzinfo else parsed
    return parsed.replace(tzinfo=None, microsecond=parsed.microsecond // 1000 * 1000)


def landed_files(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist()


def read_file_records(file: dict) -> list[dict] | None:
    """Return a file's records, or None if any part of it is unreadable."""
    try:
        if file["path"].endswith(".parquet"):
            return pq.read_table(io.BytesIO(file["content"])).to_pylist()
        text = file["content"].decode()
        try:
            records = json.loads(text)
        except ValueError:
            records = [json.loads(line) for line in text.split("\n") if line.strip()]
    except (ValueError, OSError, pa.ArrowException):
        return None
    records = records if isinstance(records, list) else [records]
    return records if all(isinstance(record, dict) for record in records) else None


def expected_reloaded_deals(data_dir: str) -> list[tuple]:
    deals = {}
    for file in sorted(
        landed_files(data_dir), key=lambda file: (file["modified_at"], file["path"])
    ):
        if file["path"].startswith("hubspot/") and "/deals/" in file["path"]:
            for row in read_file_records(file) or []:
                key = row.get("organisation_id"), row.get("id")
                fields = map(
                    row.get, ("deal_name", "stage", "amount", "pipeline", "company_id")
                )
                if all(key):
                    deals[key] = (
                        *key,
                        *fields,
                        parse_time(row.get("updated_at")),
                        file["path"],
                    )
    return [deals[key] for key in sorted(deals)]


def expected_compaction_report(data_dir: str) -> list[tuple]:
    files_by_folder = defaultdict(list)
    for file in landed_files(data_dir):
        if file["path"].startswith("slack/realtime/") and file["path"].endswith(
            ".parquet"
        ):
            files_by_folder[file["path"].rpartition("/")[0]].append(file)
    report = []
    for folder, files in sorted(files_by_folder.items()):
        contents = [read_file_records(file) for file in files]
        rows = [row for content in contents for row in content or []]
        valid_rows = [row for row in rows if row.get("message_id")]
        max_inserted_at = max(
            (row["inserted_at"].replace(tzinfo=None) for row in valid_rows),
            default=None,
        )
        total_bytes = sum(len(file["content"]) for file in files)
        distinct_count = len({row["message_id"] for row in valid_rows})
        report.append(
            (
                folder,
                len(files),
                total_bytes,
                contents.count(None),
                len(rows),
                distinct_count,
                max_inserted_at,
            )
        )
    return report


def expected_fuzzy_pairs(clients: list[dict]) -> list[tuple]:
    """Fuzzy-match accounts to companies by comparing ``client_identifiers`` query rows pairwise."""
    candidates = [client for client in clients if len(client["clean_name"] or "") >= 5]
    pairs = []
    for account in (
        client for client in candidates if client["object_name"] == "Accounts"
    ):
        tenant = account["organisation_id"]
        companies = [
            client
            for client in candidates
            if client["object_name"] == "Companies"
            and client["organisation_id"] == tenant
        ]
        if any(
            company["name"].lower() == account["name"].lower() for company in companies
        ):
            continue
        for company in companies:
            distance = edit_distance(account["clean_name"], company["clean_name"])
            if distance <= 2:
                names = account["name"], company["name"]
                pairs.append((tenant, account["id"], company["id"], *names, distance))
    return sorted(pairs)


_FREE_FORM_TIME_PATTERN = re.compile(
    r"(?:(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*,? )?(.+?)"
    r"(?: (\d\d?):(\d\d)(:\d\d(?:\.\d{1,9})?)?(?: ?([ap])m)?(?: ?(?:z|utc|gmt|([+-][\d:]+)))?)?"
)
_DATE_FORMATS = [
    *("%Y-%m-%d", "%Y/%m/%d"),
    *(
        template.format(month)
        for month in "bB"
        for template in ("%d %{} %Y", "%d-%{}-%Y", "%{} %d %Y")
    ),
    *(
        sep.join([*order, "%Y"])
        for order in (["%d", "%m"], ["%m", "%d"])
        for sep in "/.-"
    ),
]


def parse_time_leniently(text: str | None) -> datetime | None:
    """Parse a free-form timestamp by normalizing it to ISO 8601 first."""
    text = (text or "").strip()
    if re.fullmatch(r"\d{9,10}(\.\d{1,9})?", text):
        return parse_time(str(int(Decimal(text) * 1000)))
    if compact_match := re.fullmatch(
        r"(\d{4})(\d\d)(\d\d)(?:(\d\d)(\d\d)(\d\d))?", text
    ):
        text = "{}/{}/{} {}:{}:{}".format(*compact_match.groups("00"))
    if parse_time(text) or not (
        match := _FREE_FORM_TIME_PATTERN.fullmatch(text.lower())
    ):
        return parse_time(text)
    date_text, hour, minute, seconds, am_pm, utc_offset = match.groups()
    if am_pm and not 1 <= int(hour) <= 12:
        return None
    hour = int(hour) % 12 + 12 * (am_pm == "p") if am_pm else int(hour or 0)
    for date_format in _DATE_FORMATS:
        with suppress(ValueError):
            date = datetime.strptime(date_text.replace(",", ""), date_format).date()
            time_text = (
                f"{hour:02d}:{minute or '00'}{seconds or ':00'}{utc_offset or ''}"
            )
            return (
                parse_time(f"{date}T{time_text}") if 1900 <= date.year < 2300 else None
            )
    return None


def expected_live_routes(data_dir: str) -> list[tuple]:
    """Replay state changes and deliveries to find each message's first ingestion route and time."""
    changes = pq.read_table(f"{data_dir}/stream_states.parquet").to_pylist()
    events = [
        (c["changed_at"].replace(tzinfo=None), 0, c["change_id"], c) for c in changes
    ]
    deliveries = run_statement("live_deliveries", data_dir).to_pylist()
    events += [(row["received_at"], 1, row["delivery_id"], row) for row in deliveries]
    history = defaultdict(list)
    buffers = defaultdict(list)
    statuses = {}
    watermarks = {}
    routes = {}
    for row in run_statement("history_rows", data_dir).to_pylist():
        sent_times = [row["sent"], *[row["parent_sent"]] * bool(row["parent_ts"])]
        if None not in sent_times:
            history[row["org_id"]].append((min(sent_times), row))
    get_key = itemgetter("org_id", "channel_id", "message_id")

    def ingest(rows: list[dict], route: str, ingested_at: datetime) -> None:
        for row in rows:
            routes.setdefault(get_key(row), (route, ingested_at))
            if row["sent"] is not None:
                watermarks[get_key(row)[:2]] = max(
                    row["sent"], watermarks.get(get_key(row)[:2], 0)
                )

    for timestamp, is_delivery, _, event in sorted(events, key=itemgetter(0, 1, 2)):
        tenant = event["org_id"]
        if not is_delivery:
            statuses[tenant] = event["status"]
        if statuses.get(tenant) != "RUNNING":
            if is_delivery and statuses.get(tenant) in ("PENDING", "PAUSED", "FAILED"):
                buffers[tenant].append(event)
        elif is_delivery:
            ingest([event], "live", timestamp)
        else:
            ingest(buffers.pop(tenant, []), "drained", timestamp)
            now = (
                Decimal((timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1))
                / 10**6
            )
            candidates = [
                (min_sent, row)
                for min_sent, row in history[tenant]
                if row["sent"] <= now
            ]
            ingest(
                [
                    r
                    for min_sent, r in candidates
                    if min_sent > watermarks.get(get_key(r)[:2], now)
                ],
                "caught_up",
                timestamp,
            )
    buffered = {
        get_key(row): ("buffered", None) for rows in buffers.values() for row in rows
    }
    return sorted(
        (*message_key, *route) for message_key, route in (buffered | routes).items()
    )
