"""Test every job's result on sample data, edge-case rows and empty logs.

A result must match the output of the job's reference SQL or pass the job's check below.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable
from itertools import product

import pyarrow as pa
import pytest

from tests import brute_force
from tests.compare import (
    LEGACY_ID_OFFSET,
    assert_tables_equal,
    collect_sorted_rows,
    run_statement,
)
from tests.job_runs import SETTINGS
from weirhouse.jobs import JOBS
from weirhouse.statements import has_statement

CHECKS: dict[str, Callable[[pa.Table, str], None]] = {}


def check(function):
    """Register a function as the result check for the job of the same name."""
    CHECKS[function.__name__] = function
    return function


@pytest.mark.parametrize("data", SETTINGS)
@pytest.mark.parametrize("name", JOBS)
def test_result(request, results, name, data):
    result = results[name, data].result()
    data_dir = request.getfixturevalue(data)
    if has_statement(name):
        assert_tables_equal(result, run_statement(name, data_dir))
    else:
        CHECKS[name](result, data_dir)
    assert len(result) > 0 or data == "empty_dir"


@check
def record_dead_letters(result, data_dir):
    assert_tables_equal(
        result.drop_columns("record"), run_statement("invalid_records", data_dir)
    )
    records = run_statement("typed_records", data_dir).to_pylist()
    records_by_key = {
        (row["service"], row["page_id"], row["position"]): row for row in records
    }
    for dead_letter in result.to_pylist():
        record = records_by_key[
            dead_letter["service"], dead_letter["page_id"], dead_letter["position"]
        ]
        _assert_json_matches_record(dead_letter["record"], record, "organisation_id")


@check
def table_sample(result, data_dir):
    assert_tables_equal(
        result.drop_columns("record"), run_statement("first_record_ids", data_dir)
    )
    latest_records = {
        (f"bronze_{row['service']}_{row['object_name'].lower()}", row["id"]): row
        for row in run_statement("current_records", data_dir).to_pylist()
        if row["org_id"] == "org1"
    }
    for sample in result.to_pylist():
        _assert_json_matches_record(
            sample["record"], latest_records[sample["table_name"], sample["id"]]
        )


def _assert_json_matches_record(
    json_text: str, record: dict, *extra_columns: str
) -> None:
    """Assert that the JSON holds exactly the record's non-null fields, including ``extra_columns``."""
    columns = list(record)
    fields = [
        *columns[columns.index("id") : columns.index("organisation_id")],
        *extra_columns,
    ]
    actual = {
        name: (
            brute_force.parse_time(value) if name.endswith(("_date", "_at")) else value
        )
        for name, value in json.loads(json_text).items()
    }
    assert actual == {name: record[name] for name in fields if record[name] is not None}


@check
def inspect_table(result, data_dir):
    statements = ("deal_overview", "client_360_deals", "compliance_timeline")
    for view, name in zip(result.to_pylist(), statements, strict=True):
        expected = run_statement(name, data_dir)
        assert view["exists"]
        assert (view["row_count"], view["column_names"]) == (
            len(expected),
            expected.column_names,
        )
        assert len(view["sample"]) == min(10, len(expected))


@check
def stream_bounded_dedup(result, data_dir):
    assert_tables_equal(
        result.drop_columns("emitted"), run_statement("late_redeliveries", data_dir)
    )
    assert all(
        1 <= row["emitted"] <= 1 + row["late_deliveries"] for row in result.to_pylist()
    )


@check
def approx_key_counts(result, data_dir):
    exact = collect_sorted_rows(run_statement("exact_key_counts", data_dir))
    for (*actual, estimate), (*expected, exact_count) in zip(
        collect_sorted_rows(result), exact, strict=True
    ):
        assert actual == expected
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


@check
def approx_delivery_latency(result, data_dir):
    exact = collect_sorted_rows(run_statement("delivery_latencies", data_dir))
    for (*summary, p50, p95, p99), (tenant, latencies) in zip(
        collect_sorted_rows(result), exact, strict=True
    ):
        count = len(latencies)
        assert summary == [tenant, count, latencies[-1]]
        for quantile, estimate in ((0.5, p50), (0.95, p95), (0.99, p99)):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]


@check
def best_effort_time_parse(result, data_dir):
    values = run_statement("field_values", data_dir, with_legacy=True).to_pylist()
    texts = [
        row["text"] for row in values if row["field_type"] == "datetime" and row["text"]
    ]
    assert sorted(result["text"].to_pylist()) == sorted(texts)
    for text, parsed_at, outcome in collect_sorted_rows(
        result, "text", "parsed_at", "outcome"
    ):
        assert parsed_at == brute_force.parse_time_leniently(text), text
        assert (outcome == "unreadable") == (parsed_at is None)
        if "-" in text and brute_force.parse_time(text):
            assert (parsed_at, outcome) == (brute_force.parse_time(text), "standard")


@check
def fuzzy_client_match(result, data_dir):
    clients = run_statement("client_identifiers", data_dir).to_pylist()
    assert collect_sorted_rows(result) == brute_force.expected_fuzzy_pairs(clients)


@check
def client_match_model(result, data_dir):
    pairs = result.to_pylist()
    best_keys = [
        (pair["organisation_id"], pair["account_id"])
        for pair in pairs
        if pair["is_best"]
    ]
    key_columns = "organisation_id", "account_id", "company_id"
    expected_pairs = collect_sorted_rows(
        run_statement("client_match_by_domain", data_dir), *key_columns
    )
    clients = run_statement("client_identifiers", data_dir).to_pylist()
    expected_pairs += [pair[:3] for pair in brute_force.expected_fuzzy_pairs(clients)]
    ids_by_name = defaultdict(lambda: defaultdict(list))
    for row in run_statement("current_records", data_dir).to_pylist():
        if name := (row["name"] or "").strip().lower():
            ids_by_name[row["org_id"], name][row["object_name"]].append(row["id"])
    for (tenant, _), ids in ids_by_name.items():
        expected_pairs += product([tenant], ids["Accounts"], ids["Companies"])
    assert len(best_keys) == len(set(best_keys)) and {
        pair[:2] for pair in expected_pairs
    } <= set(best_keys)
    assert set(expected_pairs) <= set(collect_sorted_rows(result, *key_columns))
    assert all(0 <= pair["match_probability"] <= 1 for pair in pairs)


@check
def deal_win_scores(result, data_dir):
    deals = collect_sorted_rows(
        run_statement("deal_overview", data_dir),
        "organisation_id",
        "deal_id",
        "deal_stage",
    )
    for (*key, split, won, probability), (*deal_key, stage) in zip(
        collect_sorted_rows(result), deals, strict=True
    ):
        assert key == deal_key and 0 <= probability <= 1
        assert won == {"closedwon": True, "closedlost": False}.get(stage)
        assert split == (
            "open" if won is None else "test" if deal_key[1][-1] in "05" else "train"
        )


@check
def legacy_pages_sync(result, data_dir):
    raw_timestamps = {
        (row["service"], row["page_id"], row["position"]): row["text"]
        for row in run_statement("field_values", data_dir, with_legacy=True).to_pylist()
        if row["field_type"] == "datetime"
    }
    columns = (
        "page_id",
        "position",
        "service",
        "object_name",
        "org_id",
        "id",
        "is_valid",
    )
    records = run_statement("typed_records", data_dir, with_legacy=True)
    expected = {}
    for page_id, position, service, name, *key, is_valid in collect_sorted_rows(
        records, *columns
    ):
        if is_valid and page_id < 0:
            timestamp = brute_force.parse_time_leniently(
                raw_timestamps.get((service, page_id, position))
            )
            expected[f"bronze_{service}_{name.lower()}", *key] = (
                page_id + LEGACY_ID_OFFSET,
                timestamp,
            )
    assert collect_sorted_rows(result) == sorted(
        key + values for key, values in expected.items()
    )


@check
def sync_run_outcomes(result, data_dir):
    expected = run_statement("run_results", data_dir, with_legacy=True)
    assert_tables_equal(result.drop_columns("error"), expected)
    assert all(
        bool(row["error"]) == (row["status"] == "FAILED") for row in result.to_pylist()
    )


@check
def chat_stream_end_to_end(result, data_dir):
    assert collect_sorted_rows(result) == brute_force.expected_live_routes(data_dir)


@check
def lake_rebuild_from_landing(result, data_dir):
    size_columns = ["landed_files", "landed_bytes"]
    assert_tables_equal(
        result.drop_columns(size_columns), run_statement("table_figures", data_dir)
    )
    assert all(min(row) > 0 for row in collect_sorted_rows(result, *size_columns))


@check
def landed_files_reload(result, data_dir):
    assert collect_sorted_rows(result) == brute_force.expected_reloaded_deals(data_dir)


@check
def realtime_file_compaction(result, data_dir):
    assert collect_sorted_rows(result) == brute_force.expected_compaction_report(
        data_dir
    )


@check
def landed_file_preview(result, data_dir):
    files = {file["path"]: file for file in brute_force.landed_files(data_dir)}
    assert sorted(result["path"].to_pylist()) == sorted(files)
    for preview in result.to_pylist():
        file = files[preview["path"]]
        records = brute_force.read_file_records(file)
        assert preview["size_bytes"] == len(file["content"])
        if not file["path"].endswith((".parquet", ".json", ".jsonl")):
            assert (
                preview["format"],
                preview["status"],
                preview["num_rows"],
            ) == ("text", "ok", None)
            assert preview["text_head"] == file["content"][:2000].decode(
                errors="replace"
            )
        elif records is None:
            assert (preview["status"], preview["num_rows"]) == ("unreadable", None)
        else:
            assert (preview["status"], preview["num_rows"]) == ("ok", len(records))
            assert preview["column_names"] == list(records[0] if records else [])
            assert len(preview["column_types"]) == len(preview["column_names"])
            assert preview["first_rows"] == json.dumps(records[:5], default=str)
