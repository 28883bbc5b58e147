"""Table-driven tests for column expressions."""

from __future__ import annotations

import hmac
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import get_query_plan, collect_sorted_rows
from weirhouse.functions import coercion, messages, text, times
from weirhouse.functions.documents import parse_json_object
from weirhouse.functions.lenient_times import parse_time_leniently
from weirhouse.functions.signing import hmac_sha256

MARCH_4 = datetime(2026, 3, 4)
AFTERNOON = datetime(2026, 3, 4, 15, 30)


@pytest.fixture(
    scope="module", params=[("UTC", "true"), ("America/St_Johns", "false")], ids=str
)
def assert_maps(request, spark):
    """Check a string column function's output under different session time zones and ANSI modes."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", request.param[0])
    session.conf.set("spark.sql.ansi.enabled", request.param[1])

    def assert_outputs(column_fn, expected: dict):
        # Force a shuffle so the optimizer cannot evaluate the rows locally and bypass codegen.
        input_df = make_df(
            session, "value string", [[value] for value in expected]
        ).repartition(1)
        assert (
            dict(
                collect_sorted_rows(
                    input_df.select("value", column_fn("value").alias("result"))
                )
            )
            == expected
        )

    return assert_outputs


def test_parse_double_accepts_only_finite_decimal_numbers(assert_maps):
    valid_cases = {
        "12.9": 12.9,
        "3e2": 300.0,
        " 5\t\n": 5.0,
        "+.5": 0.5,
        "-18.": -18.0,
        "1E-2": 0.01,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "5d",
        "1f",
        "NaN",
        "inf",
        "1e999",
        "1,200",
        "1_000",
        "0x1p3",
        "٣",
    ]
    assert_maps(coercion.parse_double, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_parse_int_truncates_toward_zero_within_int32_range(assert_maps):
    valid_cases = {
        "12.9": 12,
        "-12.9": -12,
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
    }
    assert_maps(
        coercion.parse_int,
        {**valid_cases, **dict.fromkeys(["2147483648", "1e30", "inf"])},
    )


def test_parse_bool_maps_unrecognized_to_false_and_empty_to_null(assert_maps):
    cases = {
        "true": True,
        " YES ": True,
        "1": True,
        "y": False,
        "10": False,
        " ": False,
    }
    assert_maps(coercion.parse_bool, {**cases, "": None, None: None})


def test_parse_time_accepts_epoch_millis_and_iso_8601(assert_maps):
    equivalent_timestamps = [
        *("1772638200000", " 2026-03-04T15:30:00Z\n", "2026-03-04 15:30:00.000999999"),
        *(
            "2026-03-04T21:00:00+05:30",
            "2026-03-04T15:00:00-0030",
            "2026-03-05T14:30:00+23:00",
        ),
    ]
    invalid_inputs = [
        *(
            None,
            "",
            "2026-02-30",
            "2026-03-04T24:00:00",
            "2026-03-04T15:30:60",
            "2026-03-04T15:30",
        ),
        *(
            "2026-03-04Z",
            "0000-01-01",
            "17726382000000",
            "-5",
            "2026-03-04T15:30:00.",
            "now",
        ),
        "ten chars.",
    ]
    assert_maps(
        times.parse_time,
        {
            **dict.fromkeys(equivalent_timestamps, AFTERNOON),
            **dict.fromkeys(invalid_inputs),
            "2026-03-04": MARCH_4,
            "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
            "1969-12-31T23:59:59.9995": datetime(1969, 12, 31, 23, 59, 59, 999000),
        },
    )


def test_parse_time_leniently_accepts_common_formats(assert_maps):
    date_inputs = [
        "20260304",
        "2026/3/4",
        "04.03.2026",
        "4/3/2026",
        "4th March 2026",
        "Mar. 4, 2026",
    ]
    timestamp_inputs = [
        *(
            "1772638200",
            "1772638200000",
            "20260304153000",
            "20260304T153000Z",
            "2026-03-04 15:30",
        ),
        *("Wed, 04 Mar 2026 07:30:00 -0800", "Wednesday, March 4, 2026 at 3:30 PM"),
        *(
            "04-Mar-2026 18:30:00 MSK",
            "Wed Mar  4 15:30:00 UTC 2026",
            "2026-03-04 17:30 GMT+02",
        ),
        "2026-03-04T15:30:00.000999Z",
    ]
    invalid_inputs = [
        None,
        "",
        "tbd",
        "20261304",
        "30/02/2026",
        "4 Mars 2026",
        "2026-03-04 13:00 pm",
    ]
    assert_maps(
        parse_time_leniently,
        {
            **dict.fromkeys(date_inputs, MARCH_4),
            **dict.fromkeys(timestamp_inputs, AFTERNOON),
            **dict.fromkeys(invalid_inputs),
            "2026": datetime(1970, 1, 1, 0, 0, 2, 26000),
            "03/25/2026": datetime(2026, 3, 25),
            "2026-03-04 12:05 am": datetime(2026, 3, 4, 0, 5),
            "4.3.2026 15:30:00.1239": datetime(2026, 3, 4, 15, 30, 0, 123000),
        },
    )


def test_format_iso_timestamp_omits_zero_fractional_seconds(assert_maps):
    assert_maps(
        lambda column: times.format_iso_timestamp(times.parse_time(column)),
        {
            "2026-03-04T01:00:00+02:00": "2026-03-03T23:00:00+00:00",
            "2026-03-04T01:00:00.12": "2026-03-04T01:00:00.120000+00:00",
            "0001-01-02": "0001-01-02T00:00:00+00:00",
        },
    )


def test_message_ts_parses_to_exact_decimal_and_utc_date(assert_maps):
    invalid_cases = dict.fromkeys(
        [None, "", "p1", "1,5", "1.", "1.1234567", "123456789012", "1\n"]
    )
    max_ts = "99999999999.999999"
    assert_maps(messages.ts_value, {max_ts: Decimal(max_ts), **invalid_cases})
    assert_maps(
        messages.ts_date, {"1772668799.999999": date(2026, 3, 4), **invalid_cases}
    )


def test_converts_between_snake_case_and_camel_case(assert_maps):
    assert_maps(
        text.snake_case,
        {"AnnualRevenue": "annual_revenue", "ID": "i_d", "Tier__c": "tier__c"},
    )
    assert_maps(text.camel_case, {"annual_revenue": "AnnualRevenue", "id": "Id"})


def test_extracts_normalized_email_and_web_domains(assert_maps):
    assert_maps(
        text.email_domain,
        {" A@b@C.Example\n": "c.example", "a@": None, "c.example": None},
    )
    assert_maps(
        text.web_domain,
        {"WWW.www.C.example ": "www.c.example", "www.": None, "wwwx": "wwwx"},
    )


def test_parse_json_object_requires_single_complete_object(assert_maps):
    # Deliberately corrupted documents.
    invalid_inputs = [
        None,
        "",
        "null",
        '[{"a":"x"}]',
        '{"a":"x"',
        '{"a":"x"} <p>',
        "{'a':'x'}",
        '{"b":NaN}',
        *('{"a":"x"},"x":1', '{"a":"x"},{}', '{"a":"x"}],"x":[1', '{"a":"x"},{}]} <p>'),
    ]
    assert_maps(
        lambda column: F.to_json(parse_json_object(column, "a string")),
        {
            ' {"a":"x","b":[1]}\n': '{"a":"x"}',
            "{}": "{}",
            **dict.fromkeys(invalid_inputs),
        },
    )


# Dummy keys: short, exactly one block, longer than a block, and non-ASCII.
@pytest.mark.parametrize("key", ["made-up-key", "k" * 64, "k" * 65, "schlüssel"])
def test_hmac_matches_standard_library(spark, assert_maps, key):
    payloads = ["", "v0:1:{}", "é😀" * 500]
    expected = {
        payload: hmac.new(key.encode(), payload.encode(), "sha256").hexdigest()
        for payload in payloads
    }
    assert_maps(
        lambda column: hmac_sha256(spark, key, F.col(column)), {**expected, None: None}
    )


def test_query_plans_do_not_leak_signing_key(spark):
    key = "made-up-key"
    signed_df = spark.range(3).select(
        hmac_sha256(spark, key, F.col("id").cast("string")).alias("hmac")
    )
    plans = get_query_plan(signed_df, "extended").lower()
    assert key not in plans
    assert all(
        bytes(byte ^ pad for byte in key.encode()).hex() not in plans
        for pad in (0, 54, 92)
    )
