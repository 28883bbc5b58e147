"""Data quality reports on raw source values before type coercion."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.coercion import PARSERS
from weirhouse.functions.lenient_times import parse_time_leniently
from weirhouse.functions.literals import typed_literal, create_literal_df
from weirhouse.functions.text import all_non_empty, is_empty
from weirhouse.functions.times import parse_time
from weirhouse.model.datasets import string_columns
from weirhouse.model.objects import (
    BOOL,
    BULK,
    BULK_OBJECTS,
    DATETIME,
    FLOAT,
    INT,
    OBJECTS,
    FieldType,
)
from weirhouse.operators.shape import union_all
from weirhouse.sources import bulk_csv
from weirhouse.sources.raw import LEGACY_ID_OFFSET, RawLogs
from weirhouse.sources.records import filter_pages_by_object, parse_text_rows

_PARSED_TYPES = (FLOAT, INT, BOOL, DATETIME)


def extract_raw_values(
    pages: DataFrame, service: str, field_types: Collection[FieldType]
) -> DataFrame:
    """Unpivot fields of the given types into one row per record and field, with its raw ``text``.

    Invalid records are included.
    """
    fields_by_object = {
        obj: {name: dtype for name, dtype in obj.fields.items() if dtype in field_types}
        for obj in OBJECTS[service]
    }
    objects = [obj for obj in fields_by_object if fields_by_object[obj]]
    field_names = list(
        dict.fromkeys(name for fields in fields_by_object.values() for name in fields)
    )
    metadata = {
        obj.name: [
            {
                "field_name": name,
                "field_type": dtype.label,
                "slot": field_names.index(name),
            }
            for name, dtype in fields_by_object[obj].items()
        ]
        for obj in objects
    }
    metadata_type = (
        "map<string,array<struct<field_name string, field_type string, slot int>>>"
    )
    lineage_cols = ["object_name", "org_id", "id", "page_id", "position"]
    return (
        parse_text_rows(pages, objects, field_names)
        .filter("position IS NOT NULL")
        .select(
            *lineage_cols,
            *field_names,
            F.inline(typed_literal(metadata, metadata_type)[F.col("object_name")]),
        )
        .select(
            F.lit(service).alias("service"),
            *lineage_cols,
            "field_name",
            "field_type",
            F.elt(F.col("slot") + 1, *field_names).alias("text"),
        )
    )


def _extract_all_raw_values(
    raw: RawLogs, field_types: Collection[FieldType]
) -> DataFrame:
    return union_all(
        extract_raw_values(raw.pages(service), service, field_types)
        for service in OBJECTS
    )


def coercion_counts(raw_values: DataFrame) -> DataFrame:
    """Count empty, malformed and parsed values per field in :func:`extract_raw_values` output."""
    parse_failed = F.coalesce(
        *(
            F.when(F.col("field_type") == dtype.label, PARSERS[dtype]("text").isNull())
            for dtype in _PARSED_TYPES
        )
    )
    group_cols = ["service", "object_name", "field_name"]
    # Pre-aggregate so the slower string min() only runs over distinct malformed values.
    outcome_counts = raw_values.groupBy(
        *group_cols,
        is_empty("text").alias("blank"),
        F.when(all_non_empty("text") & parse_failed, F.col("text")).alias("fault"),
    ).agg(F.count("*").alias("times"))
    return outcome_counts.groupBy(*group_cols).agg(
        F.sum("times").alias("records"),
        F.expr("sum(if(blank, times, 0)) AS empty"),
        F.expr("sum(if(fault IS NOT NULL, times, 0)) AS malformed"),
        F.expr("sum(if(NOT blank AND fault IS NULL, times, 0)) AS typed"),
        F.min("fault").alias("example"),
    )


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many source values were empty or failed type coercion for each typed field."""
    return coercion_counts(
        _extract_all_raw_values(RawLogs(spark, data_dir), _PARSED_TYPES)
    )


def best_effort_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all source timestamps with the lenient parser, returning null if no format matches.

    Returns one row per record and non-empty timestamp field, including ``legacy`` pages.
    ``outcome`` is 'standard' if the default parser gives the same instant, 'recovered' if that
    requires ``lenient_times``, and 'unreadable' otherwise.
    """
    raw = RawLogs(spark, data_dir)
    legacy_values = union_all(
        extract_raw_values(raw.legacy_pages(service), service, [DATETIME])
        for service in OBJECTS
    )
    raw_values = union_all(
        [
            _extract_all_raw_values(raw, [DATETIME]).withColumn("legacy", F.lit(False)),
            legacy_values.withColumns(
                {"page_id": F.col("page_id") - LEGACY_ID_OFFSET, "legacy": F.lit(True)}
            ),
        ]
    ).filter(all_non_empty("text"))
    parsed = F.col("parsed_at")
    outcome = (
        F.when(parsed.isNull(), "unreadable")
        .when(parsed == parse_time("text"), "standard")
        .otherwise("recovered")
    )
    return (
        raw_values.drop("field_type")
        .withColumn("parsed_at", parse_time_leniently("text"))
        .withColumn("outcome", outcome)
    )


def header_drift(pages: DataFrame) -> DataFrame:
    """Count the pages with and without each observed or expected CSV column, per object.

    Pages are pre-aggregated by header line, so each distinct header is split only once.
    """
    header_counts = (
        filter_pages_by_object(pages, BULK_OBJECTS)
        .filter(all_non_empty("body"))
        .groupBy("object_name", bulk_csv.header_line("body").alias("header"))
        .agg(F.count("*").alias("pages"))
    )
    observed = header_counts.withColumn(
        "source_name", F.explode(F.array_distinct(bulk_csv.cells("header")))
    )
    fields_by_object = {obj.name: ["id", *obj.fields] for obj in BULK_OBJECTS}
    expected = create_literal_df(
        pages.sparkSession,
        string_columns("object_name", "field"),
        [
            (name, field)
            for name, fields in fields_by_object.items()
            for field in fields
        ],
    ).withColumn("source_name", bulk_csv.header_name("field"))

    column_counts = (
        union_all([observed.filter("source_name != ''"), expected])
        .groupBy("object_name", "source_name")
        .agg(F.sum("pages").alias("pages_with"))
        .withColumn("field_name", bulk_csv.field_name("source_name"))
    )
    page_totals = header_counts.groupBy("object_name").agg(
        F.sum("pages").alias("pages")
    )
    declared_fields = typed_literal(fields_by_object, "map<string,array<string>>")[
        F.col("object_name")
    ]
    return (
        column_counts.join(page_totals, "object_name", "left")
        .fillna(0)
        .select(
            *("object_name", "source_name", "field_name"),
            F.array_contains(declared_fields, F.col("field_name")).alias("declared"),
            "pages_with",
            F.expr("pages - pages_with AS pages_without"),
        )
    )


def bulk_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map CSV header names to fields, and report the columns that exports added or dropped."""
    return header_drift(RawLogs(spark, data_dir).pages(BULK))
