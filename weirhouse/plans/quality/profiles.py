"""Profile tables and views: schemas, row counts and samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.literals import typed_literal, create_literal_df
from weirhouse.model.chat import MESSAGES
from weirhouse.model.datasets import DEFAULT_TENANT, TENANT, string_columns
from weirhouse.model.logs import CHAT_HISTORY
from weirhouse.model.objects import OBJECTS, RECORD_KEY, STRING, FieldType, SourceObject
from weirhouse.operators.latest import top_n_per_key
from weirhouse.operators.shape import empty_dataframe, only, union_all
from weirhouse.plans.views import catalog
from weirhouse.sources import history
from weirhouse.sources.raw import RawLogs, Tables, open_tables
from weirhouse.sources.records import record_json, table_name, get_valid_records

SAMPLE_ROWS = 10

_COLUMN_METADATA_SCHEMA = {
    **string_columns("object_name", "table_name", "column_name"),
    "position": "int",
    "column_type": "string",
}

# A sketch of 2**14 entries is exact up to that many keys and has a standard error of 0.8 % beyond.
_SKETCH_LOG_SIZE = 14


def inspect_table(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = tuple(view.name for view in catalog.VIEWS),
    tenant: str | None = None,
) -> DataFrame:
    """Describe tables or views by name: columns and types, current row count and sample rows.

    If ``tenant`` is given, only its rows are counted and sampled. An unknown name returns a row
    with ``exists`` set to false instead of raising an error.
    """
    tables = open_tables(spark, data_dir)
    return union_all(
        _describe_table(spark, name, catalog.find_table_or_view(tables, name), tenant)
        for name in names
    )


def _describe_table(
    spark: SparkSession, name: str, df: DataFrame | None, tenant: str | None
) -> DataFrame:
    exists = df is not None
    columns = df.dtypes if exists else []
    df = (
        only(df, TENANT, tenant)
        if exists
        else empty_dataframe(spark, string_columns(TENANT))
    )
    sample = df.limit(SAMPLE_ROWS).agg(
        F.collect_list(F.to_json(F.struct("*"), {"timeZone": "UTC"}))
    )
    row_count = df.groupBy().count()
    return row_count.select(
        F.lit(name).alias("table_name"),
        F.lit(exists).alias("exists"),
        F.col("count").alias("row_count"),
        typed_literal([column for column, _ in columns], "array<string>").alias(
            "column_names"
        ),
        typed_literal([sql_type for _, sql_type in columns], "array<string>").alias(
            "column_types"
        ),
        sample.scalar().alias("sample"),
    )


def profile_objects(
    records: DataFrame, objects: Sequence[SourceObject], tenant: str
) -> DataFrame:
    """Count rows and nulls for every column of the objects' tables in a single pass."""
    key_fields = {"id": STRING, TENANT: STRING}
    column_metadata = [
        (obj.name, obj.table.name, name, position, field_type.label)
        for obj in objects
        for position, (name, field_type) in enumerate(
            {**key_fields, **obj.fields}.items(), 1
        )
    ]
    return _count_rows_and_nulls(records, column_metadata, tenant)


def _count_rows_and_nulls(
    records: DataFrame, columns: Sequence[tuple], tenant: str
) -> DataFrame:
    """Count rows and nulls for ``columns``, given as ``_COLUMN_METADATA_SCHEMA`` tuples."""
    metadata_df = create_literal_df(
        records.sparkSession, _COLUMN_METADATA_SCHEMA, columns
    )
    names = dict.fromkeys([TENANT, *(name for _, _, name, _, _ in columns if name)])
    non_null_counts_sql = ", ".join(f"'{name}', count(`{name}`)" for name in names)
    counts = records.groupBy("object_name", (F.col(TENANT) == tenant).alias("own")).agg(
        F.count("*").alias("rows"), F.expr(f"map({non_null_counts_sql}) AS filled")
    )
    return (
        metadata_df.join(counts, "object_name", "left")
        .withColumn("nulls", F.expr("rows - filled[column_name]"))
        .groupBy("table_name", "column_name", "position", "column_type")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("nulls").alias("null_count"),
            F.expr("sum(rows) FILTER (WHERE own) AS tenant_row_count"),
            F.expr("sum(nulls) FILTER (WHERE own) AS tenant_null_count"),
        )
        .fillna(0, ["row_count", "null_count", "tenant_row_count", "tenant_null_count"])
    )


def profile_table(
    spark: SparkSession, name: str, df: DataFrame | None, tenant: str
) -> DataFrame:
    """Profile any table or view in the same format as :func:`profile_objects`.

    A missing table returns a single row with a null ``column_name``.
    """
    type_labels = {field_type.value: field_type.label for field_type in FieldType}
    columns = [] if df is None else df.dtypes
    column_metadata = [
        (name, name, column, position, type_labels.get(sql_type, sql_type))
        for position, (column, sql_type) in enumerate(columns, 1)
    ]
    df = empty_dataframe(spark, string_columns(TENANT)) if df is None else df
    placeholder = [(name, name, None, None, "absent")]
    return _count_rows_and_nulls(
        df.withColumn("object_name", F.lit(name)),
        column_metadata or placeholder,
        tenant,
    )


def table_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] | None = None,
    tenant: str = DEFAULT_TENANT,
) -> DataFrame:
    """Profile every object table column: type, row and null counts, overall and for a tenant.

    Pass ``names`` to profile specific tables or views instead. An unknown name returns one row
    with ``column_type`` set to 'absent' instead of raising an error.
    """
    tables = open_tables(spark, data_dir)
    if names:
        return union_all(
            profile_table(spark, n, catalog.find_table_or_view(tables, n), tenant)
            for n in names
        )
    return union_all(
        profile_objects(tables.records(objects), objects, tenant)
        for objects in OBJECTS.values()
    )


def table_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    tenant: str = DEFAULT_TENANT,
    limit: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return a tenant's first ``limit`` current records by id from each object table, as JSON."""
    tables = open_tables(spark, data_dir)
    samples = []
    for service, objects in OBJECTS.items():
        records = only(tables.records(objects), TENANT, tenant)
        keys = only(tables.records(objects, fields=[]), TENANT, tenant)
        row_counts = keys.groupBy("object_name").count()
        sample = top_n_per_key(records, ["object_name"], ["id"], limit, "sample_no")
        samples.append(
            sample.join(row_counts, "object_name").select(
                table_name(service).alias("table_name"),
                "sample_no",
                F.col("count").alias("row_count"),
                "id",
                record_json(objects).alias("record"),
            )
        )
    return union_all(samples)


def _loaded_keys(tables: Tables) -> DataFrame:
    """Return the table name and key of every record version in a lake or the raw page logs."""
    if not isinstance(tables, RawLogs):
        object_tables = (obj.table for objects in OBJECTS.values() for obj in objects)
        return union_all(
            tables.versions(table).select(
                F.lit(table.name).alias("table_name"), *RECORD_KEY
            )
            for table in object_tables
        )
    return union_all(
        get_valid_records(tables.pages(service), objects, fields=[]).select(
            table_name(service).alias("table_name"), *RECORD_KEY
        )
        for service, objects in OBJECTS.items()
    )


def bronze_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and deduplicated row counts per object table and tenant to size a compaction."""
    version_counts = (
        _loaded_keys(open_tables(spark, data_dir))
        .groupBy("table_name", *RECORD_KEY)
        .count()
    )
    return version_counts.groupBy("table_name", TENANT).agg(
        F.sum("count").alias("raw_rows"),
        F.count("*").alias("current_rows"),
        F.count_if(F.col("count") > 1).alias("repeated_keys"),
        F.max("count").alias("max_versions"),
    )


def estimate_distinct_keys(keys: DataFrame) -> DataFrame:
    """Count rows and estimate distinct keys per ``table_name`` using a Theta sketch.

    The estimate depends only on the set of keys, not on their order or duplicates.
    """
    sketch = F.theta_sketch_agg("key", _SKETCH_LOG_SIZE)
    return keys.groupBy("table_name").agg(
        F.count("*").alias("raw_rows"),
        F.theta_sketch_estimate(sketch).alias("approx_keys"),
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deduplicated row counts for the object tables and the backfilled message table.

    Only fixed-size sketches are shuffled, and reloading a row does not change the estimates.
    """
    raw = RawLogs(spark, data_dir)
    record_keys = _loaded_keys(raw).select(
        "table_name", F.xxhash64(*RECORD_KEY).alias("key")
    )
    message_keys = (
        raw.read(CHAT_HISTORY)
        .filter(history.is_usable())
        .select(F.lit(MESSAGES.name), F.xxhash64("org_id", "channel_id", "ts"))
    )
    return estimate_distinct_keys(record_keys.union(message_keys))
