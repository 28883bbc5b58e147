"""Parse metadata from landed file paths in the current and legacy directory layouts.

<service>/.../<batch>/organisation_id=<tenant>/...     current; also partitioned by object
hubspot/<tenant>/<dataset>/...                         legacy
<service>/<dataset>/<tenant>/...                       legacy, the other two services
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.text import ColumnOrName, column
from weirhouse.model.datasets import TENANT
from weirhouse.model.objects import BULK, CHAT, CRM
from weirhouse.sources import landed


def percent_decode(text: ColumnOrName) -> Column:
    """Decode %XX escapes, leaving plus signs unchanged."""
    value = column(text)
    decoded = F.try_url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))
    return F.when(value.contains("%"), decoded).otherwise(value)


def partition_value(name: str) -> Column:
    """Extract the value of the ``name=<value>`` partition from ``path``, or null if missing."""
    return F.nullif(
        percent_decode(F.regexp_extract("path", f"/{name}=([^/]*)/", 1)), F.lit("")
    )


def list_data_files(files: DataFrame) -> DataFrame:
    """List the three services' data files, skipping non-Parquet CRM files, which hold metadata."""
    segments = F.split("path", "/")
    service, second, third = (F.get(segments, index) for index in range(3))
    is_crm = service == CRM
    tenant = partition_value(TENANT)
    is_data = service.isin(BULK, CHAT) | (is_crm & landed.is_parquet())
    return files.filter((F.size(segments) >= 4) & is_data).select(
        "path",
        service.alias("service"),
        F.coalesce(tenant, F.when(is_crm, second).otherwise(third)).alias("org_id"),
        F.coalesce(
            partition_value("object_name"), F.when(is_crm, third).otherwise(second)
        ).alias("dataset"),
        F.substring_index("path", "/", -1).alias("file_name"),
        "size_bytes",
        "modified_at",
    )
