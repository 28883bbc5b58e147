"""Job arguments that a scheduler can also supply through Spark conf or environment variables."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import SparkSession


def spark_conf_key(arg_name: str) -> str:
    first, *rest = arg_name.split("_")
    return f"spark.weirhouse.{first}{''.join(map(str.title, rest))}"


def env_var_name(arg_name: str) -> str:
    return f"WEIRHOUSE_{arg_name.upper()}"


def get_setting(spark: SparkSession, arg_name: str, default: str | None = None) -> str:
    """Resolve a setting from Spark conf, the environment or ``default``, in that order.

    Raises ``ValueError`` if none provides a value.
    """
    conf_key = spark_conf_key(arg_name)
    env_var = env_var_name(arg_name)
    value = spark.conf.get(conf_key, None) or os.environ.get(env_var) or default
    if not value:
        raise ValueError(f"{arg_name} is not given; set {conf_key} or {env_var}")
    return value


def get_datetime_setting(
    spark: SparkSession, arg_name: str, default: str | None = None
) -> datetime:
    """Parse a setting as an ISO 8601 date or timestamp. Values without a time zone represent UTC."""
    return datetime.fromisoformat(get_setting(spark, arg_name, default))
