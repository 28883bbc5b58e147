"""HMAC-SHA256 (RFC 2104) implemented with built-in Spark functions."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


def _padded_key(spark: SparkSession, key: bytes, pad: int) -> Column:
    """Return the key block as a scalar subquery; a literal would leak into plans and event logs."""
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    block = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
    return spark.createDataFrame(pa.table({"block": [block]})).scalar()


def hmac_sha256(spark: SparkSession, key: str, message: Column) -> Column:
    """Compute the lowercase hex HMAC of UTF-8 text without exposing the key in query plans."""
    inner_key = _padded_key(spark, key.encode(), _INNER_PAD)
    outer_key = _padded_key(spark, key.encode(), _OUTER_PAD)
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)
