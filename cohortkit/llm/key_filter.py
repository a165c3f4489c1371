"""A filter of fixed size that tells which 64-bit keys may belong to a set.

Built by Spark as bitmaps, at most `2 ** bits / 8` bytes whatever the data, so
it can go to every executor. A key of the set always passes; others pass more
often as the set grows, so callers follow up with an exact join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

BUCKET_BITS = 15  # of Spark's bitmap functions


class KeyFilter:
    def __init__(self, bitmap: np.ndarray, bits: int):
        self.bitmap, self.bits = bitmap, bits

    @classmethod
    def of(cls, keys: DataFrame, column: str, bits: int = 24) -> KeyFilter:
        spot = F.shiftrightunsigned(F.col(column), 64 - bits)
        parts = (keys.select(spot.alias("spot"))
                 .groupBy(F.shiftright("spot", BUCKET_BITS).alias("bucket"))
                 .agg(F.bitmap_construct_agg(F.col("spot").bitwiseAND(F.lit(2**BUCKET_BITS - 1))).alias("bitmap"))
                 .collect())  # one row per bucket: 2 ** (bits - 15) at most
        bitmap = np.zeros(2 ** (bits - 3), np.uint8)
        size = 2 ** (BUCKET_BITS - 3)
        for row in parts:
            bitmap[row.bucket * size:(row.bucket + 1) * size] = np.frombuffer(row.bitmap, np.uint8)
        return cls(bitmap, bits)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        spots = keys.view(np.uint64) >> np.uint64(64 - self.bits)
        return (self.bitmap[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def may_hold(self, key: Column) -> Column:
        """The test as a column; false for a null key."""
        def test(keys: pa.Array) -> pa.Array:
            found = self.holds(keys.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            return pa.array(found & ~keys.is_null().to_numpy(zero_copy_only=False))

        test.__annotations__ = {"keys": pa.Array, "return": pa.Array}
        return F.arrow_udf(test, BooleanType())(key)
