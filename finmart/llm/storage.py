"""Shared storage and bounded summaries that several operators need."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.session import checkpoint_root


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path that the driver and every executor can reach."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then neither repeat the work nor lose it with an executor.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class HashFilter:
    """A bitmap of 64-bit hashes: never misses a member, lets a few others by.

    Its size is fixed (1 MB at 2^23 bits), whatever the number of members, so
    it can go to every task. What passes it must still be joined exactly.
    """

    def __init__(self, hashes: DataFrame, column: str | Column, bits: int = 1 << 23) -> None:
        bit = F.col(column) if isinstance(column, str) else column
        bit = bit.bitwiseAND(F.lit(bits - 1))
        found = (hashes.select(bit.alias("bit"))
                 .groupBy(F.shiftright("bit", 6).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("set")).toArrow())
        self.bits = bits
        self.words = np.zeros(bits // 64, np.int64)
        self.words[found["word"].to_numpy()] = found["set"].to_numpy()

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        bit = hashes.view(np.int64) & (self.bits - 1)
        return (self.words[bit >> 6] >> (bit & 63)) & 1 == 1
