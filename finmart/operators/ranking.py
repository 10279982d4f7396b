"""Positions and top-k lists.

``top_per_tenant`` numbers rows inside each tenant and keeps the first ``k``;
Spark plans the ``row_number() <= k`` filter as a partial window group limit,
so each map task forwards at most ``k`` rows per tenant and a tenant holding a
third of the data never lands whole in one task.

``global_position`` numbers all rows of a table in one total order without a
single-partition window: rows are range-partitioned on the order, numbered
within their partition, and offset by the sizes of the partitions before
them. The numbered rows are checkpointed first so the partition boundaries
(chosen by sampling) stay fixed between the counting and the numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.session import checkpoint_root

_LOCAL_BITS = 33


def by_text(column: str, collation: str | None = None) -> Column:
    """A text column to order by: in binary order, or by a collation of Spark's, such as
    ``UNICODE`` or ``pt``, under which ``Água`` stands next to ``Agua``."""
    return F.collate(F.col(column), collation) if collation else F.col(column)


def top_per_tenant(df: DataFrame, order: list[Column], k: int | None, name: str = "posicao",
                   tenant: str = "empresa_id") -> DataFrame:
    """Rank rows per tenant by ``order`` (which must end in a unique
    tie-break) into column ``name``, keeping ranks up to ``k`` (all if None)."""
    w = Window.partitionBy(tenant).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col(name) <= k)
    return ranked


def global_position(df: DataFrame, order: list[Column], name: str = "posicao") -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total ``order``
    (which must end in a unique tie-break)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(parts, *order)
                .sortWithinPartitions(*order)
                .withColumn("__mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    with_part = (numbered
                 .withColumn("__part", F.shiftright(F.col("__mid"), _LOCAL_BITS))
                 .withColumn("__local", F.col("__mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    sizes = with_part.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the size of this table is bounded by ``parts``.
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__offset"))
    return (with_part.join(F.broadcast(offsets), "__part")
            .withColumn(name, (F.col("__offset") + F.col("__local") + 1).cast("int"))
            .drop("__mid", "__part", "__local", "__offset"))
