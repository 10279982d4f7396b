"""Deal documents to shards of near equal bytes, equal texts together.

The sizes of groups of equal texts are partitioned by differencing: partial
partitions are combined again and again, the two with the largest spread first,
one's largest part with the other's smallest. Each task does so for its own
groups; the tasks' partial partitions, a few numbers each, are combined in the
same way at the end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.llm.storage import written

SHARDS = 40
ROW_BYTES = 16
ROWS_PER_BUCKET = 1_000_000


def difference(partials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions of as many parts each into one partition.

    ``partials`` has a row of part sizes for each partial partition. Returns the
    final part of each of these parts, and the sizes of the final parts.
    """
    n, parts = partials.shape
    order = [np.argsort(-row, kind="stable") for row in partials]
    sums = [row[o] for row, o in zip(partials, order)]  # parts in falling order
    made: list[tuple[int, int, np.ndarray]] = []
    heap = [(int(s[-1] - s[0]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        total = sums[a] + sums[b][::-1]
        new = np.argsort(-total, kind="stable")
        made.append((a, b, new))
        sums[a] = sums[b] = None
        sums.append(total[new])
        heapq.heappush(heap, (int(sums[-1][-1] - sums[-1][0]), len(sums) - 1))
    labels: dict[int, np.ndarray] = {len(sums) - 1: np.arange(parts)}
    for i in range(len(made) - 1, -1, -1):
        a, b, new = made[i]
        own = np.empty(parts, np.int64)
        own[new] = labels.pop(n + i)
        labels[a], labels[b] = own, own[::-1]
    out = np.empty((n, parts), np.int64)
    for i in range(n):
        out[i, order[i]] = labels[i]
    return out, sums[-1]


def balance(sizes: np.ndarray, parts: int, singles: int = 100) -> np.ndarray:
    """A part for each size.

    Differencing starts from single sizes for the ``singles * parts`` largest,
    and from bunches of similar sizes for the rest, whose spread is small.
    """
    if not len(sizes):
        return np.empty(0, np.int64)
    order = np.argsort(-sizes, kind="stable")
    alone = min(len(sizes), singles * parts)
    bunches = -(-(len(sizes) - alone) // parts)
    table = np.zeros((alone + bunches, parts), np.int64)
    row = np.concatenate([np.arange(alone), alone + np.arange(len(sizes) - alone) // parts])
    column = np.concatenate([np.zeros(alone, np.int64), np.arange(len(sizes) - alone) % parts])
    table[row, column] = sizes[order]
    final, _ = difference(table)
    out = np.empty(len(sizes), np.int64)
    out[order] = final[row, column]
    return out


def shard_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shards: int = SHARDS) -> DataFrame:
    """Each document's size, text CRC, shard and slot in the shard (from 0, no gaps).

    Size is the text's UTF-8 bytes plus 16; a null text counts as an empty one.
    Every input row gets a slot, repeated rows too; documents of equal text share
    a shard. Other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    thin = docs.select(F.col(id_column), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.md5(text).alias("same"))
    groups = thin.groupBy("same").agg(F.sum("size").alias("bytes"))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = pd.concat([pd.DataFrame({"same": [], "bytes": []}).astype({"same": str, "bytes": "int64"}), *batches])
        own = own.sort_values(["bytes", "same"], ascending=False)
        yield pd.DataFrame({"same": own["same"], "bytes": own["bytes"], "task": TaskContext.get().partitionId(),
                            "part": balance(own["bytes"].to_numpy(np.int64), shards)})

    parts = written(groups.mapInPandas(partial, "same string, bytes long, task int, part int"), "shard-parts")
    sums = parts.groupBy("task", "part").agg(F.sum("bytes").alias("bytes")).toPandas()  # one row per task and part
    tasks = {int(t): i for i, t in enumerate(sorted(sums["task"].unique()))}
    table = np.zeros((max(1, len(tasks)), shards), np.int64)
    table[sums["task"].map(tasks).to_numpy(int), sums["part"]] = sums["bytes"]
    final, _ = difference(table)
    where = docs.sparkSession.createDataFrame(
        [(t, p, int(final[i, p])) for t, i in tasks.items() for p in range(shards)], "task int, part int, shard int")
    placed = thin.join(parts.join(F.broadcast(where), ["task", "part"]).select("same", "shard"), "same").drop("same")
    placed = written(placed, "shard-rows")
    buckets = placed.count() // (shards * ROWS_PER_BUCKET) + 1
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64(id_column), F.lit(buckets)))
    before = (placed.groupBy("shard", "bucket").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("count")))
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy(id_column, "size", "text_crc32")) - 1
    return (placed.withColumn("place", place).join(before, ["shard", "bucket"])
            .select(id_column, "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")))
