"""Find benchmark passages inside documents by a prefix-filtered set join.

An item is cut into windows of 13 consecutive words (a shorter item is one
window). A window occurs in a document only if all of its shingles do, so it is
enough to look for the one that is rarest in the corpus: the necessary prefix
of the window's shingles in order of rarity. Documents give their positions of
such shingles, the place of the shingle in the window bounds where the window
may lie, and the words there are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.storage import HashFilter, written
from finmart.llm.text_hashes import LOWER_OR_DIGIT, Block, blocks, span_hashes, windows

WINDOW_WORDS = 13
SHINGLE_WORDS = 4


def _words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    start, end, first = block.spans(LOWER_OR_DIGIT)
    return start, end, first, span_hashes(block.data, start, end)


def _text(block: Block, start: np.ndarray, end: np.ndarray) -> list[str]:
    data = block.data
    return [data[s:e].tobytes().decode("utf-8", "replace") for s, e in zip(start, end)]


def item_windows(items: DataFrame, item_column: str, text_column: str, window: int = WINDOW_WORDS) -> DataFrame:
    """Each window of each item with its shingles: item, words, size, shingle, place."""
    schema = "item string, words array<string>, size int, shingles array<long>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_pylist()
            rows: list[tuple] = []
            for block in blocks(batch.column(1), lower=True):
                start, end, first, hashes = _words(block)
                for i in range(len(block)):
                    a, b = first[i], first[i + 1]
                    words = _text(block, start[a:b], end[a:b])
                    for at in range(max(1, b - a - window + 1) if b > a else 0):
                        own = hashes[a + at:min(b, a + at + window)]
                        size = min(SHINGLE_WORDS, len(own))
                        shingles, _ = windows(own, np.array([0, len(own)]), size)
                        rows.append((names[block.first_row + i], words[at:at + window], size, shingles.view(np.int64)))
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.string(), pa.list_(pa.string()), pa.int32(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["item", "words", "size", "shingles"])

    return items.select(F.col(item_column).cast("string"), text_column).mapInArrow(cut, schema)


def _shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of exactly ``size`` words and the number of their first word."""
    found, bounds = windows(hashes, first, size)
    at = np.arange(len(found)) + np.repeat(first[:-1] - bounds[:-1], np.diff(bounds))
    whole = np.repeat(np.diff(first) >= size, np.diff(bounds))
    return found[whole], at[whole]


def shingle_counts(docs: DataFrame, text_column: str, wanted: HashFilter, sizes: list[int]) -> DataFrame:
    """How often each wanted shingle stands in the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for block in blocks(batch.column(0), lower=True):
                _, _, first, hashes = _words(block)
                for size in sizes:
                    shingles, _ = _shingles(hashes, first, size)
                    found.append(shingles[wanted(shingles)])
            shingles, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(n)], names=["shingle", "n"])

    return docs.select(text_column).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def shingle_places(docs: DataFrame, id_column: str, text_column: str, wanted: HashFilter, sizes: list[int],
                   window: int) -> DataFrame:
    """One row per document with the places of its wanted shingles.

    ``near`` holds the words around a shingle as far as any window with it can
    reach, and ``before`` how many of them stand before it.
    """
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int32()), ("near", pa.list_(pa.string()))])
    schema = (f"doc {dict(docs.dtypes)[id_column]}, row long, n_words long, "
              "places array<struct<shingle: long, at: long, before: int, near: array<string>>>")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            n_words = np.zeros(batch.num_rows, np.int64)
            places: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for block in blocks(batch.column(1), lower=True):
                start, end, first, hashes = _words(block)
                n_words[block.first_row:block.first_row + len(block)] = np.diff(first)
                for size in sizes:
                    shingles, at = _shingles(hashes, first, size)
                    hit = wanted(shingles)
                    shingles, at = shingles[hit].view(np.int64), at[hit]
                    for shingle, word, i in zip(shingles, at, np.searchsorted(first, at, "right") - 1):
                        low = max(first[i], word - window + size)
                        high = min(first[i + 1], word + window)
                        places[block.first_row + i].append({
                            "shingle": shingle, "at": word - first[i], "before": word - low,
                            "near": _text(block, start[low:high], end[low:high])})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.arange(row, row + batch.num_rows)), pa.array(n_words),
                 pa.array(places, pa.list_(place))], names=["doc", "row", "n_words", "places"])
            row += batch.num_rows

    return docs.select(id_column, text_column).mapInArrow(find, schema)


def find_contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text",
                       window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: its words, those inside an item's window, and the items.

    Returns ``n_words``, ``n_hit``, ``spans`` (start and end word of each hit
    window) and ``items`` (sorted) beside the document id. Every input row gives
    one row: null and empty texts have no words, repeated rows count each.
    Items without words, or with a null text, have no window. Rows whose item id
    is null are left out, as a result could not name them.
    """
    named = items.where(F.col(item_column).isNotNull())
    cut = written(item_windows(named, item_column, item_text_column, window), "item-windows")
    sizes = sorted(r["size"] for r in cut.select("size").distinct().collect())  # at most SHINGLE_WORDS values
    each = cut.select("item", "words", "size", F.posexplode("shingles").alias("offset", "shingle"))
    counts = shingle_counts(docs, text_column, HashFilter(each, "shingle"), sizes)
    rarest = F.min_by(F.struct("shingle", "offset"), F.struct(F.coalesce("n", F.lit(0)), "shingle", "offset"))
    prefix = written(each.join(counts, "shingle", "left").groupBy("item", "words").agg(rarest.alias("rarest"))
                     .select("item", "words", "rarest.*"), "item-prefixes")
    places = shingle_places(docs, id_column, text_column, HashFilter(prefix, "shingle"), sizes, window)
    places = places.select("doc", "row", "n_words", F.explode_outer("places").alias("place")).select("doc", "row", "n_words", "place.*")
    start, length = F.col("at") - F.col("offset"), F.size("words")
    fits = (F.col("before") >= F.col("offset")) & (start + length <= F.col("n_words"))
    same = F.slice("near", F.greatest(F.col("before") - F.col("offset"), F.lit(0)) + 1, length) == F.col("words")
    found = places.join(prefix.withColumnRenamed("shingle", "wanted"), (F.col("shingle") == F.col("wanted")) & fits & same, "left")
    hit = F.when(F.col("item").isNotNull(), F.struct(start.alias("start"), (start + length).alias("end")))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach"))
    covered = F.aggregate("spans", zero, lambda so_far, span: F.struct(
        (so_far["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], so_far["reach"]))).alias("n"),
        F.greatest(span["end"], so_far["reach"]).alias("reach")), lambda so_far: so_far["n"])
    return (found.groupBy("row").agg(F.first("doc").alias(id_column), F.first("n_words").alias("n_words"),
                                     F.array_sort(F.collect_set(hit)).alias("spans"),
                                     F.array_sort(F.collect_set("item")).alias("items"))
            .select(id_column, "n_words", covered.alias("n_hit"), "spans", "items"))
