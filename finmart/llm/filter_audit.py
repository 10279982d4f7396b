"""How filters of documents overlap, whatever order they are applied in.

The statistics come from a byte transducer: a table gives each byte its output
(white space, capital, symbol, start of a code point), and its state, inside a word
or between two. The byte alone decides the state that follows, so a block of texts
goes through the table at once, in a single pass. The word spans that it finds go
into a hash table, where equal hashes count as one word only if their bytes agree.

Which filters a document fails does not depend on their order. So documents are
counted by the set of filters that they fail, and every order is read off from
those few counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.storage import written
from finmart.llm.text_hashes import Block, blocks, mix, span_hashes

SPACE, CAPITAL, SYMBOL, CODE_POINT = 1, 2, 4, 8


@dataclass(frozen=True)
class Rules:
    """A text fails A with too few words, B with too few distinct ones, C with too
    many capitals, D with any of the symbols, E as a copy of an earlier text."""

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 3
    symbols: str = "#$%&*|"
    names: str = "ABCDE"


def output_table(symbols: str) -> np.ndarray:
    """What the transducer puts out for each byte."""
    table = np.zeros(256, np.uint8)
    table[[0x20, *range(0x09, 0x0E)]] |= SPACE
    table[ord("A"):ord("Z") + 1] |= CAPITAL
    table[list(symbols.encode())] |= SYMBOL
    table[[b for b in range(256) if b & 0xC0 != 0x80]] |= CODE_POINT
    return table


def same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the spans from ``a`` and ``b`` of each length hold equal bytes."""
    same, at, left = np.ones(len(a), bool), 0, np.arange(len(a))
    while len(left) > 64 or at < 64 and len(left):
        same[left] &= data[a[left] + at] == data[b[left] + at]
        at += 1
        left = left[same[left] & (length[left] > at)]
    for i in left:  # few and long
        same[i] = data[a[i]:a[i] + length[i]].tobytes() == data[b[i]:b[i] + length[i]].tobytes()
    return same


def distinct_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which words are the first of their spelling in their text.

    All words are put into one hash table at the same time. Of those that want a
    slot the earliest gets it, words that equal it are repeats, and the others go
    on to the next slot.
    """
    first = np.zeros(len(start), bool)
    size = 1 << (2 * len(start) + 1).bit_length()
    table = np.full(size, len(start))
    left, slot = np.arange(len(start)), (mix(hashes + text.astype(np.uint64)) & np.uint64(size - 1)).astype(np.int64)
    while len(left):
        free = table[slot] == len(start)
        table[slot[free][::-1]] = left[free][::-1]  # the earliest is written last
        holder = table[slot]
        repeats = (text[left] == text[holder]) & (hashes[left] == hashes[holder]) & (end[left] - start[left] == end[holder] - start[holder])
        maybe = np.flatnonzero(repeats & (left != holder))
        repeats[maybe] = same_bytes(data, start[left[maybe]], start[holder[maybe]], (end - start)[left[maybe]])
        first[left[left == holder]] = True
        left, slot = left[~repeats], (slot[~repeats] + 1) & (size - 1)
    return first


def text_statistics(block: Block, table: np.ndarray) -> dict[str, np.ndarray]:
    """Words, distinct words, capitals, symbols and code points of each text."""
    out = table[block.data]
    start, end, bounds = block.spans(table & SPACE == 0)
    text = np.repeat(np.arange(len(block)), np.diff(bounds))
    first = distinct_words(block.data, start, end, text, span_hashes(block.data, start, end))
    return {"words": np.diff(bounds), "distinct": np.bincount(text[first], minlength=len(block)),
            "capitals": block.count(out & CAPITAL != 0), "symbols": block.count(out & SYMBOL != 0),
            "code_points": block.count(out & CODE_POINT != 0)}


def failed_filters(docs: DataFrame, rules: Rules = Rules(), id_column: str = "doc_id", text_column: str = "text",
                   part_column: str = "lang") -> DataFrame:
    """Per document: id, part ('' for null), the statistics, and ``failed``, a bit per filter.

    A null text is an empty one. A copy is a text that a row with a smaller id has;
    rows without an id are no copies, and repeated rows none of each other.
    """
    names = ["words", "distinct", "capitals", "symbols", "code_points"]

    def transduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = output_table(rules.symbols)
        for batch in batches:
            for block in blocks(batch.column(2)):
                n = text_statistics(block, table)
                failed = ((n["words"] < rules.min_words) * 1 | (100 * n["distinct"] < rules.min_distinct_percent * n["words"]) * 2
                          | (100 * n["capitals"] > rules.max_capital_percent * n["code_points"]) * 4 | (n["symbols"] > 0) * 8)
                digests = [hashlib.sha256(block.data[low:high]).digest() for low, high in zip(block.bounds, block.bounds[1:])]
                own = slice(block.first_row, block.first_row + len(block))
                yield pa.RecordBatch.from_arrays([batch.column(0)[own], batch.column(1)[own], *(pa.array(n[c].astype(np.int64)) for c in names),
                                                  pa.array(failed.astype(np.int32)), pa.array(digests, pa.binary())],
                                                 names=["id", "part", *names, "failed", "digest"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                       F.col(text_column).alias("text"))
    rows = written(rows.mapInArrow(transduce, "id long, part string, " + ", ".join(f"{c} long" for c in names) + ", failed int, digest binary"),
                   "filter-statistics")
    # Joined by digest and id, a text with many copies is spread over all tasks.
    originals = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("original", F.lit(True))
    is_copy = F.col("original").isNull() & F.col("id").isNotNull()
    return rows.join(originals, ["digest", "id"], "left").select(
        F.col("id").alias(id_column), "part", *names, F.col("failed").bitwiseOR(F.when(is_copy, 16).otherwise(0)).alias("failed"))


def audit_orders(failed: DataFrame, names: str = Rules.names) -> DataFrame:
    """What each filter does at each step of every order, per part.

    ``failed`` has a row per document: part, failed (a bit for each of ``names``),
    good and toxic. Returns part, filter_order, step, the documents kept after the
    step and removed by it, those that fail its filter but were removed earlier
    (redundant) or that fail no other (unique_fails), the good and toxic ones among
    the removed, and ``shapley``, what its filter removes in all orders together.
    """
    n = len(names)
    orders = ["".join(o) for o in permutations(names)]
    schema = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
              "good_lost long, toxic_lost long, shapley long")
    counts = failed.groupBy("part", "failed").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    def audit(cells: pd.DataFrame) -> pd.DataFrame:
        """One part: at most a row for each set of filters."""
        by_set = np.zeros((1 << n, 3), np.int64)
        by_set[cells["failed"]] = cells[["n", "good", "toxic"]]
        sets, total, rows = np.arange(1 << n), int(cells["n"].sum()), []
        for order in orders:
            gone = np.zeros(1 << n, bool)
            for step, name in enumerate(order, 1):
                bit = 1 << names.index(name)
                fails = sets & bit != 0
                removed, good, toxic = by_set[fails & ~gone].sum(axis=0)
                redundant, gone = by_set[fails & gone, 0].sum(), gone | fails
                rows.append((cells["part"].iloc[0], order, step, total - by_set[gone, 0].sum(), removed, redundant, by_set[bit, 0], good, toxic, name))
        found = pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "name"])
        return found.assign(shapley=found.groupby("name")["removed"].transform("sum")).drop(columns="name")

    return counts.groupBy("part").applyInPandas(audit, schema)


def filter_interactions(docs: DataFrame, labels: DataFrame, rules: Rules = Rules(), id_column: str = "doc_id",
                        text_column: str = "text", part_column: str = "lang") -> DataFrame:
    """``audit_orders`` of all documents; good and toxic ones are those that ``labels`` marks
    with quality or toxic 1."""
    known = labels.groupBy(id_column).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_orders(failed_filters(docs, rules, id_column, text_column, part_column).join(known, id_column, "left"), rules.names)
