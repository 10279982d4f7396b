"""Quality rules: text statistics and a robust multivariate outlier test.

For every language and source the minimum-covariance-determinant estimate finds
the centre and covariance of the three quarters of texts that lie closest
together. Texts far from that centre by Mahalanobis distance are rejected.
Concentration steps run on all groups at once as grouped aggregates, from two
starts, and the start that ends with the smaller determinant wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.llm.storage import written
from finmart.llm.text_hashes import NOT_NEWLINE, NOT_SPACE, blocks, mix, span_hashes, windows

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
MIN_WORDS = 50
CORE_SHARE = 0.75
STEPS = 5
#: A group's rows are joined to its values in up to so many parts, of about so many rows at least, so that no task gets a whole large group.
PARTS, PART_ROWS = 64, 200
#: Chi-squared with five degrees of freedom: the median, and the value that one in 100,000 exceeds.
CHI2_MEDIAN, CHI2_LIMIT = 4.351, 30.86
#: Least standard deviation of each statistic below, so that a group of nearly equal texts rejects no near neighbour.
FEATURES = {"length": 0.3, "word_length": 0.05, "symbols": 0.1, "repeated_lines": 0.1, "repeated_words": 0.1}
#: The least variances are widened by this number over that of a group's texts, as few texts show little of its spread.
FEW_TEXTS = 25

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: how often it is in its text, and whether it is the first."""
    _, first, place, n = np.unique(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True,
                                   return_inverse=True, return_counts=True)
    is_first = np.zeros(len(hashes), bool)
    is_first[first] = True
    return n[place], is_first


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Append the columns ``COUNTS`` in place of the text; a null text has no words."""
    others = [c for c in docs.columns if c != text_column]
    schema = docs.select(*others).schema
    for name in COUNTS:
        schema = schema.add(name, "long")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: np.zeros(batch.num_rows, np.int64) for name in COUNTS}
            for block in blocks(batch.column(batch.num_columns - 1)):
                rows = slice(block.first_row, block.first_row + len(block))
                start, end, first = block.spans(NOT_SPACE)
                out["n_words"][rows] = np.diff(first)
                in_word = NOT_SPACE[block.data] & ((block.data & 0xC0) != 0x80)
                out["word_chars"][rows] = block.count(in_word)
                out["n_symbols"][rows] = block.count(SYMBOLS[block.data])

                low, high, first_line = block.spans(NOT_NEWLINE)
                text = np.repeat(np.arange(len(block)), np.diff(first_line))
                with_word = np.searchsorted(start, low) < np.searchsorted(start, high)
                _, is_first = _repeats(span_hashes(block.data, low, high)[with_word], text[with_word])
                out["n_dup_lines"][rows] = np.bincount(text[with_word][~is_first], minlength=len(block))

                triples, bounds = windows(span_hashes(block.data, start, end), first, 3)
                text = np.repeat(np.arange(len(block)), np.diff(bounds))
                n, _ = _repeats(triples, text)
                at = (np.arange(len(triples)) + np.repeat(first[:-1] - bounds[:-1], np.diff(bounds)))[n > 1]
                repeated = np.zeros(len(start) + 1, np.int64)
                for k in range(3):
                    repeated[at + k] = 1
                total = np.concatenate([[0], np.cumsum(repeated)])
                out["n_repeat_words"][rows] = total[first[1:]] - total[first[:-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, out.values())], names=schema.names)

    return docs.select(*others, text_column).mapInArrow(measure, schema)


def _distance(centre: str, precision: str) -> Column:
    """Squared Mahalanobis distance of the statistics to a group's estimate."""
    off = [F.col(name) - F.col(centre)[i] for i, name in enumerate(FEATURES)]
    p = len(off)
    return sum((F.col(precision)[i * p + j] * off[i] * off[j] * (1 if i == j else 2) for i in range(p) for j in range(i, p)), F.lit(0.0))


def _join_values(rows: DataFrame, values: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join one row of values per key to the rows, which carry their ``part`` of ``parts``."""
    return rows.join(values.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))), [*keys, "part"], how)


def _estimates(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Centre, inverse covariance and log determinant of each group of rows."""
    names = list(FEATURES)
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    moments = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.array(*[F.avg(n) for n in names]).alias("centre"),
                                      F.array(*[F.covar_pop(names[i], names[j]) for i, j in pairs]).alias("covariance"))
    least = np.diag([s * s for s in FEATURES.values()])

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            inverse, volume = [], []
            for values, n in zip(frame.pop("covariance"), frame.pop("n")):
                full = np.zeros((len(names), len(names)))
                for (i, j), v in zip(pairs, values):
                    full[i, j] = full[j, i] = v
                full += least * (1 + FEW_TEXTS / n)
                inverse.append(np.linalg.inv(full).ravel())
                volume.append(np.linalg.slogdet(full)[1])
            yield frame.assign(precision=inverse, volume=volume)

    kinds = dict(rows.dtypes)
    schema = ", ".join(f"`{k}` {kinds[k]}" for k in keys) + ", centre array<double>, precision array<double>, volume double"
    return moments.mapInPandas(invert, schema)


def core_estimates(rows: DataFrame, group: list[str]) -> DataFrame:
    """The minimum-covariance-determinant estimate of each group, and its scale.

    ``rows`` have the columns of ``group``, with the number of its ``parts`` among
    them, the statistics and a ``part`` below that number.
    """
    everything = rows.select(*group, "part", *FEATURES, F.explode(F.array(F.lit(0), F.lit(1))).alias("begin"))
    middle = rows.groupBy(*group).agg(F.percentile_approx("length", 0.5, 1000).alias("middle"))
    near = _join_values(rows, middle, group).where(F.abs(F.col("length") - F.col("middle")) <= 1)
    near = near.select(*group, "part", *FEATURES, F.lit(1).alias("begin"))
    model = written(_estimates(everything.where("begin = 0").unionByName(near), [*group, "begin"]), "quality-start")
    for _ in range(STEPS):
        away = _join_values(everything, model, [*group, "begin"]).withColumn("away", _distance("centre", "precision"))
        away = away.select(*group, "begin", "part", *FEATURES, "away")
        core = away.groupBy(*group, "begin").agg(F.percentile_approx("away", CORE_SHARE, 1000).alias("most"))
        model = written(_estimates(_join_values(away, core, [*group, "begin"]).where("away <= most"), [*group, "begin"]), "quality-step")
    best = model.groupBy(*group).agg(F.min_by(F.struct("centre", "precision"), F.struct("volume", "begin")).alias("best")).select(*group, "best.*")
    scale = (_join_values(rows, best, group).groupBy(*group)
             .agg((F.percentile_approx(_distance("centre", "precision"), 0.5, 1000) / CHI2_MEDIAN).alias("scale")))
    return best.join(scale, group)


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """The text statistics, ``base_failed``, ``distance`` and ``kept`` of every text.

    Texts of under 50 words, or with over half of their words in repeated
    three-word windows, fail the base rules; they do not enter the estimates and
    have no distance. Every source in a language is judged by its own texts alone,
    however few. Null is a language or source of its own; every input row gives
    one row, repeated rows too.
    """
    lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in (lang_column, source_column))
    counted = text_statistics(docs.select(F.col(id_column), lang.alias("lang"), source.alias("source"), F.col(text_column).alias("text")))
    words = F.greatest(F.col("n_words"), F.lit(1))
    counted = counted.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "length": F.log(words), "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbols": F.sqrt(F.col("n_symbols") / words), "repeated_lines": F.sqrt(F.col("n_dup_lines") / words),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / words)})
    counted = written(counted, "quality-statistics")
    parts = F.least(F.lit(PARTS), F.ceil(F.count("*") / PART_ROWS)).cast("int")
    group = ["lang", "source", "parts"]
    groups = written(counted.groupBy("lang", "source").agg(parts.alias("parts")), "quality-groups")
    grouped = counted.join(groups, ["lang", "source"]).withColumn("part", F.pmod(F.xxhash64(id_column, "n_words"), F.col("parts")).cast("int"))
    estimates = core_estimates(grouped.where(~F.col("base_failed")), group)
    distance = F.when(~F.col("base_failed"), F.sqrt(_distance("centre", "precision") / F.greatest(F.col("scale"), F.lit(1.0))))
    return (_join_values(grouped, estimates, group, "left").withColumn("distance", distance)
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= math.sqrt(CHI2_LIMIT)))
            .select(id_column, *COUNTS, "base_failed", "distance", "kept"))
