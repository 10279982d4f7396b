"""Remove passages that repeat across documents, by content-defined line chunks.

A chunk begins at every line and ends once it has a passage's words, and one ends
at every line and begins likewise. Where a chunk lies depends on its own lines
alone, so whatever stands around a passage, and wherever copies of it were edited,
each repeated stretch of passage length is made up of chunks that repeat. Chunks
with equal hashes are compared by SHA-256 of their text, and the lines of all but
the first occurrence are removed. Lines without a word are no part of a chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from finmart.llm.storage import written

#: Repeated stretches of fewer words are left, since short formulas repeat in clean texts.
PASSAGE_WORDS = 50


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def repeated_chunks(lines: DataFrame, passage_words: int) -> DataFrame:
    """Chunks that may repeat: (key, low, high), lines ``low`` to ``high``.

    ``lines`` has a row per document, ``key`` and ``lines``, an array of structs
    of each line's hash ``h`` and number of words ``w``.
    """
    by_key = Window.partitionBy("key")
    each = lines.select("key", F.posexplode("lines").alias("at", "line")).select("key", "at", "line.*").where("w > 0")
    each = each.withColumn("upto", F.sum("w").over(by_key.orderBy("at"))).withColumn("before", F.col("upto") - F.col("w"))

    def chunk(over: WindowSpec, besides: Column) -> Column:
        words = F.sum("w").over(over)
        return F.when(words - besides >= passage_words, F.struct(
            F.min("at").over(over).alias("low"), F.max("at").over(over).alias("high"), F.xxhash64(F.collect_list("h").over(over)).alias("hash")))

    from_here = chunk(by_key.orderBy("before").rangeBetween(0, passage_words - 1), F.lit(0))
    # Without its last line, such a chunk is still long enough; others also begin at a line as above.
    up_to_here = chunk(by_key.orderBy("upto").rangeBetween(1 - passage_words, 0), F.col("w"))
    chunks = (each.select("key", from_here.alias("from_here"), up_to_here.alias("up_to_here"))
              .select("key", F.explode(F.array("from_here", "up_to_here")).alias("chunk")).where("chunk is not null").select("key", "chunk.*"))
    chunks = written(chunks, "dedup-chunks")
    repeated = chunks.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    return chunks.join(repeated, "hash", "left_semi").select("key", "low", "high")


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """The documents without passages that stand earlier, by document id and line.

    All columns and rows are kept. A line is removed if it lies in a stretch of
    at least ``passage_words`` words whose lines all stand in the same order
    before it; ``removed_lines`` counts them. Null texts
    stay null, empty ones empty. Repeated rows are treated as one document, so
    each keeps what the first of them keeps.
    """
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    keyed = docs.withColumn("_key", key)
    hashes = F.transform(_lines(F.col(text_column)), lambda line: F.struct(
        F.xxhash64(line).alias("h"), F.regexp_count(line, F.lit(r"\S+")).alias("w")))
    lines = keyed.where(F.col(text_column).isNotNull()).select(F.col("_key").alias("key"), hashes.alias("lines")).dropDuplicates(["key"])
    by_doc = repeated_chunks(lines, passage_words).groupBy(F.col("key").alias("_key")).agg(F.collect_list(F.struct("low", "high")).alias("chunks"))
    with_word = F.transform(_lines(F.col(text_column)), lambda line: F.when(line.rlike(r"\S"), line))
    # The text is split once, outside the inner function.
    digests = F.transform(F.array(F.struct(with_word.alias("lines"), "chunks")), lambda doc: F.transform(doc["chunks"], lambda c: F.struct(
        c["low"].alias("low"), c["high"].alias("high"),
        F.unhex(F.sha2(F.array_join(F.slice(doc["lines"], c["low"] + 1, c["high"] - c["low"] + 1), "\n"), 256)).alias("digest"))))[0]
    compared = written(keyed.select("_key", text_column).dropDuplicates(["_key"]).join(by_doc, "_key")
                       .select(F.col("_key").alias("key"), F.explode(digests).alias("chunk")).select("key", "chunk.*"), "dedup-digests")
    first = compared.groupBy("digest").agg(F.min(F.struct("key", "low", "high")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = compared.join(first, "digest").where((F.col("key") != F.col("first.key")) | (F.col("low") > F.col("first.high"))).select("key", "low", "high")
    order = Window.partitionBy("key").orderBy("low", "high")
    reached = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = (F.col("low") > F.coalesce(reached, F.lit(-2)) + 1).cast("int")
    stretches = (later.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(order)).groupBy("key", "stretch")
                 .agg(F.min("low").alias("low"), F.max("high").alias("high")))
    removed = stretches.groupBy(F.col("key").alias("_key")).agg(F.collect_list(F.struct("low", "high")).alias("_removed"))
    kept = F.filter(_lines(F.col(text_column)), lambda line, i: ~F.exists("_removed", lambda r: i.between(r["low"], r["high"])))
    n_removed = F.aggregate("_removed", F.lit(0), lambda n, r: n + r["high"] - r["low"] + 1)
    return (keyed.join(removed, "_key", "left")
            .select(*[F.when(F.col("_removed").isNull(), F.col(c)).otherwise(F.array_join(kept, "\n")).alias(c) if c == text_column else F.col(c)
                      for c in docs.columns], F.coalesce(n_removed, F.lit(0)).alias("removed_lines")))
