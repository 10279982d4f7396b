"""Groups of documents with similar sets of word n-grams, exactly.

Documents with equal sets are one node. For two similar sets, the rarest n-grams
of one must hold one of the other's, so only those prefixes are compared, and
the places of a shared n-gram bound what the sets can have in common. To verify
a pair, the order of all n-grams (by hash) is cut into fragments; each fragment's
partial overlap is counted on its own, and the counts are summed per pair.

A large group of near copies would give a pair for any two of them. Instead, each
shared n-gram first links its documents to one of them, the nearest to what they
have in common. After that only pairs from different components are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.llm.components import connected_components
from finmart.llm.storage import HashFilter, written
from finmart.llm.text_hashes import NOT_SPACE, blocks, mix, span_hashes, windows

FRAGMENTS = 8
RARITY_BITS, RARITY_PARTS = 21, 64
#: Filters of n-grams have about a bit for each, from 1 to 32 MB.
LEAST_FILTER_BITS, MOST_FILTER_BITS = 23, 28
NODE_BITS = 1 << 25


def _sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The distinct n-grams of some texts at a time, as ascending hashes per text.

    Returns the first text's row, all n-grams, and where each text's begin, with the end of the last.
    """
    for block in blocks(column, lower=True):
        start, end, first = block.spans(NOT_SPACE)
        grams, bounds = windows(span_hashes(block.data, start, end), first, words)
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            grams[low:high].sort()
        new = np.ones(len(grams), bool)
        new[1:] = grams[1:] != grams[:-1]
        new[bounds[:-1][bounds[:-1] < len(grams)]] = True
        yield block.first_row, grams[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _nodes(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each whole set; 0 if it is empty."""
    nodes, size = np.zeros(len(bounds) - 1, np.uint64), np.diff(bounds)
    full = size > 0
    if full.any():
        nodes[full] = mix(np.bitwise_xor.reduceat(mix(grams), bounds[:-1][full]) + size[full].astype(np.uint64))
    return nodes.view(np.int64)


def _slot(grams: np.ndarray) -> np.ndarray:
    """Where ``gram_rarity`` counts n-grams: by their first bits, as hash filters go by the last."""
    return (grams >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def gram_rarity(docs: DataFrame, text_column: str, words: int) -> np.ndarray:
    """In how many documents the n-grams of each hash slot are, summed.

    Slots are fixed in number. They only rank n-grams, common ones last, so it
    does no harm that rare ones share them. Each task sends its counts once, in
    parts that are added up apart.
    """
    part = (1 << RARITY_BITS) // RARITY_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.uint32)
        for batch in batches:
            for _, grams, _ in _sets(batch.column(0), words):
                np.add.at(total, _slot(grams), np.uint32(1))
        counts = np.minimum(total, 65_535).astype(np.uint16).reshape(RARITY_PARTS, part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(RARITY_PARTS)), pa.array([c.tobytes() for c in counts])], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[i] = sums.get(i, 0) + np.frombuffer(counts.as_buffer(), np.uint16).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([c.tobytes() for c in sums.values()], pa.binary())], names=["part", "counts"])

    schema = "part long, counts binary"
    found = docs.select(text_column).mapInArrow(count, schema).repartition(RARITY_PARTS, "part").mapInArrow(add, schema).toArrow()
    rarity = np.zeros((RARITY_PARTS, part), np.int32)
    for i, counts in zip(found["part"].to_pylist(), found["counts"]):
        rarity[i] = np.minimum(np.frombuffer(counts.as_buffer(), np.int64), 2**31 - 1)
    return rarity.ravel()


def _prefix_length(size, percent: int):
    """How many of a set's rarest n-grams must hold one of any similar set's; one for an empty set."""
    return size - -(-percent * size // 100) + 1


def prefixes(docs: DataFrame, id_column: str, text_column: str, words: int, percent: int, rarity: np.ndarray) -> DataFrame:
    """Per document: id, digest of its text, node (a hash of its set), size and rarest n-grams."""
    schema = "id long, digest long, node long, size long, prefix array<long>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            rarest = []
            for row, grams, bounds in _sets(batch.column(2), words):
                size, rank = np.diff(bounds), rarity[_slot(grams)]
                nodes[row:row + len(size)], sizes[row:row + len(size)] = _nodes(grams, bounds), size
                for low, n, kept in zip(bounds.tolist(), size.tolist(), _prefix_length(size, percent).tolist()):
                    rarest.append(grams[low + np.argsort(rank[low:low + n], kind="stable")[:kept]].view(np.int64))
            bounds = np.concatenate([[0], np.cumsum([len(p) for p in rarest])]).astype(np.int32)
            prefix = pa.ListArray.from_arrays(bounds, np.concatenate([np.empty(0, np.int64), *rarest]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(nodes), pa.array(sizes), prefix],
                                             names=["id", "digest", "node", "size", "prefix"])

    return docs.select(F.col(id_column).cast("long"), F.xxhash64(text_column), text_column).mapInArrow(find, schema)


def filter_bits(n: int) -> int:
    """How many bits a filter of up to ``n`` n-grams has, so that it does not fill up as texts grow."""
    return 1 << min(max(n.bit_length(), LEAST_FILTER_BITS), MOST_FILTER_BITS)


def shared_places(nodes: DataFrame, percent: int) -> DataFrame:
    """Where n-grams that several nodes' prefixes hold stand: gram, node, size, rest.

    ``rest`` is how many n-grams the set has from there on, in order of rarity.
    """
    shared = nodes.select(F.explode("prefix").alias("gram")).groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    length = F.col("size") - F.ceil(percent * F.col("size") / 100) + 1
    is_shared = HashFilter(shared, "gram", filter_bits(nodes.agg(F.sum(length)).first()[0] or 0))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column(2).flatten().to_numpy()
            length = np.diff(batch.column(2).offsets.to_numpy())
            row = np.repeat(np.arange(batch.num_rows), length)
            at = np.arange(len(grams)) - np.repeat(np.cumsum(length) - length, length)
            kept = is_shared(grams)
            size = batch.column(1).to_numpy()[row[kept]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (grams[kept], batch.column(0).to_numpy()[row[kept]], size, size - at[kept])],
                names=["gram", "node", "size", "rest"])

    return nodes.select("node", "size", "prefix").mapInArrow(keep, "gram long, node long, size long, rest long")


def fragments(docs: DataFrame, text_column: str, words: int, wanted: DataFrame) -> DataFrame:
    """The sets of the wanted nodes (node, digest of a text) in fragments: node, fragment, grams.

    Only texts with such a digest are cut into n-grams again.
    """
    has_digest, has_node = HashFilter(wanted, "digest", NODE_BITS), HashFilter(wanted, "node", NODE_BITS)
    step = np.uint64((1 << 64) // FRAGMENTS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            texts = batch.column(1).filter(pa.array(has_digest(batch.column(0).to_numpy())))
            for _, grams, bounds in _sets(texts, words):
                rows: list[tuple] = []
                nodes = _nodes(grams, bounds)
                for i in np.flatnonzero(has_node(nodes) & (np.diff(bounds) > 0)).tolist():
                    node, own = int(nodes[i]), grams[bounds[i]:bounds[i + 1]]
                    if node not in done:
                        done.add(node)
                        parts = np.split(own, np.searchsorted(own, np.arange(1, FRAGMENTS, dtype=np.uint64) * step))
                        rows += [(node, k, part.view(np.int64)) for k, part in enumerate(parts) if len(part)]
                columns = list(zip(*rows)) or [()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.list_(pa.int64())))],
                                                 names=["node", "fragment", "grams"])

    return (docs.select(F.xxhash64(text_column), text_column).mapInArrow(cut, "node long, fragment int, grams array<long>")
            .dropDuplicates(["node", "fragment"]))


def _may_be_similar(percent: int) -> Column:
    """Whether sets ``x`` and ``y``, whose first shared n-gram this is, can reach the threshold."""
    least = percent * (F.col("x.size") + F.col("y.size"))
    return ((100 + percent) * F.least("x.rest", "y.rest") >= least) & \
        (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))


def candidates(joined: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b, sizes) whose prefixes have enough in common.

    If two sets share at least n grams, their prefixes of size - n + k grams
    share at least k of them.
    """
    pairs = written(joined.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct(), "shared-pairs")
    in_pairs = HashFilter(pairs.select(F.explode(F.array("a", "b")).alias("node")), "node", NODE_BITS)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_pairs(batch.column(0).to_numpy())))

    nodes = nodes.mapInArrow(keep, nodes.schema)
    side = [nodes.select(F.col("node").alias(x), F.col("size").alias(f"{x}_size"), F.col("prefix").alias(f"{x}_prefix")) for x in "ab"]
    least = F.ceil(percent * (F.col("a_size") + F.col("b_size")) / (100 + percent))
    extra = F.least(F.size("a_prefix") - F.col("a_size"), F.size("b_prefix") - F.col("b_size"))
    return (pairs.join(side[0], "a").join(side[1], "b").where(F.size(F.array_intersect("a_prefix", "b_prefix")) >= least + extra)
            .select("a", "b", (F.col("a_size") + F.col("b_size")).alias("sizes")))


def verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, text_column: str, words: int, percent: int) -> DataFrame:
    """The pairs whose summed partial overlaps reach the threshold."""
    pairs = written(pairs, "pairs")
    wanted = nodes.select("node", "digest").join(pairs.select(F.explode(F.array("a", "b")).alias("node")), "node", "left_semi")
    sets = fragments(docs, text_column, words, written(wanted, "wanted-sets"))
    pairs = pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))))
    left = sets.select(F.col("node").alias("a"), "fragment", F.col("grams").alias("a_grams"))
    right = sets.select(F.col("node").alias("b"), "fragment", F.col("grams").alias("b_grams"))
    partial = pairs.join(left, ["a", "fragment"]).join(right, ["b", "fragment"]).select(
        "a", "b", "sizes", F.size(F.array_intersect("a_grams", "b_grams")).alias("overlap"))
    return (partial.groupBy("a", "b", "sizes").agg(F.sum("overlap").alias("overlap"))
            .where((100 + percent) * F.col("overlap") >= percent * F.col("sizes")).select("a", "b"))


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the least id of its group.

    Two documents are linked when their sets of ``words``-word n-grams have at
    least ``percent`` % of their union in common; a group is what links reach. A
    text of fewer words is one n-gram; null and empty texts have none and are
    linked with nothing. Ids are whole numbers. Every row gives one row; rows
    without an id are linked to others, but give no group its id.
    """
    found = written(prefixes(docs, id_column, text_column, words, percent, gram_rarity(docs, text_column, words)), "set-prefixes")
    nodes = written(found.where("size > 0").select("node", "digest", "size", "prefix").dropDuplicates(["node"]), "set-nodes")
    places = written(shared_places(nodes, percent), "shared-places")

    place = F.struct("node", "size", "rest")
    nearest = F.struct((100 + percent) * F.col("rest") - percent * F.col("size"), "node")
    centres = places.groupBy("gram").agg(F.max_by(place, nearest).alias("centre")).select("gram", "centre.*")
    star = places.alias("x").join(centres.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.node") != F.col("y.node")) & _may_be_similar(percent))
    links = written(verified(candidates(star, nodes, percent), nodes, docs, text_column, words, percent), "star-links")
    roots = connected_components(links)

    labelled = places.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # The most that a place leaves for a partner, and the least that it asks of one.
    leaves, asks = (100 + percent) * F.col("rest") - percent * F.col("size"), percent * F.col("size")
    bounds = labelled.groupBy("gram").agg(F.max(leaves).alias("leaves"), F.min(asks).alias("asks"))
    open_places = labelled.join(bounds, "gram").where((leaves >= F.col("asks")) & (asks <= F.col("leaves"))).drop("leaves", "asks")
    mixed = open_places.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("gram")
    rest = written(open_places.join(mixed, "gram"), "open-places")
    cross = rest.alias("x").join(rest.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.node") < F.col("y.node"))
                                 & (F.col("x.root") != F.col("y.root")) & _may_be_similar(percent))
    more = written(verified(candidates(cross, nodes, percent), nodes, docs, text_column, words, percent), "cross-links")
    roots = connected_components(links.unionByName(more))

    labelled = found.select("id", "node", "size").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = labelled.where("size > 0").groupBy("root").agg(F.min("id").alias("least"))
    return labelled.join(groups, "root", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"))
