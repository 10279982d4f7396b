"""Align the tokens of two tokenizers over the same texts.

Every token covers a range of bytes. Within a batch, keyed by document, an as-of
merge finds for each token's start the other side's token that covers it; both
directions together give all overlaps. Where two overlapping tokens end together,
the texts so far are cut alike, which divides them into the smallest groups of
tokens that spell the same bytes.

Two tokens that end together are linked. One of them then ends in the other's
bytes, so the vocabularies alone bound how many pairs of ids can be linked, and the
counts of all pairs are small enough for every task.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.storage import written
from finmart.llm.tokens import ByteEncoder, encode_whole

SPACE = "▁"
PART_BYTES = 1 << 20
NONE = np.empty(0, np.uint32)


def slices(values: pa.Array, bounds: np.ndarray) -> list[bytes]:
    """The values from each bound to the next, joined."""
    if not len(values):
        return [b""] * (len(bounds) - 1)
    _, offsets, data = values.buffers()
    places, data = np.frombuffer(offsets, np.int64)[bounds], memoryview(data)
    return [bytes(data[low:high]) for low, high in zip(places, places[1:])]


class PlainByteEncoder(ByteEncoder):
    """Byte-level ids, with the special string in a text as plain text."""

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._ranks.encode_to_numpy(text, allowed_special=set(), disallowed_special=())
        except ValueError:
            self._slow.encode_special_tokens = True
            return np.array(self._slow.encode(text, add_special_tokens=False).ids, np.uint32)

    def token_bytes(self) -> list[bytes]:
        return [self._ranks.decode_single_token_bytes(i) for i in range(self._ranks.n_vocab)]


class PieceEncoder:
    """Ids of a sentencepiece model, which puts a space before each text."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), np.uint32)

    def token_bytes(self) -> list[bytes]:
        model = self._model
        return [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(SPACE, " ").encode()
                for i in range(model.vocab_size())]


class Vocabulary:
    """The bytes of every token, and its id as text before each separator."""

    def __init__(self, tokens: list[bytes], separators: str) -> None:
        self.tokens = pa.array(tokens, pa.large_binary())
        self.length = np.array([len(t) for t in tokens])
        self.names = [f"{i}{separator}" for separator in separators for i in range(len(tokens))]

    def spell(self, texts: list[np.ndarray]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        joined = self.tokens.take(pa.array(np.concatenate([NONE, *texts])))
        return slices(joined, np.cumsum([0, *map(len, texts)]))


class Pair:
    """Two tokenizers and the pairs of their ids that can end together."""

    def __init__(self, folder: str, first: str, second: str) -> None:
        self.encoders = PlainByteEncoder(folder, first), PieceEncoder(os.path.join(folder, f"{second}.model"))
        tokens = [e.token_bytes() for e in self.encoders]
        self.sides = Vocabulary(tokens[0], ",|"), Vocabulary(tokens[1], ",;")
        self.names = pa.array(self.sides[0].names + self.sides[1].names, pa.large_string())
        ids: list[dict[bytes, list[int]]] = [{}, {}]
        for found, own in zip(ids, tokens):
            for i, token in enumerate(own):
                found.setdefault(token, []).append(i)
        keys = {(a, b) for b, token in enumerate(tokens[1]) for at in range(len(token)) for a in ids[0].get(token[at:], ())}
        keys |= {(a, b) for a, token in enumerate(tokens[0]) for at in range(len(token)) for b in ids[1].get(token[at:], ())}
        #: All pairs that can be linked, as first id * size of the second vocabulary + second id.
        self.linkable = np.sort(np.array([a * len(tokens[1]) + b for a, b in keys]))


@functools.lru_cache(1)
def tokenizer_pair(folder: str, first: str, second: str) -> Pair:
    return Pair(folder, first, second)


class Tokens(NamedTuple):
    """Tokens by ascending start: each one's text, and the first and last byte that it covers, in all texts together."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray


def covering(left: Tokens, right: Tokens, strict: bool = False) -> np.ndarray:
    """For each left token's start, the place of the right token of its document that
    covers it; -1 if none begins there or before."""
    starts = pd.DataFrame({"doc": left.doc, "start": left.start}, copy=False)
    places = pd.DataFrame({"doc": right.doc, "start": right.start, "place": np.arange(len(right.doc), dtype=np.float64)}, copy=False)
    found = pd.merge_asof(starts, places, on="start", by="doc", allow_exact_matches=not strict)["place"]
    return np.nan_to_num(found.to_numpy(), nan=-1).astype(np.int64)


def overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens of ``a`` and ``b`` whose byte ranges have a byte in common.

    Both sides cover the same bytes.
    """
    in_b = covering(a, b)
    in_a = covering(b, a, strict=True)  # equal starts are found already
    more = np.flatnonzero((in_a >= 0) & (b.start < a.end[in_a])) if len(a.doc) else np.empty(0, np.int64)
    return np.concatenate([np.arange(len(in_b)), in_a[more]]), np.concatenate([in_b, more])


class Aligned:
    """The texts' tokens on both sides, and which of them are linked."""

    def __init__(self, texts: list[str], pair: Pair) -> None:
        plain = [f" {t}".encode() if t else b"" for t in texts]
        own = ([np.concatenate(list(encode_whole(f" {t}", pair.encoders[0]))) if t else NONE for t in texts],
               [pair.encoders[1].encode(t) if t else NONE for t in texts])
        spelled = [side.spell(ids) for side, ids in zip(pair.sides, own)]
        same = [a == text == b for text, a, b in zip(plain, *spelled)]
        own = [[x if ok else NONE for x, ok in zip(ids, same)] for ids in own]
        self.n = [np.array([len(x) for x in ids], np.int64) for ids in own]
        self.ids = [np.concatenate([NONE, *ids]).astype(np.int64) for ids in own]
        sides = []
        for side, own, n in zip(pair.sides, self.ids, self.n):
            end = np.cumsum(side.length[own])
            sides.append(Tokens(np.repeat(np.arange(len(texts)), n), end - side.length[own], end))
        at_a, at_b = overlaps(*sides)
        together = sides[0].end[at_a] == sides[1].end[at_b]
        order = np.argsort(at_a[together], kind="stable")
        #: Places of linked tokens, in text order.
        self.linked = at_a[together][order], at_b[together][order]
        self.doc = sides[0].doc[self.linked[0]]

    def groups(self, pair: Pair) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2``."""
        last = [np.zeros(len(own), bool) for own in self.ids]
        for flags, places in zip(last, self.linked):
            flags[places] = True
        group = [np.cumsum(flags) - flags for flags in last]
        size = [np.bincount(g, minlength=len(self.linked[0])) for g in group]
        before = np.concatenate([[0], np.cumsum(size[1])])[group[0]], np.cumsum(size[0])[group[1]]
        names = np.zeros(sum(map(len, self.ids)), np.int64)
        for k, own in enumerate(self.ids):
            n, first = len(pair.sides[k].length), k * len(pair.sides[0].names)
            names[np.arange(len(own)) + before[k]] = first + own + n * last[k]
        texts = slices(pair.names.take(pa.array(names)), np.cumsum([0, *(self.n[0] + self.n[1])]))
        return [t[:-1] for t in texts]


def align_tokens(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", first: str = "byte_bpe_50k",
                 second: str = "piece_bpe_32k", tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, its tokens on both sides, and how it groups and links them.

    Returns n_a, n_b, n_groups, ``groups_sha256`` (of the groups' ids as text, ''
    without tokens), and ``links``, each link's place in the list of pairs that the
    vocabularies allow. A null or empty text has no tokens, nor has one that a
    side does not give back byte by byte. Repeated rows are aligned each.
    """
    folder, kind = tokenizer_dir or os.environ["TOKENIZER_DIR"], dict(docs.dtypes)[id_column]
    names = [id_column, "n_a", "n_b", "n_groups", "groups_sha256", "links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(folder, first, second)
        n_second = len(pair.sides[1].length)
        for batch in batches:
            size = np.cumsum([0, *(x.as_buffer().size if x.is_valid else 0 for x in batch.column(1))])
            low = 0
            while low < batch.num_rows:
                high = max(low + 1, int(np.searchsorted(size, size[low] + PART_BYTES, "right")) - 1)
                found = Aligned([x or "" for x in batch.column(1)[low:high].to_pylist()], pair)
                n_links = np.bincount(found.doc, minlength=high - low)
                keys = found.ids[0][found.linked[0]] * n_second + found.ids[1][found.linked[1]]
                links = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(n_links)]).astype(np.int32),
                                                 np.searchsorted(pair.linkable, keys).astype(np.int32))
                digests = [hashlib.sha256(g).hexdigest() if g else "" for g in found.groups(pair)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], *map(pa.array, (*found.n, n_links, digests)), links], names=names)
                low = high

    schema = f"`{id_column}` {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>"
    return docs.select(id_column, text_column).mapInArrow(align, schema)


def link_counts(aligned: DataFrame, n_pairs: int) -> np.ndarray:
    """How many links of all documents each pair of ids holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_pairs, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_pairs)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["pair", "n"])

    # At most one row for each pair that the vocabularies allow.
    sums = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_pairs, np.int64)
    counts[sums["pair"].to_numpy()] = sums["n"].to_numpy()
    return counts


def link_strength(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", first: str = "byte_bpe_50k",
                  second: str = "piece_bpe_32k", tokenizer_dir: str | None = None) -> DataFrame:
    """``align_tokens`` with how common each document's links are in all documents.

    Adds n_links, n_best (links that are the most frequent of their second id,
    ties included) and count_sum, the links' counts summed.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = written(align_tokens(docs, id_column, text_column, first, second, folder), "aligned-tokens")
    pair = tokenizer_pair(folder, first, second)
    counts = link_counts(aligned, len(pair.linkable))
    second_id = pair.linkable % len(pair.sides[1].length)
    highest = np.zeros(len(pair.sides[1].length), np.int64)
    np.maximum.at(highest, second_id, counts)
    shared = docs.sparkSession.sparkContext.broadcast((counts, counts == highest[second_id]))
    kept = [c for c in aligned.columns if c != "links"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            links = batch.column(len(kept))
            bounds, own = links.offsets.to_numpy().astype(np.int64) - links.offsets[0].as_py(), links.flatten().to_numpy()
            sums = [np.concatenate([[0], np.cumsum(values[own], dtype=np.int64)]) for values in (best, counts)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *map(pa.array, (np.diff(bounds), *(np.diff(s[bounds]) for s in sums)))],
                names=[*kept, "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"`{c}` {t}" for c, t in aligned.select(kept).dtypes)
    return aligned.select(*kept, "links").mapInArrow(rate, f"{schema}, n_links long, n_best long, count_sum long")
