"""Pack tokenized documents into training windows of several lengths.

Each document goes to the shortest context tier that holds it; parts of a full
window's length come first. Every tier's windows are then filled up with whole
shorter pieces, longest first, and only where none fits is a piece cut to the
gap. Windows of a tier are dealt to step groups of equal token counts so that
the attention cost of the groups is even.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from finmart.llm.tokens import encode_whole, encoder

TIERS = (256, 512, 1024, 2048)
END_OF_TEXT = 1
STEP_TOKENS = 16_384


class Piece(NamedTuple):
    doc: int
    start: int
    length: int


class _Pool:
    """Pieces by length; finds the longest that fits a gap."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[Piece]] = {}
        self.present = 0  # bit n: there is a piece of n tokens

    def add(self, piece: Piece) -> None:
        self.by_length.setdefault(piece.length, []).append(piece)
        self.present |= 1 << piece.length

    def take(self, length: int) -> Piece:
        found = self.by_length[length]
        piece = found.pop()
        if not found:
            self.present ^= 1 << length
        return piece

    def longest(self, most: int) -> int:
        """The largest length up to ``most``, or 0."""
        return max(0, (self.present & ((2 << most) - 1)).bit_length() - 1)

    def shortest(self) -> int:
        return (self.present & -self.present).bit_length() - 1


def pack(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full windows as (tier, pieces), and the pieces left for a last window.

    Every token of the input lies in exactly one piece; what is left is less
    than the tier of its longest piece.
    """
    pool, full = _Pool(), []
    longest_tier = tiers[-1]
    for doc, start, length in pieces:
        while length >= longest_tier:
            full.append((longest_tier, [Piece(doc, start, longest_tier)]))
            start, length = start + longest_tier, length - longest_tier
        if length:
            pool.add(Piece(doc, start, length))
    while pool.present:
        window = [pool.take(pool.longest(longest_tier))]
        tier = next(t for t in tiers if t >= window[0].length)
        gap = tier - window[0].length
        while gap and pool.present:
            if fits := pool.longest(gap):
                window.append(pool.take(fits))
            else:
                doc, start, length = pool.take(pool.shortest())
                window.append(Piece(doc, start, gap))
                pool.add(Piece(doc, start + gap, length - gap))
            gap -= window[-1].length
        if gap:
            return full, window
        full.append((tier, window))
    return full, []


def step_groups(windows: list[tuple[int, list[Piece]]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step group for each window: one tier, equal tokens, even attention cost."""
    groups, used = [0] * len(windows), 0
    for tier in sorted({t for t, _ in windows}):
        own = sorted((i for i, (t, _) in enumerate(windows) if t == tier),
                     key=lambda i: -sum(p.length ** 2 for p in windows[i][1]))
        n = -(-len(own) * tier // step_tokens)
        for rank, i in enumerate(own):
            lap, place = divmod(rank, n)
            groups[i] = used + (place if lap % 2 == 0 else n - 1 - place)
        used += n
    return groups


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   tiers: tuple[int, ...] = TIERS, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize every document, end it with the end token and pack the corpus.

    Returns one row per piece: its document, place and length there, a CRC of
    its ids, the document's length, the window (``sequence_id``), its place in
    the window, the window's tier and its step group. Each task packs its own
    part of the input and leaves at most one window unfilled. A null or empty
    text is the end token alone; a repeated row is packed again.
    """
    kind = dict(docs.dtypes)[id_column]
    schema = (f"`{id_column}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "`offset` long, tier int, step_group long")
    names = [id_column, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step_group"]

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer_dir)
        base = TaskContext.get().partitionId() << 40
        keys: list = []
        ids: list[np.ndarray] = []
        left: list[Piece] = []
        n_windows = n_groups = 0

        def rows(windows: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
            nonlocal n_windows, n_groups
            out: list[tuple] = []
            groups = step_groups(windows)
            for (tier, window), group in zip(windows, groups):
                offset = 0
                for doc, start, length in window:
                    part = ids[doc][start:start + length]
                    out.append((keys[doc], start, length, zlib.crc32(part.astype("<u4").data), len(ids[doc]),
                                base + n_windows, offset, tier, base + n_groups + group))
                    offset += length
                n_windows += 1
            n_groups += max(groups, default=-1) + 1
            columns = list(zip(*out)) or [()] * len(names)
            types = [key_type, *[pa.int64()] * 6, pa.int32(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        key_type = pa.int64()
        for batch in batches:
            key_type = batch.schema.field(0).type
            kept = sorted({p.doc for p in left})  # the last batch's open window goes on here
            place = {doc: i for i, doc in enumerate(kept)}
            keys, ids = [keys[d] for d in kept], [ids[d] for d in kept]
            pieces = [Piece(place[p.doc], p.start, p.length) for p in left]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                ids.append(np.concatenate([*encode_whole(text.as_py() or "", enc), [END_OF_TEXT]]).astype(np.uint32))
                pieces.append(Piece(len(ids) - 1, 0, len(ids[-1])))
            windows, left = pack(pieces, tiers)
            yield rows(windows)
        if left:
            yield rows([(tiers[-1], left)])

    return docs.select(id_column, text_column).mapInArrow(pack_task, schema)
