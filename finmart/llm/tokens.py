"""Token ids and counts of whole texts, however long.

A huge text is encoded in overlapping chunks. Neighbouring chunks are joined at
a place where both have a token boundary that the rest of the text cannot move:
before ASCII white space that follows another character, or between an ASCII
letter and a digit. The byte-level splitter always cuts there, so the joined ids are those
of the whole text. Where an overlap holds no such place, it is widened.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: The splitter of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k"
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256


class ByteEncoder:
    """Ids of a byte-level BPE vocabulary, equal to those of its JSON form.

    The rank file and the JSON file hold the same vocabulary; ranks encode
    several times faster. The one special string is one token, as the JSON
    form has it. Runs of white space too long for the splitter's stack are
    encoded through the JSON form.
    """

    def __init__(self, folder: str, name: str = VOCABULARY) -> None:
        import tiktoken

        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        special = {"<|endoftext|>": len(ranks)}
        self._json = os.path.join(folder, f"{name}.json")
        self._ranks = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._length = np.zeros(len(ranks) + 1, np.int64)
        for token, rank in [*ranks.items(), *((k.encode(), v) for k, v in special.items())]:
            self._length[rank] = len(token)

    @functools.cached_property
    def _slow(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._json)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._ranks.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self._slow.encode(text, add_special_tokens=False).ids, np.uint32)

    def byte_ends(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends, in bytes from the start of the encoded text."""
        return np.cumsum(self._length[ids])


@functools.lru_cache(maxsize=4)
def encoder(folder: str | None = None) -> ByteEncoder:
    """The encoder of this process. ``folder`` defaults to ``TOKENIZER_DIR``."""
    return ByteEncoder(folder or os.environ["TOKENIZER_DIR"])


def is_stable(text: str, at: int) -> bool:
    """Whether the splitter cuts before ``text[at]``, whatever stands around."""
    left, right = text[at - 1], text[at]
    if right in " \t\n\r\v\f":
        return not left.isspace()
    return left.isascii() and right.isascii() and left.isalnum() and right.isalnum() and left.isdigit() != right.isdigit()


def encode_whole(text: str, enc: ByteEncoder, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[np.ndarray]:
    """The ids of a whole text, in parts."""
    begin, end = 0, min(chunk, len(text))
    ids = enc.encode(text[begin:end])
    while end < len(text):
        wide = overlap
        while True:
            start = max(begin, end - wide)
            stop = min(len(text), max(end + 1, start + chunk))
            following = enc.encode(text[start:stop])
            if start == begin:  # the overlap is the whole chunk: one longer chunk takes its place
                ids, end = following, stop
                chunk = max(chunk, 2 * (stop - start))
                break
            at = next((p for p in range(end - 1, start, -1) if is_stable(text, p)), None)
            if at is not None:
                cut = np.searchsorted(enc.byte_ends(ids), len(text[begin:at].encode()), "left")
                join = np.searchsorted(enc.byte_ends(following), len(text[start:at].encode()), "left")
                yield ids[:cut + 1]
                begin, end, ids = at, stop, following[join + 1:]
                break
            wide *= 4
    yield ids


def count_tokens(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether it has over ``limit``.

    Null and empty texts have no tokens; every input row gives one row, so
    repeated rows are counted each. Other columns are not read.
    """
    kind = docs.schema[id_column].dataType
    schema = T.StructType([
        T.StructField(id_column, kind), T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer_dir)
        for batch in batches:
            n_bytes = np.zeros(batch.num_rows, np.int64)
            n_tokens = np.zeros(batch.num_rows, np.int64)
            for i, value in enumerate(batch.column(1)):
                if text := value.as_py():
                    n_bytes[i] = value.as_buffer().size
                    n_tokens[i] = sum(len(part) for part in encode_whole(text, enc))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes), pa.array(n_tokens), pa.array(n_tokens > limit)],
                names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(count, schema)
