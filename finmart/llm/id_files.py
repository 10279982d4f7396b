"""Token ids in files of packed 64-bit words, written and read in blocks.

The format is Simple-8b: the top four bits of a word select how many ids of how
many bits share the other sixty. Ids too wide to share a word escape to one of
their own. Ids are packed in blocks that each begin at a new word, and a file lists
where, so all blocks of a part are packed, or unpacked, side by side.

A file holds the words, then the index: the documents' ids, where each document
ends, and the first word of each block. Files are written under temporary names
and renamed once complete, and only files that the manifest lists count, so a task
that ran twice or an executor that was lost leaves no trace.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart.llm.warc import file_system

#: By selector, how many ids share a word; each has 60 // n bits. The first is the escape.
COUNTS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
BITS = tuple(60 // n for n in COUNTS)
BLOCK = 1024
#: Ids are packed in parts of this many, and a file ends at the first document past so many.
PART_IDS, FILE_IDS = 1 << 18, 1 << 25
#: Texts are encoded in parts of about this size.
PART_BYTES = 1 << 21
MAGIC = b"ids60\0\0\1"
END_OF_TEXT = 2
VOCABULARY = "word_bpe_49k"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids as 64-bit words, and the first word of each block of ``BLOCK`` ids."""
    n_blocks = -(-len(ids) // BLOCK)
    table = np.zeros((n_blocks, BLOCK + max(COUNTS)), np.uint64)  # ends in ids that are no part of the block
    full = np.zeros(n_blocks * BLOCK, np.uint64)
    full[:len(ids)] = ids
    table[:, :BLOCK] = full.reshape(n_blocks, BLOCK)
    widest = np.frexp(table.astype(np.float64))[1].astype(np.uint8)  # of the window of ``size`` ids from each place
    selector, size = np.zeros((n_blocks, BLOCK), np.uint8), 1
    for s, (count, bits) in enumerate(zip(COUNTS, BITS)):
        if count > size:  # two windows that overlap make a longer one
            widest, size = np.maximum(widest[:, :widest.shape[1] - count + size], widest[:, count - size:]), count
        np.putmask(selector, widest[:, :BLOCK] <= bits, s)

    # Every block goes from word to word at the same time.
    count_of, block = np.array(COUNTS), np.arange(n_blocks)
    at, steps = np.zeros(n_blocks, np.int64), []
    size = np.full(n_blocks, BLOCK)
    if n_blocks:
        size[-1] = len(ids) - (n_blocks - 1) * BLOCK
    while len(block):
        chosen = selector[block, at]
        steps.append((block, at, chosen))
        at = at + count_of[chosen]
        more = at < size[block]
        block, at = block[more], at[more]
    if not steps:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    block, at, chosen = (np.concatenate(x) for x in zip(*steps))
    order = np.argsort(block, kind="stable")
    block, at, chosen = block[order], at[order], chosen[order]
    words, place, flat = chosen.astype(np.uint64) << np.uint64(60), block * table.shape[1] + at, table.ravel()
    for s, (count, bits) in enumerate(zip(COUNTS, BITS)):
        own = np.flatnonzero(chosen == s)
        for k in range(count):
            words[own] |= flat[place[own] + k] << np.uint64(k * bits)
    return words, np.searchsorted(block, np.arange(n_blocks))


def unpack(words: np.ndarray, starts: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids of whole blocks; ``starts`` has the first word of each."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    upto = np.concatenate([[0], np.cumsum(np.array(COUNTS)[chosen])])
    block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words))))
    at = upto[:-1] - upto[starts][block]
    table = np.zeros((len(starts), BLOCK + max(COUNTS)), np.uint32)
    for s, (count, bits) in enumerate(zip(COUNTS, BITS)):
        own = np.flatnonzero(chosen == s)
        for k in range(count):
            table[block[own], at[own] + k] = words[own] >> np.uint64(k * bits) & np.uint64((1 << bits) - 1)
    return table[:, :BLOCK].ravel()[:n_ids]


#: Byte-level vocabularies write bytes as letters: printable ones as themselves, the others from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = dict(zip([b for b in range(256) if b not in PRINTABLE], range(0x100, 0x200)))


class WordEncoder:
    """Ids of a byte-level vocabulary that ignores case and drops white space.

    No token reaches over white space, so each word is encoded once by the library
    and remembered. Words of plain letters need no splitting or normalizing but
    lower case, and go to the library's model directly. The ids are those of the
    whole texts, several times faster.
    """

    REMEMBERED = 1 << 18
    #: Punctuation after a word is a token of its own, so it may stand apart.
    LAST_MARKS = r"(\pL)([.,;:!?]+)(\s|$)"

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._model = self._library.model
        self._forget()

    def _forget(self) -> None:
        #: The number of each known word, and by number where its ids end in ``_ids``.
        self._known, self._ends, self._ids = {}, array("q", [0]), array("I")

    def _learn(self, words: list[str]) -> None:
        known, ends, ids, others = self._known, self._ends, self._ids, []
        for word in words:
            low = word.lower()
            if low.isalpha() and (low.isascii() or max(low) < "\u0250"):  # letters without marks of their own
                letters = low if low.isascii() else low.encode().decode("latin-1").translate(BYTE_LETTERS)
                known[word] = len(known)
                ids.extend([t.id for t in self._model.tokenize(letters)])
                ends.append(len(ids))
            else:
                others.append(word)
        for i in range(0, len(others), 1000):  # what the library returns takes much memory
            some = others[i:i + 1000]
            for word, found in zip(some, self._library.encode_batch(some, add_special_tokens=False)):
                known[word] = len(known)
                ids.extend(found.ids)
                ends.append(len(ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins, with the end of the last."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        pieces = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, self.LAST_MARKS, r"\1 \2\3"))
        words = pieces.flatten().dictionary_encode()
        # Only special strings heed case.
        lower = pc.if_else(pc.match_substring(words.dictionary, "<|"), words.dictionary, pc.ascii_lower(words.dictionary)).dictionary_encode()
        names = lower.dictionary.to_pylist()
        if len(self._known) > self.REMEMBERED:
            self._forget()
        self._learn([w for w in names if w not in self._known])
        numbers = np.fromiter(map(self._known.__getitem__, names), np.int64, len(names))
        by_word = pa.LargeListArray.from_arrays(np.array(self._ends), np.array(self._ids, np.uint32)).take(pa.array(numbers[lower.indices.to_numpy()][words.indices.to_numpy()]))
        bounds = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        return by_word.flatten().to_numpy(), by_word.offsets.to_numpy()[bounds]


@functools.lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker, with the words that it knows."""
    return WordEncoder(path)


class _Writer:
    """Writes one task's documents, file after file."""

    def __init__(self, folder: str, part: int) -> None:
        self.store, self.folder = file_system(folder)
        self.part, self.number, self.stream = part, 0, None

    def _open(self) -> None:
        self.store.create_dir(self.folder, recursive=True)
        self.name = f"{self.part:06d}-{self.number:04d}.ids"
        self.temporary = f"{self.folder}/_{self.name}.{uuid.uuid4().hex}"
        self.stream = self.store.open_output_stream(self.temporary, compression=None)
        self.stream.write(MAGIC)
        self.waiting, self.n_waiting, self.n_ids, self.n_words = [], 0, 0, 0
        self.docs, self.ends, self.starts = [], [], []

    def add(self, doc: int | None, ids: np.ndarray) -> dict | None:
        if self.stream is None:
            self._open()
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        self.docs.append(doc)
        self.ends.append(self.n_ids)
        if self.n_waiting >= PART_IDS:
            self._pack(self.n_waiting // BLOCK * BLOCK)
        return self.close() if self.n_ids >= FILE_IDS else None

    def _pack(self, n: int) -> None:
        ids = np.concatenate(self.waiting)
        for first in range(0, n, PART_IDS):
            words, starts = pack(ids[first:min(n, first + PART_IDS)])
            self.starts.append(starts + self.n_words)
            self.n_words += len(words)
            self.stream.write(words.astype("<u8").data)
        self.waiting, self.n_waiting = [ids[n:]], len(ids) - n

    def close(self) -> dict | None:
        if self.stream is None:
            return None
        self._pack(self.n_waiting)
        table = pa.table({"doc": pa.array(self.docs, pa.int64()), "end": pa.array(self.ends, pa.int64())})
        starts = np.concatenate(self.starts).astype("<i8")
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        index = sink.getvalue()
        for part in (starts.data, index, np.array([self.n_words, len(starts), index.size], "<i8").data):
            self.stream.write(part)
        self.stream.close()
        self.store.move(self.temporary, f"{self.folder}/{self.name}")
        self.stream, self.number = None, self.number + 1
        return {"file": self.name, "part": self.part, "number": self.number, "documents": len(self.docs), "ids": self.n_ids}


MANIFEST = "file string, part int, number int, documents long, ids long"


def write_ids(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text",
              tokenizer: str | None = None, end_id: int = END_OF_TEXT) -> DataFrame:
    """Write every document's ids and ``end_id`` to ``folder``, by ascending document id.

    Returns the manifest, a row per file. A null or empty text is the end id
    alone; rows without an id come first; a repeated row is written again.
    Document ids are whole numbers, the vocabulary one that drops white space.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], f"{VOCABULARY}.json")
    fields = pa.schema([("file", pa.string()), ("part", pa.int32()), ("number", pa.int32()), ("documents", pa.int64()), ("ids", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, done = word_encoder(path), _Writer(folder, TaskContext.get().partitionId()), []
        for batch in batches:
            size = np.cumsum([0, *(x.as_buffer().size if x.is_valid else 0 for x in batch.column(1))])
            low = 0
            while low < batch.num_rows:
                high = max(low + 1, int(np.searchsorted(size, size[low] + PART_BYTES, "right")) - 1)
                ids, bounds = encoder.encode(batch.column(1)[low:high])
                for i, doc in enumerate(batch.column(0)[low:high].to_pylist()):
                    done.append(writer.add(doc, np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id))))
                low = high
        done.append(writer.close())
        yield pa.RecordBatch.from_pylist([d for d in done if d], fields)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    manifest = rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, MANIFEST)
    manifest.write.json(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST).json(f"{folder}/manifest")


def read_file(data: memoryview) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of a file: its id, where it starts, and its token ids."""
    if bytes(data[:len(MAGIC)]) != MAGIC:
        raise ValueError("not a file of token ids")
    n_words, n_blocks, size = np.frombuffer(data[-24:], "<i8")
    words = np.frombuffer(data, "<u8", n_words, len(MAGIC))
    starts = np.append(np.frombuffer(data, "<i8", n_blocks, len(MAGIC) + 8 * n_words), n_words)
    index = pa.ipc.open_stream(data[len(data) - 24 - size:-24]).read_all()
    docs, ends = index["doc"].to_pylist(), index["end"].to_numpy()
    first = 0
    while first < len(docs):  # some documents at a time, from the blocks that they lie in
        start = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, start + PART_IDS, "right")))
        low, high = start // BLOCK, -(-ends[last - 1] // BLOCK)
        ids = unpack(words[starts[low]:starts[high]], starts[low:high] - starts[low], ends[last - 1] - low * BLOCK)
        for i in range(first, last):
            yield docs[i], int(start), ids[start - low * BLOCK:ends[i] - low * BLOCK]
            start = ends[i]
        first = last


def read_ids(spark: SparkSession, folder: str, ids: bool = True) -> DataFrame:
    """Every document of the files that the manifest lists.

    Returns doc_id, start (the ids of all documents before it), n_tokens and
    ids_crc32, the CRC of its ids as little-endian 32-bit numbers, and if asked
    for the ids themselves.
    """
    order = Window.orderBy("part", "number")  # a row per file
    files = read_manifest(spark, folder).select("file", (F.sum("ids").over(order) - F.col("ids")).alias("before"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()),
                        *([("ids", pa.list_(pa.int64()))] if ids else [])])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        for batch in batches:
            for name, before in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(f"{path}/{name}") as file:
                    data = memoryview(file.read())
                rows, size = [], 0
                for doc, start, own in read_file(data):
                    rows.append((doc, before + start, len(own), zlib.crc32(own.astype("<u4").data), *([own] if ids else [])))
                    size += len(own) if ids else 1
                    if size > PART_IDS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return files.repartition(spark.sparkContext.defaultParallelism, "file").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if ids else ""))
