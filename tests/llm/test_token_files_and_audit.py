"""Packed token files, token alignment and the filter audit against plain Python,
on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from finmart.llm import filter_audit, id_files, token_alignment
from finmart.llm.storage import shared_folder
from finmart.llm.text_hashes import blocks
from tests.llm.test_corpus_operators import WORDS, documents, prose

PARTS = ["a", "Bc", " ", "  ", "\n", "1", "23", "é", "'s", "'", "<|endoftext|>", "ß ", "。", "#", "\t  ", "x" * 9, "\x1c", "́", " ", "▁", "\0", "😀", "İ", "Éa", "ÿ,", "Zz.", "<|ENDOFTEXT|>", "Σ", "ŋ", "!", "ª"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    return [None, "", " \n ", "one", prose(rng, 9000), "a" * 70_000, *mixed, *(prose(rng, rng.randint(3, 300)) for _ in range(20)), "one", "one"]


def tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 7000])
@pytest.mark.parametrize("bits", [0, 1, 5, 16, 32])
def test_packed_ids_are_unpacked_as_they_were(n, bits):
    rng = np.random.default_rng(n + bits)
    ids = np.where(rng.random(n) < 0.9, rng.integers(0, 4, n), rng.integers(0, 1 << bits, n)).astype(np.uint32)
    words, starts = id_files.pack(ids)
    assert (id_files.unpack(words, starts, n) == ids).all() and len(words) <= n


def test_files_hold_the_ids_of_whole_texts_in_document_order(spark, texts):
    library, folder = tokenizer("word_bpe_49k.json"), shared_folder(spark, "ids-test")
    ids = [i * 7 % 101 for i in range(len(texts))]
    ids[5] = None
    id_files.write_ids(documents(spark, texts, ids), folder)
    got = {r.doc_id: r for r in id_files.read_ids(spark, folder).collect()}
    at = 0
    for doc, text in sorted(zip(ids, texts), key=lambda x: (x[0] is not None, x[0])):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[doc].start, got[doc].n_tokens, got[doc].ids) == (at, len(want), want), text
        assert got[doc].ids_crc32 == zlib.crc32(np.array(want, "<u4").tobytes())
        at += len(want)
    empty = shared_folder(spark, "ids-test")
    assert id_files.write_ids(documents(spark, []), empty).count() == 0 == id_files.read_ids(spark, empty).count()


def test_long_tasks_roll_files(tmp_path, monkeypatch):
    monkeypatch.setattr(id_files, "FILE_IDS", 5000)
    monkeypatch.setattr(id_files, "PART_IDS", 2048)
    rng, writer = np.random.default_rng(1), id_files._Writer(str(tmp_path), 3)
    docs = [rng.integers(0, 50_000, n).astype(np.uint32) for n in [1, 3000, 0, 2500, 9000, 10, 4000]]
    files = [f for f in [*(writer.add(i, d) for i, d in enumerate(docs)), writer.close()] if f]
    assert [f["number"] for f in files] == [1, 2, 3] and sum(f["ids"] for f in files) == sum(map(len, docs))
    read = [x for f in files for x in id_files.read_file(memoryview((tmp_path / f["file"]).read_bytes()))]
    assert [i for i, _, _ in read] == list(range(7)) and all((own == d).all() for (_, _, own), d in zip(read, docs))


def test_aligned_tokens_match_a_search_by_offset(spark, texts):
    import sentencepiece

    first = tokenizer("byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    letters = token_alignment.PlainByteEncoder(os.environ["TOKENIZER_DIR"]).token_bytes()
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    links, want = [], []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if b"".join(letters[i] for i in a) != f" {text}".encode() or b"".join(map(piece, b)) != f" {text}".encode():
            a = b = []
        end_a, end_b = (list(itertools.accumulate(len(x) for x in own)) for own in ([letters[i] for i in a], [piece(i) for i in b]))
        groups, i, j = [], 0, 0
        for end in sorted(set(end_a) & set(end_b)):
            i2, j2 = end_a.index(end) + 1, end_b.index(end) + 1
            groups.append(",".join(map(str, a[i:i2])) + "|" + ",".join(map(str, b[j:j2])))
            i, j = i2, j2
        links.append([(a[end_a.index(e)], b[end_b.index(e)]) for e in sorted(set(end_a) & set(end_b))])
        want.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    count = Counter(x for own in links for x in own)
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    got = {r.doc_id: r for r in token_alignment.link_strength(documents(spark, texts)).collect()}
    assert any(text and not w[0] for text, w in zip(texts, want))
    for i, own in enumerate(links):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.groups_sha256) == want[i], texts[i][:50]
        assert (r.n_links, r.n_best, r.count_sum) == (len(own), sum(count[x] == best[x[1]] for x in own), sum(count[x] for x in own))
    assert token_alignment.link_strength(documents(spark, [])).count() == 0


def test_overlaps_are_those_of_all_pairs():
    rng = random.Random(4)
    sides = []
    for _ in range(2):
        rows = []
        for doc in range(20):
            cuts = sorted({doc * 30, doc * 30 + 30, *(doc * 30 + rng.randint(1, 29) for _ in range(8))})
            rows += [(doc, low, high) for low, high in zip(cuts, cuts[1:])]
        sides.append(rows)
    found = list(zip(*token_alignment.overlaps(*(token_alignment.Tokens(*map(np.array, zip(*rows))) for rows in sides))))
    assert len(found) == len(set(found)) and set(found) == {
        (i, j) for i, (_, low, high) in enumerate(sides[0]) for j, (_, start, end) in enumerate(sides[1]) if low < end and start < high}


def test_words_with_equal_hashes_are_told_apart():
    text = "aa bb aa cc bb " + "d" * 90 + "1 " + "d" * 90 + "2 " + "d" * 90 + "1"
    block = next(blocks(pa.array([text, "aa aa", None])))
    start, end, bounds = block.spans(filter_audit.output_table("") & filter_audit.SPACE == 0)
    owner = np.repeat(np.arange(3), np.diff(bounds))
    first = filter_audit.distinct_words(block.data, start, end, owner, np.zeros(len(start), np.uint64))
    assert first.tolist() == [True, True, False, True, False, True, True, False, True, False]


def test_audit_matches_filters_applied_in_every_order(spark, texts):
    rng = random.Random(2)
    texts = [*texts, *(prose(rng, rng.randint(150, 400), [f"w{i}" for i in range(n)]) for n in (40, 400, 4000) for _ in range(8))]
    texts += texts[-10:] + ["Ab " * 250, " ".join(f"Q{i}" for i in range(300)), "# " + " ".join(f"q{i}" for i in range(300))]
    docs = documents(spark, texts)
    marks = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, len(texts), 2)}
    labels = spark.createDataFrame([(i, q, t) for i, (q, t) in marks.items()] + [(1, None, None)], "doc_id long, quality int, toxic int")
    parts = {r.doc_id: r.lang or "" for r in docs.collect()}
    fails = []
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append({"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                      "D": bool(re.search(r"[#$%&*|]", text)), "E": any((t or "") == text for t in texts[:i])})
    assert all(any(f[x] and sum(f.values()) == 1 for f in fails) for x in "ABCDE")
    want = {}
    for part in set(parts.values()):
        removed_in_all = Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [i for i in parts if parts[i] == part]
            for step, name in enumerate(order, 1):
                failing = [i for i in parts if parts[i] == part and fails[i][name]]
                gone = [i for i in left if fails[i][name]]
                left = [i for i in left if not fails[i][name]]
                removed_in_all[name] += len(gone)
                want[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(sum(fails[i].values()) == 1 for i in failing),
                                           sum(marks.get(i, (0, 0))[0] for i in gone), sum(marks.get(i, (0, 0))[1] for i in gone)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(removed_in_all[order[step - 1]])
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in filter_audit.filter_interactions(docs, labels).collect()}
    assert got == want
    assert filter_audit.filter_interactions(documents(spark, []), labels).count() == 0
