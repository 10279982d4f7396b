"""Corpus operators against plain Python on small rows made up for the tests.

Rows include nulls, empty and very long texts, ties, repeated rows and extra
columns whose names clash with those that the operators use inside.
"""

from __future__ import annotations

import collections
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from finmart.llm import (decontamination, html_text, line_dedup, packing, quality, set_join, sharding, tokens, toxicity,
                         warc)
from finmart.llm.storage import shared_folder

SCHEMA = "doc_id long, text string, lang string, source string, node long, key string, size int"
WORDS = ["ant", "bee", "cow", "dog", "elk", "fox", "gnu", "hen", "Ibis", "jay", "Über", "kiwi's", "42", "#tag", "x" * 40]


def documents(spark, texts, ids=None):
    rows = [(i if ids is None else ids[i], t, None if i % 5 == 0 else "en", "s", i, "k", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(rng, n, words=WORDS):
    return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", ".  "]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    return [None, "", " \n ", "one", "two words", prose(rng, 9000), "a" * 70_000, *(prose(rng, rng.randint(3, 300)) for _ in range(30))]


def as_rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_chunked_ids_are_those_of_the_whole_text():
    from tokenizers import Tokenizer

    enc = tokens.encoder()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(1)
    parts = ["a", "bc", " ", "  ", "\n", "1", "23", "é", "'s", "'", "<|endoftext|>", "ß ", "。", "#", "\t  ", "x" * 9, "\x1c"]
    for _ in range(200):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 200)))
        ids = np.concatenate(list(tokens.encode_whole(text, enc, rng.randint(4, 60), rng.randint(1, 20))))
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_counts_and_packing_cover_every_token_once(spark, odd_texts):
    docs = documents(spark, odd_texts)
    counts = {r.doc_id: r for r in tokens.count_tokens(docs).collect()}
    assert [counts[i].n_bytes for i in range(len(odd_texts))] == [len((t or "").encode()) for t in odd_texts]
    pieces, windows = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    enc = tokens.encoder()
    for i, text in enumerate(odd_texts):
        ids = np.append(np.concatenate(list(tokens.encode_whole(text or "", enc))), 1).astype("<u4")
        own, at = sorted(pieces[i], key=lambda r: r.start), 0
        for r in own:
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes()) and r.doc_tokens == len(ids)
            at += r.length
        assert at == len(ids) == counts[i].n_tokens + 1
    unfilled = 0
    for own in windows.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        unfilled += at != own[0].tier
        assert at <= own[0].tier
    assert unfilled <= docs.rdd.getNumPartitions()


def item_windows(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [words[i:i + 13] for i in range(max(1, len(words) - 12))] if words else []


def test_contamination_matches_a_plain_search(spark, odd_texts):
    rng = random.Random(5)
    items = [("a", prose(rng, 30)), ("b", "gnu hen"), ("c", None), ("d", "--"), ("e", prose(rng, 13)), ("e", prose(rng, 20)), (None, "ant")]
    texts = [*odd_texts, "x y " + items[0][1] + " z", items[4][1], " ".join(items[0][1].split()[3:18]), "gnu hen gnu hen"]
    found = decontamination.find_contamination(documents(spark, texts), spark.createDataFrame(items, "item_id string, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    for i, text in enumerate(texts):
        words, _ = item_windows(text)
        hit, names = set(), set()
        for name, item in items:
            for window in item_windows(item)[1] if name else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(name)
        assert got[i] == (len(words), len(hit), sorted(names)), i
    none = decontamination.find_contamination(documents(spark, ["ant bee"]), spark.createDataFrame([], "item_id string, text string"))
    assert as_rows(none, "n_words", "n_hit") == [(2, 0)]


def test_quality_counts_match_and_outliers_go(spark, odd_texts):
    rng = random.Random(2)
    clean = [prose(rng, rng.randint(80, 200), WORDS[:10]) for _ in range(150)]
    junk = [re.sub(r"(\w+)", r"\1###&&&", clean[0]), "ant bee cow " * 60]
    texts = [*odd_texts, *clean, *junk]
    got = {r.doc_id: r for r in quality.judge_quality(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = list(zip(words, words[1:], words[2:]))
        n = collections.Counter(triples)
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len({j + k for j, t in enumerate(triples) if n[t] > 1 for k in range(3)})
    first = len(odd_texts)
    assert not got[first + 150].kept and got[first + 151].base_failed
    assert sum(got[first + i].kept for i in range(150)) >= 145


def test_small_sources_are_judged_by_their_own_texts(spark):
    rng = random.Random(7)
    text = lambda end="": " ".join(rng.choice(WORDS[:10]) + rng.choice("abcdef") + end for _ in range(rng.randint(80, 200)))
    texts = [(text(), f"s{i % 6}") for i in range(180)] + [(text("###&&&"), "marked") for _ in range(12)]
    texts += [(text("###&&&"), "s1"), *((text(), f"tiny{i // 3}") for i in range(30))]
    rows = [(i, t, "en", source) for i, (t, source) in enumerate(texts)]
    got = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i] for i in range(180, 192)) and not got[192]
    assert sum(got[i] for i in range(180)) >= 175 and all(got[i] for i in range(193, 223))


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_groups_match_all_pairs(spark, odd_texts, words, percent):
    rng = random.Random(8)
    names = [f"w{i}" for i in range(400)]
    texts = list(odd_texts)
    for _ in range(4):  # groups of near copies with none to many changed words
        base = [rng.choice(names) for _ in range(150)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6])):
                copy[rng.randrange(150)] = rng.choice(names)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))
    for _ in root:
        before = list(root)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_groups(documents(spark, texts), words=words, percent=percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_only_sets_that_may_be_similar_are_cut_again(spark, odd_texts):
    docs = documents(spark, odd_texts)
    found = set_join.prefixes(docs, "doc_id", "text", 3, 90, set_join.gram_rarity(docs, "text", 3))
    wanted = found.where("id in (5, 9)").select("node", "digest")
    got = set_join.fragments(docs, "text", 3, wanted).groupBy("node").agg(F.sum(F.size("grams")).alias("size")).collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in found.where("id in (5, 9)").select("node", "size").collect()}


def test_filters_of_ngrams_grow_with_the_texts():
    assert [set_join.filter_bits(n) for n in (0, 30_000_000, 250_000_000, 10**10)] == [1 << 23, 1 << 25, 1 << 28, 1 << 28]


def test_shards_hold_equal_texts_together_and_even_bytes(spark, odd_texts):
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(5, 90)) for _ in range(600)] + ["same"] * 50 + [None, "", None]
    got = sharding.shard_documents(documents(spark, texts), shards=7).collect()
    assert len({r.shard for r in got if texts[r.doc_id] == "same"}) == 1 and len({r.shard for r in got if not texts[r.doc_id]}) == 1
    total = collections.Counter()
    for shard in range(7):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    for r in got:
        assert (r.size, r.text_crc32) == (len((texts[r.doc_id] or "").encode()) + 16, zlib.crc32((texts[r.doc_id] or "").encode()))
        total[r.shard] += r.size
    assert max(total.values()) - min(total.values()) <= 100
    assert sharding.shard_documents(documents(spark, [])).count() == 0


def test_archives_read_back_as_written(spark):
    pages = [(7, "http://a/ b", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "http://c", None), (8, "http://d", ""), (1, "http://e", "x" * 5000), (12, "http://f", "<p>é</p>")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = shared_folder(spark, "archive-test")
    manifest = warc.write_archive(frame, folder, file_bytes=300)
    assert manifest.agg(F.sum("records")).first()[0] == 6 and manifest.count() > 1
    got = {r.page_id: r for r in warc.read_archive(spark, folder).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {7: 3, 3: None, 9: 8, 8: None, 1: None, 12: 3}
    for page, _, html in pages:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), warc.digest(data))
        assert got[page].record_type == ("revisit" if got[page].refers_to is not None else "response")
        assert got[page].refers_to is not None or bytes(got[page].payload) == data
    again = shared_folder(spark, "archive-test")
    key = ["file", "records", "bytes"]
    assert sorted(as_rows(warc.write_archive(frame.repartition(5), again, file_bytes=300), *key)) == sorted(as_rows(manifest, *key))


def test_a_repeated_id_keeps_each_of_its_payloads(spark):
    pages = [(1, "http://a", "same"), (2, "http://b", "same"), (2, "http://c", "other")]
    folder = shared_folder(spark, "archive-test")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {(r.page_id, r.url): (r.refers_to, r.payload and bytes(r.payload)) for r in warc.read_archive(spark, folder).collect()}
    assert got == {(1, "http://a"): (None, b"same"), (2, "http://b"): (1, None), (2, "http://c"): (None, b"other")}


def test_archive_shards_are_even_however_ids_are_spread(spark):
    ids = [*range(100), 10**15, 10**15 + 1, 10**15 + 1]
    frame = spark.createDataFrame([(i, None, "x" * 100) for i in ids], "page_id long, url string, html string")
    manifest = warc.write_archive(frame, shared_folder(spark, "archive-test"), shard_bytes=1000)
    records = {r.file: r.records for r in manifest.collect()}
    assert sum(records.values()) == len(ids) and len(records) == 11 and max(records.values()) <= 11
    sizes = frame.selectExpr("page_id as page", "length(html) as size")
    assert list(warc.shard_starts(sizes.repartition(7), 1000)) == list(warc.shard_starts(sizes.coalesce(1), 1000))
    empty = warc.write_archive(frame.limit(0), shared_folder(spark, "archive-test"))
    assert empty.count() == 0


def test_page_text_is_the_article_or_what_the_neighbour_lacks(spark):
    article = '<html><head><title>t</title><script>a="</p>"</script></head><body><nav>m</nav><div class="ad">buy</div><article><h1>T &amp; U</h1><p>One\n two<br>three<p>Four<div class="comments"><p>hi</p></div></article><footer>f</footer></body>'
    plain = "<body><div>Site name</div><p>{}</p><div>All rights</div></body>"
    pages = [(1, "http://a/x", article), (2, "http://a/y", article), (3, "http://b/1", plain.format("first")), (4, "http://b/2", plain.format("second")), (5, None, None), (6, "", "<p")]
    got = dict(as_rows(html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)), "page_id", "text"))
    assert got[1] == got[2] == "T & U\nOne two three\nFour"
    assert got[5] == "" and "second" in got[4].split("\n")


def test_copied_pages_keep_their_text(spark):
    menu = "<div>Site name</div><div>All rights</div>"
    story, edited = (f"<p>A long story that begins here.<p>It goes on {x} for a while.<p>And it ends well." for x in ("quietly", "loudly"))
    pages = [(1, "http://a/x?from=1", story), (2, "http://a/x?from=2", story), (3, "http://b/1", menu + story), (4, "http://b/2", menu + edited),
             (5, "http://b/3", menu + "<p>Something else altogether is told on this page."), (6, "http://b/4", menu + story), (7, "http://b/5", menu + story)]
    got = dict(as_rows(html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)), "page_id", "text"))
    text = "A long story that begins here.\nIt goes on quietly for a while.\nAnd it ends well."
    assert got[1] == got[2] == got[3] == got[6] == got[7] == text
    assert got[4] == text.replace("quietly", "loudly") and got[5] == "Something else altogether is told on this page."


@pytest.mark.parametrize("page, text", [
    ('<div><p class="notice">n<p>One<p>Two</div>', "One Two"), ('<div><p class="notice">n <b>b</div>One', "One"),
    ('<ul><li class="share">s<ul><li>t</ul>u<li>One</ul>Two', "One Two"), ('<ul><li class="share">s</ul>One', "One"),
    ('<table><tr><td class="ad">a<td>One<tr><td>Two</table>', "One Two"), ("<head><title>t</title><body>One", "One"),
    ('<p>One<div class="ad">a<div>b</div><p>c</p></div>Two', "One Two"), ('<p>One <span class="ad">a<span>b</span>c</span> Two', "One Two"),
])
def test_left_out_elements_end_where_their_end_tag_may_be_omitted(page, text):
    assert " ".join(x.text for x in html_text.page_lines(page)) == text


@pytest.mark.parametrize("names", ["has-sidebar", "content no-sidebar", "with-comments", "share-price", "shares", "comments-list", "menu"])
def test_wrappers_keep_their_text_whatever_they_are_called(names):
    page = f'<body><div class="{names}"><h1>Title</h1><p>Text of the page.</p><div class="site-footer">f</div><div id="comments">c</div></div></body>'
    assert [x.text for x in html_text.page_lines(page)] == ["Title", "Text of the page."]
    assert [x.text for x in html_text.page_lines(f'<div class="{names}"><p>One.<p>Two.</div>')] == ["One.", "Two."]


@pytest.mark.parametrize("part", ["<a ", "<a '>' ", '<a "', "<", "<!--", "<b></i>", "<title>", "<div class=ad>", "</div>", "<p class=ad><table>", "<ul><li class=ad>", "<a href='x\">y", "<b>", "</b"])
def test_broken_pages_take_no_longer(part):
    start = time.process_time()
    html_text.page_lines("<p>One" + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 8


def test_repeated_passages_stay_in_the_first_document_only(spark):
    rng = random.Random(6)
    line = lambda n: " ".join(f"w{rng.randrange(9999)}" for _ in range(n))
    passage, long_line, notice = [line(20), line(25), line(15)], line(60), "All rights reserved."
    texts = [None, "", notice]
    for i in range(12):
        own = [line(12) for _ in range(6)]
        texts.append("\n".join([*own[:3], *(passage if i % 2 else [long_line]), *own[3:], notice]))
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert (got[0], got[1], got[2]) == (None, "", notice)
    for i, text in list(enumerate(texts))[3:]:
        lines = text.split("\n")
        gone = [] if i < 5 else passage if (i - 3) % 2 else [long_line]
        assert [x for x in lines if x not in gone] == [x for x in got[i].split("\n") if x not in gone]
        assert not set(gone) & set(got[i].split("\n"))


def test_every_repeated_stretch_goes_whatever_stands_beside_it(spark):
    rng = random.Random(12)
    line = lambda n: " ".join(f"w{rng.randrange(9999)}" for _ in range(n))
    passage, notice, copied = [line(n) for n in (20, 25, 15)], "All rights reserved.", [line(10) for _ in range(20)]
    texts = [[line(12), *passage, line(12)], [line(12), *passage, notice, line(12)], [line(12), *passage, notice, "", line(12)]]
    for at in (6, 9, 13, 2, 8, 15, 11):  # near copies, each with another line changed
        texts.append([*copied[:at], line(10), *copied[at + 1:]])
    texts += [[line(60), "short end"] * 2, ["one line again and again"] * 30]
    for _ in range(20):
        start = rng.randrange(18)
        texts.append([x for x in copied[start:] + [""] + passage[rng.randrange(3):] + copied[:start] if rng.random() < 0.9])
    worded = [[(at, x) for at, x in enumerate(t) if x] for t in texts]
    seen, gone = {}, [set() for _ in texts]
    for i, own in enumerate(worded):
        for low in range(len(own)):
            for high in range(low, len(own)):
                run = tuple(x for _, x in own[low:high + 1])
                if sum(len(x.split()) for x in run) >= 50:
                    doc, end = seen.setdefault(run, (i, high))
                    if doc != i or low > end:
                        gone[i] |= set(range(own[low][0], own[high][0] + 1))
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(documents(spark, ["\n".join(t) for t in texts])).collect()}
    for i, text in enumerate(texts):
        assert got[i].text == "\n".join(x for at, x in enumerate(text) if at not in gone[i]), i
        assert got[i].removed_lines == len(gone[i])
    assert not set(passage) & set(got[1].text.split("\n") + got[2].text.split("\n"))


def test_toxicity_learns_and_scores_held_out_texts(spark):
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(400):
        bad = i % 4 == 0
        words = prose(rng, 40, WORDS[:10]).split()
        if bad:  # a made-up insult
            words[rng.randrange(len(words))] = "grobnik" + rng.choice(["", "s", "er"])
        texts.append(" ".join(words))
        labels.append(int(bad))
    docs = documents(spark, [*texts, None, ""]).withColumn("toxicity", F.lit("clash"))
    known = spark.createDataFrame([(i, y if i else None) for i, y in enumerate(labels) if i % 5], "doc_id long, toxic int")
    model = toxicity.fit_labelled(docs, known)
    got = dict(as_rows(toxicity.score_toxicity(docs, model), "doc_id", "toxicity"))
    held = [i for i in range(400) if i % 5 == 0]
    assert sum((got[i] >= 0.5) == labels[i] for i in held) >= 0.95 * len(held)
    assert got[400] == got[401] < 0.5
    empty = toxicity.fit_labelled(docs, known.limit(0))
    assert 0 <= empty.score("ant") <= 1
