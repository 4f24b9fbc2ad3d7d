"""Operators on documents against brute-force versions, over small rows with odd ones among them.

All texts, credentials included, are made up for these tests.
"""

import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from congregate.llm import bpe, decontaminate, language, licences, secret_scan, sharding, simhash, token_store

SCHEMA = "doc_id long, text string, lang string, note string"
KEY = "AKIA" + "Q7" * 8
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "two  spaces and \n a break", "tab\t and   blanks 　 ", "naïve café — “quoted” 東京 🙂",
    "end<|endoftext|> of  <|endoftext|>text", "it's we'll 123 4567 x²", "\x1c\x85 \x1d odd\x00", "  leading and trailing  ",
    f"password = 'hunter22x' {KEY} deadbeefdeadbeefdeadbeef00", "token: key Secret=abcdef passwd:aa api_key=\"zzzzzz\"",
    "long " * 40_000, "same text", "same text", "same text",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id here", None, None), (None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(bpe.tokenizer_file())


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def none_first(rows):
    return sorted(rows, key=lambda r: [(x is not None, x) for x in r])


def test_bpe_equals_the_tokenizer(docs, no_docs, tokenizer):
    got = [(r.doc_id, bytes(r.ids), r.decoded) for r in bpe.encode_and_decode(docs).collect()]
    want = []
    for doc_id, text in texts_of(docs):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        want.append((doc_id, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)))
    assert none_first(got) == none_first(want)
    assert bpe.encode_and_decode(no_docs).count() == 0


def test_words_join_to_the_text():
    texts = [t or "" for t in ODD_TEXTS]
    words = bpe.split_words(pa.array(texts))
    said = [k[1:] if k[:1] == bpe.LITERAL else " " + k for k in words.keys]
    runs = np.split(words.codes, words.starts[1:-1])
    assert ["".join(said[c] for c in run) for run in runs] == texts


def test_token_store_keeps_every_document(spark, docs, no_docs, tokenizer, tmp_path):
    token_store.write_store(docs, str(tmp_path / "store"))
    found = token_store.read_store(spark, str(tmp_path / "store"))
    texts = sorted(texts_of(docs), key=lambda r: (r[0] is not None, r[0], r[1]))
    want, start = [], 0
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = none_first(tuple(r) for r in found.collect())
    known = [r for r in want if r[0] is not None]
    assert [r for r in got if r[0] is not None] == known
    assert len(got) == len(want) and sum(r[2] for r in got) == start
    assert rows_of(token_store.read_store(spark, str(tmp_path / "store"), [5, 7, 10**6])) == [r for r in known if r[0] in (5, 7)]
    token_store.write_store(no_docs, str(tmp_path / "empty"))
    assert token_store.read_store(spark, str(tmp_path / "empty")).count() == 0


def test_index_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(0).integers(-(2**62), 2**62, 3000))
    index = token_store.build_index(keys)
    assert sorted(index[2]) == list(range(len(keys)))
    assert (token_store.find(keys, *index) == np.arange(len(keys))).all()
    assert (token_store.find(keys[:500] + 1, *index) == -1).mean() > 0.99


def fewest(sizes, shards):
    """Smallest capacity for consecutive shards, by trying every cut."""
    cuts = combinations(range(1, len(sizes)), shards - 1)
    return min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)), strict=True)) for c in cuts)


def test_shards_are_as_small_as_can_be(spark, no_docs):
    rng = np.random.default_rng(3)
    for shards in (2, 4):
        texts = ["x" * int(n) for n in rng.permutation(np.arange(1, 14) ** 2)]
        df = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
        got = {r.doc_id: r for r in sharding.shard_documents(df, shards).collect()}
        loads = [sum(r.size for r in got.values() if r.shard == s) for s in range(shards)]
        assert max(loads) == fewest([len(t) + 16 for t in texts], shards)
        assert [got[i].shard for i in range(len(texts))] == sorted(got[i].shard for i in range(len(texts)))
    assert sharding.shard_documents(no_docs, 4).count() == 0


def test_search_for_cuts_refines_to_the_exact_answer(spark, monkeypatch):
    monkeypatch.setattr(sharding, "DETAIL", 16)
    ends = np.cumsum(np.random.default_rng(5).integers(16, 900, 3000))
    capacity, cuts = sharding.smallest_capacity(spark.createDataFrame([(int(e),) for e in ends], "end long"), int(ends[-1]), 7)
    whole = sharding.Outline(int(ends[-1]))
    whole.known, whole.hides = np.array([0, *ends]), np.zeros(len(ends), bool)
    assert sharding.fits(whole, capacity, 7) and not sharding.fits(whole, capacity - 1, 7)
    assert set(cuts) <= set(ends.tolist()) and max(np.diff([0, *cuts, ends[-1]])) <= capacity


def test_copies_share_a_shard_and_slots_have_no_gaps(docs):
    got = sharding.shard_documents(docs, 5).collect()
    assert len(got) == docs.count()
    assert len({r.shard for r in got if r.doc_id in (15, 16, 17)}) == 1
    for shard in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def plain_spans(text):
    out = []
    patterns = [
        ("assign", r"""(?a)((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    for rank, (kind, pattern, group, least) in enumerate(patterns):
        out += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(out)


def test_secrets_are_found_in_every_copy_and_scanned_once(spark, docs, no_docs):
    found, ledger = secret_scan.scan_documents(docs)
    got = none_first((r.doc_id, [tuple(s) for s in r.found]) for r in found.collect())
    assert got == none_first((i, plain_spans(t)) for i, t in texts_of(docs))
    assert ledger.count() == 3 * len({t for _, t in texts_of(docs)})
    more = docs.union(spark.createDataFrame([(99, f"new {KEY}", None, None)], SCHEMA))
    assert secret_scan.update_ledger(more.select(secret_scan.blob().alias("blob"), "text"), ledger).count() == 3
    newer = (*secret_scan.RULES[:2], secret_scan.Rule("hex", r"[0-9a-f]+", 0, 30, r"[0-9a-f]{30}"))
    again = secret_scan.update_ledger(docs.select(secret_scan.blob().alias("blob"), "text"), ledger, newer)
    assert {r.rule for r in again.collect()} == {newer[2].version}
    assert secret_scan.scan_documents(no_docs)[0].count() == 0


def test_masking_leaves_the_rest_of_the_text(docs):
    before = dict(r for r in texts_of(docs) if r[0] is not None)
    for row in secret_scan.mask_documents(docs).where("doc_id is not null").collect():
        text, end, kept = before[row.doc_id], 0, []
        for start, _, _, stop in plain_spans(text):
            if start >= end:
                kept.append(text[end:start])
            end = max(end, stop)
        assert (row.text or "") == "[SECRET]".join([*kept, text[end:]])


def plain_fingerprint(text, words_per_shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + words_per_shingle]).encode(), 42) for i in range(n)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > n)


def test_fingerprints_equal_the_definition(docs):
    for _, text in texts_of(docs):
        assert simhash.fingerprint(text, 3) % 2**64 == plain_fingerprint(text)


def plain_components(prints, max_bits):
    root = {i: i for i in prints}

    def top(i):
        return i if root[i] == i else top(root[i])

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= max_bits:
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {i: top(i) for i in prints}


@pytest.mark.parametrize("per_node", [8192, 20])
def test_trie_join_finds_all_components(spark, monkeypatch, per_node):
    monkeypatch.setattr(simhash, "NODE_FINGERPRINTS", per_node)
    rng = np.random.default_rng(1)
    prints = [int(x) for x in rng.integers(0, 2**63, 60)]
    for _ in range(340):
        near = prints[rng.integers(len(prints))]
        for bit in rng.integers(0, 64, rng.integers(1, 5)):
            near ^= 1 << int(bit)
        prints.append(near)
    prints = dict(enumerate(dict.fromkeys(prints)))
    signed = {i: p - 2**64 if p >= 2**63 else p for i, p in prints.items()}
    links = simhash.similar_links(spark.createDataFrame([(p,) for p in signed.values()], "fingerprint long"), 2)
    root = {r.node: r.root for r in simhash.component_roots(links).collect()}
    want = plain_components(prints, 2)
    got = {i: root.get(p, p) for i, p in signed.items()}
    assert len(set(want.values())) < len(want)
    groups = lambda g: sorted(sorted(i for i in g if g[i] == r) for r in set(g.values()))
    assert groups(got) == groups(want)


def test_near_duplicates_name_the_smallest_document(docs, no_docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None}
    prints = {i: plain_fingerprint(t) for i, t in texts_of(docs) if i is not None}
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints, 2)
    assert simhash.near_duplicates(no_docs).count() == 0


def plain_alignment(doc, item):
    best, table = 0, np.zeros((len(item) + 1, len(doc) + 1), int)
    for i in range(1, len(item) + 1):
        for j in range(1, len(doc) + 1):
            same = 2 if item[i - 1] == doc[j - 1] else -1
            table[i, j] = max(0, table[i - 1, j - 1] + same, table[i - 1, j] - 1, table[i, j - 1] - 1)
            best = max(best, table[i, j])
    return best


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(2)
    for _ in range(30):
        doc, item = rng.integers(0, 6, rng.integers(1, 40)), rng.integers(0, 6, rng.integers(1, 20))
        assert decontaminate.align(doc, item)[0] == plain_alignment(doc, item)


def test_copied_and_edited_items_are_caught(spark, no_docs):
    rng = np.random.default_rng(4)
    vocabulary = ["".join(rng.choice(list("abcdefghij"), 4)) for _ in range(400)]
    say = lambda n: [str(w) for w in rng.choice(vocabulary, n)]
    items = [say(30) for _ in range(5)]
    edited = [w if i % 9 else "changed" for i, w in enumerate(items[1])]
    texts = [" ".join(t) for t in (say(50) + items[0] + say(50), say(9) + edited + say(9), say(200), items[2][:5] + say(90), items[3] * 3)]
    benchmark = spark.createDataFrame([*[(i, " ".join(t).upper()) for i, t in enumerate(items)], (5, None), (6, "too short"), (None, "")], "item_id long, text string")
    df = spark.createDataFrame([*[(i, t, None, None) for i, t in enumerate(texts)], (90, None, None, None), (91, "", None, None)], SCHEMA)
    got = {(r.doc_id, r.item_id): r.score for r in decontaminate.contaminated(df, benchmark).collect()}
    assert set(got) == {(0, 0), (1, 1), (4, 3)}
    assert got[0, 0] == 1 and 0.5 < got[1, 1] < 1
    assert decontaminate.contaminated(no_docs, benchmark).count() == 0
    assert decontaminate.contaminated(df, benchmark.limit(0)).count() == 0


def test_edited_copies_are_caught_beside_any_number_of_exact_ones(spark):
    rng = np.random.default_rng(5)
    items = [["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(30)] for _ in range(6)]
    edited = [["changed" if i % step == step - 1 else w for i, w in enumerate(item)] for item in items for step in (4, 5, 6, 7)]
    texts = [" ".join(t) for t in edited + items * 200]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    df = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    got = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(df, benchmark).collect()}
    assert got == {(i, i // 4 if i < len(edited) else (i - len(edited)) % 6) for i in range(len(texts))}


def test_leaks_equal_those_of_aligning_everything(spark):
    rng = np.random.default_rng(6)
    say = lambda n: [str(w) for w in rng.choice(["".join(rng.choice(list("abcdefgh"), 3)) for _ in range(60)], n)]
    phrase = say(6)  # begins every item and comes in many documents
    items = [phrase + say(int(n)) for n in rng.integers(8, 30, 25)]
    docs = [say(int(n)) + phrase + say(int(n)) for n in rng.integers(1, 40, 40)]
    for i, item in enumerate(items):
        copy = [w for k, w in enumerate(item) if k % (4 + i % 5)]
        docs.append(say(20) + copy + say(20))
        docs.append(say(5) + ["changed" if k % (4 + i % 5) == 3 else w for k, w in enumerate(item)])
    benchmark = spark.createDataFrame([(i if i else None, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    df = spark.createDataFrame([(i, " ".join(t), None, None) for i, t in enumerate(docs)], SCHEMA)
    got = {(r.doc_id, r.item_id): r.score for r in decontaminate.contaminated(df, benchmark).collect()}
    known = decontaminate.WordHashes()
    hashed = lambda words: decontaminate.word_hashes(" ".join(words), known)
    scores = {(d, i if i else None): decontaminate.align(hashed(doc), hashed(item))[0] / (2 * len(item)) for d, doc in enumerate(docs) for i, item in enumerate(items)}
    assert got == {pair: score for pair, score in scores.items() if score >= decontaminate.LEAST_SCORE}


def test_licences_are_found_in_any_dress(spark, no_docs):
    mit = (licences.TEXTS / "MIT.txt").read_text().replace("<year> <copyright holders>", "2021 A. Nobody")
    wrapped = re.sub(r"(.{60}\S*) ", r"\1\n", mit.upper()).replace("LICENSE", "Licence")
    texts = [mit, wrapped, mit + " and more", "Some words.\nreleased under the MIT licence\nMore.", None, "", "The license"]
    df = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.whole_text, r.stated) for r in licences.scan_licences(df).collect()}
    nothing = (None, [])
    assert got == {0: ("MIT", []), 1: ("MIT", []), 2: nothing, 3: (None, ["MIT"]), 4: nothing, 5: nothing, 6: nothing}
    assert licences.scan_licences(no_docs).count() == 0


def test_common_licences_and_notices_are_known(spark):
    text = lambda name: (licences.TEXTS / f"{name}.txt").read_text()
    whole = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause"]
    mit = text("MIT").replace("Copyright (c) <year> <copyright holders>", "Copyright Jane Doe\nAll rights reserved.")
    stated = {
        "# SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause", "Licensed under the MIT License": "MIT",
        " * Licensed under the Apache License, Version 2.0 (the \"License\");": "Apache-2.0",
        "This program is licensed under the GNU Lesser General Public License, version 2.1 or later.": "LGPL-2.1",
    }
    short = text("Apache-2.0").split("APPENDIX")[0]
    texts = [*map(text, whole), mit, mit.replace("MIT License", "The MIT License (MIT)", 1), short, *(f"Code.\n{s}\nMore." for s in stated)]
    df = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    got = [r for r in licences.scan_licences(df).orderBy("doc_id").collect()]
    assert [r.whole_text for r in got] == [*whole, "MIT", "MIT", "Apache-2.0", *[None] * len(stated)]
    assert [r.stated for r in got[-len(stated) :]] == [[s] for s in stated.values()]
    known = licences.known_licences(spark)
    assert known.count() == known.select("digest").distinct().count()


def test_languages_are_told_apart(spark, data_dir, no_docs):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    train, test = docs.where("doc_id % 3 != 1"), docs.where("doc_id % 3 = 1 and lang is not null")
    model = language.train(train.select("text", "lang", "doc_id"))
    got = language.identify(test, model)
    assert got.where("lang = lang_pred").count() > 0.97 * test.count()
    assert got.where("accepted").count() > 0.99 * test.count()
    odd = spark.createDataFrame([(1, None, "en", None), (2, "12 + 3!", "en", None), (3, "", None, None)], SCHEMA)
    assert {(r.lang_pred, r.score, r.accepted) for r in language.identify(odd, model).collect()} == {("und", 0.0, False)}
    assert language.identify(no_docs, model).count() == 0
    assert language.train(no_docs) is None
    assert {r.lang_pred for r in language.identify(odd, None).collect()} == {"und"}


def test_languages_not_learned_are_rejected(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null and text rlike '[a-z]{2}'").select("doc_id", "text", "lang")
    model = language.train(docs.where("lang <> 'fr' and doc_id % 3 != 1"))
    share = lambda df: df.selectExpr("avg(int(accepted))").first()[0]
    known = docs.where("lang <> 'fr' and doc_id % 3 = 1")
    assert share(language.identify(docs.where("lang = 'fr'"), model)) < 0.1
    for size in (10, 40, 200):
        assert share(language.identify(known.selectExpr("doc_id", f"left(text, {size}) as text"), model)) > 0.98
    rng = np.random.default_rng(6)
    letters = [(i, "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz   "), 100)), None, None) for i in range(50)]
    assert share(language.identify(spark.createDataFrame(letters, SCHEMA), model)) == 0


def test_ids_that_are_no_text_decode_to_replacement_characters(tokenizer):
    with open(bpe.tokenizer_file(), encoding="utf-8") as file:
        pieces = bpe.byte_pieces(file.read())
    rows = [[], list(range(120, 260)), [50256], tokenizer.encode("東").ids[:1]]
    ids = pa.array([np.array(r, "<u4").tobytes() for r in rows], pa.large_binary())
    assert bpe.decode_ids(ids, pieces).to_pylist() == [tokenizer.decode(r, skip_special_tokens=False) for r in rows]


def test_columns_of_any_name_pass_through(spark):
    names = ["has_letter", "has_letter_", "blob", "blob_", "found", "found_"]
    df = spark.createDataFrame([(1, "token: abcdef1 here", *names)], ["doc_id", "text", *names])
    assert secret_scan.mask_documents(df).collect() == [(1, "[SECRET] here", *names)]
    assert language.identify(df, None).select(names).first() == tuple(names)
