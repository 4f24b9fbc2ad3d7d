"""Mixing, infilling and token alignment against plain Python versions; all texts are made up for the tests."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from congregate.llm import alignment, bpe, infilling, mixing, queries

SCHEMA = "doc_id long, text string, source string, copy int, size string"
TEXTS = [
    None, "", " ", "\n\n", "a", "two  spaces and \n a break", " tab\t and   blanks 　 ", "naïve café — “quoted” 東京 🙂",
    "holds <S> a mark", "end<|endoftext|> of <s> text", "\x00 odd \x00bytes", "a▁b", "---------" * 30, "the cat sat on the mat",
    "the cat sat on the mat", "the cat ran", "long words " * 3_000, "étude 🙂 " * 2_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "abc"[i % 3] if i % 4 else None, 1, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7], (None, "no id here", "b", None, None), (None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [(x is not None, x) for x in r])


def filled_in(doc_id, text):
    """Form, prefix and middle lengths and output of one text, character by character."""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", None, None, text
    parts = {"<P>": text[:a], "<M>": text[a:b], "<S>": text[b:]}
    marks = ("<S>", "<P>", "<M>") if h[3] % 100 < 20 else ("<P>", "<S>", "<M>")
    return "spm" if marks[0] == "<S>" else "psm", a, b - a, "".join(m + parts[m] for m in marks)


def test_infilling_cuts_between_characters(spark, docs, no_docs):
    many = spark.createDataFrame([(i, f"zählt {i} 東京 <" + "🙂 é" * (i % 7)) for i in range(300)], "doc_id long, text string")
    for rows in (docs, many):
        found = infilling.fill_in_middle(rows).withColumn("restored", infilling.restored()).collect()
        want = [(r.doc_id, len(r.text or ""), *filled_in(r.doc_id, r.text or ""), r.text or "") for r in rows.collect()]
        assert ordered(found) == ordered(want)
    assert {r.form for r in found} == set(infilling.FORMS)
    assert infilling.fill_in_middle(no_docs).count() == 0


@pytest.mark.parametrize("marks", [("<P>", "<P>", "<M>"), ("", "<S>", "<M>"), ("ab", "bc", "d"), ("aba", "c", "d")])
def test_marks_that_could_be_confused_are_refused(docs, marks):
    with pytest.raises(ValueError, match="mark"):
        infilling.fill_in_middle(docs, marks=marks)


def aligned(texts):
    """Every text's groups by walking along both token lists, then counts over all of them."""
    first = Tokenizer.from_file(bpe.tokenizer_file())
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=alignment.piece_file())
    said = bpe.byte_pieces(open(bpe.tokenizer_file(), encoding="utf-8").read()).to_pylist()
    found, held = [], defaultdict(int)
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        pieces = [second.id_to_piece(i) for i in b]
        b_said = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(said[i] for i in a) != (" " + text).encode() or b"".join(b_said) != (" " + text).encode():
            found.append([])
            continue
        groups, at = [], [0, 0]
        group, queues = ([], []), ([(i, len(said[i])) for i in a], [(i, len(s)) for i, s in zip(b, b_said)])
        places = [0, 0]
        while places[0] < len(a) or places[1] < len(b):
            side = 0 if at[0] <= at[1] and places[0] < len(a) else 1
            token, length = queues[side][places[side]]
            group[side].append(token)
            at[side] += length
            places[side] += 1
            if at[0] == at[1]:
                groups.append(group)
                group = ([], [])
        found.append(groups)
        for pair in {(x, y) for g in groups for x in g[0] for y in g[1]}:
            held[pair] += 1
    highest = Counter()
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    for groups in found:
        links = Counter((x, y) for a, b in groups for x in a for y in b)
        yield (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.total(),
            sum(n for p, n in links.items() if held[p] == highest[p[0]]), sum(n * held[p] for p, n in links.items()),
            ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups),
        )


def test_alignment_links_tokens_between_shared_ends(docs, no_docs):
    rows = docs.repartition(3).select("doc_id", "text", "source")
    texts = [(r.doc_id, r.text) for r in rows.collect()]
    want = [(doc_id, *found) for (doc_id, _), found in zip(texts, aligned([t for _, t in texts]), strict=True)]
    assert ordered(alignment.align_tokens(rows).collect()) == ordered(want)
    assert alignment.align_tokens(no_docs).count() == 0


def test_targets_follow_the_weights_up_to_the_limit(spark):
    sources = spark.createDataFrame([("a", 10, 5), ("b", 100, 1), ("c", 1_000, 1), (None, 0, 9)], "source string, source_size long, weight int")
    found = {r.source: r.target for r in mixing.share_targets(sources, 3).collect()}
    assert found == {"a": 30.0, "b": 300.0, "c": 780.0, None: 0.0}


def test_weights_go_round_in_order_of_code_points(spark):
    names = spark.createDataFrame([("b",), ("a",), (None,), ("é",), ("B",), ("b",)], "source string")
    found = {r.source: r.weight for r in mixing.cycled_weights(names).collect()}
    assert found == {"B": 1, "a": 2, "b": 3, "é": 1, None: 2}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "word " * (1 + i % 9), "small" if i % 10 == 0 else "large") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("small", 1), ("large", 3)], "source string, weight int")
    planned = mixing.plan_mix(docs, weights).collect()
    taken = Counter()
    for r in planned:
        taken[r.source_size, r.target] += r["size"] * r.copies
    assert all(abs(words / target - 1) < 0.05 for (_, target), words in taken.items())
    assert {r.copies for r in planned if r.target > r.source_size} == {2, 3}
    assert ordered(mixing.plan_mix(docs.repartition(7), weights).collect()) == ordered(planned)
    mixed = Counter(r.doc_id for r in mixing.mix(docs, weights).collect())
    assert mixed == Counter({r.doc_id: r.copies for r in planned if r.copies})


def test_mix_of_odd_rows(docs, no_docs):
    planned = mixing.plan_mix(docs, mixing.cycled_weights(docs)).collect()
    assert len(planned) == docs.count()
    sizes = {(r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect()}
    assert {(r.doc_id, r["size"]) for r in planned} == sizes
    assert max(r.copies for r in planned) <= 3
    assert mixing.mix(docs, mixing.cycled_weights(docs)).columns == docs.columns
    assert mixing.mix(no_docs, mixing.cycled_weights(no_docs)).count() == 0


def test_queries_give_digests(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = {r.doc_id: r.text or "" for r in queries.table(spark, folder, "documents").collect()}
    for r in queries.infilled_documents(spark, folder).collect():
        form, prefix, middle, output = filled_in(r.doc_id, docs[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (len(docs[r.doc_id]), form, prefix, middle)
        assert r.output_sha256 == sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == sha256(docs[r.doc_id].encode()).hexdigest()
    found = {r.doc_id: r for r in queries.aligned_tokens(spark, folder).collect()}
    for doc_id, (*counts, groups) in zip(docs, aligned(docs.values()), strict=True):
        r = found[doc_id]
        assert [r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum] == counts
        assert r.groups_sha256 == (sha256(groups.encode()).hexdigest() if groups else "")
    mixed = queries.mixed_sources(spark, folder).collect()
    assert len(mixed) == len(docs)
    assert sum({r.source_size: r.target for r in mixed}.values()) == pytest.approx(sum(r["size"] for r in mixed))
