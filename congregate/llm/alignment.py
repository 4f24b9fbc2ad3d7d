"""Aligning the tokens of two tokenizers, to carry weights or scores of one vocabulary over to another.

Each text is tokenised whole by both, a byte-level BPE and a piece BPE that writes a blank before the
text.  Where tokens of both end at the same byte and the next ones begin with a blank, the text is cut
into windows.  A window is known by its token ids, and the same few windows make up most of a corpus:
each distinct one is aligned once per block of documents.  Within a window the tokens between two ends
that both tokenizers share form a group, and every token of one side is linked to every one of the other.

How many documents link a pair of ids is counted over the whole corpus: blocks send their distinct
pairs with the number of documents that hold them, and get the totals back.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from congregate.llm.bpe import (
    BLANK, CUT, ID_TYPE, IRREGULAR, LITERAL, WordEncoder, Words, byte_pieces, decode_ids, pack, place_ids, slices, tokenizer_file, unpack,
)
from congregate.llm.stored import written

#: How piece vocabularies write a blank.
PIECE_BLANK = "▁"
#: Words that each encoder of a Python worker remembers.
CAPACITY = 60_000
#: UTF-8 bytes of text per block of documents.
BLOCK_BYTES = 1 << 20
TOKEN_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")


def piece_file(path: str | None = None) -> str:
    """Path of the piece BPE file: ``path``, or the default file in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceEncoder:
    """Ids that a piece BPE gives to words with a blank before them."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, bytes] = {}

    def encode_keys(self, keys: list[str]) -> list[bytes]:
        if len(self.ids) + len(keys) > CAPACITY:
            self.ids = {}
        new = [k for k in keys if k not in self.ids]
        self.ids.update((k, array("I", ids).tobytes()) for k, ids in zip(new, self.model.encode(new, num_threads=1), strict=True))
        return [self.ids[k] for k in keys]

    def pieces(self) -> pa.Array:
        """The bytes that each id stands for, by id."""
        names = [(i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]
        said = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace(PIECE_BLANK, BLANK).encode() for i, p in names]
        return pa.array(said, pa.large_binary())


def spaced_words(texts: pa.Array) -> Words:
    """The words of texts that aren't empty; every key stands for a blank and itself, a text's first word too.

    Neither tokenizer merges across a single blank between two other characters.
    """
    chunks = pc.split_pattern(texts, BLANK)
    starts = chunks.offsets.to_numpy().astype(np.int64)
    coded = chunks.flatten().dictionary_encode()
    keys, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    odd_texts = np.flatnonzero(pc.match_substring_regex(texts, rf"\A |{IRREGULAR}").to_numpy(zero_copy_only=False))
    if len(odd_texts):
        place = {k: i for i, k in enumerate(keys)}
        runs = np.split(codes, starts[1:-1])
        for i in odd_texts:
            first, *others = CUT.split(texts[i].as_py())
            runs[i] = np.array([place.setdefault(w, len(place)) for w in (first, *(o[1:] for o in others))], np.int32)
        keys, codes, starts = [*place], np.concatenate(runs), np.cumsum([0, *map(len, runs)])
    return Words(keys, codes, starts)


def flat_ids(ids: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows in a row, and where each row starts."""
    _, offsets, data = ids.buffers()
    starts = np.frombuffer(offsets, np.int64)[ids.offset : ids.offset + len(ids) + 1] // ID_TYPE.itemsize
    found = np.frombuffer(data, ID_TYPE)[starts[0] : starts[-1]] if data else np.zeros(0, ID_TYPE)
    return found.astype(np.int64), starts - starts[0]


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each start, that number and the ones after it, ``counts`` in all."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each run that begins at one of ``starts`` and ends at the next."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[starts])


@dataclass(frozen=True)
class Alignment:
    """Distinct windows aligned: their counts and groups, and the id pairs that each one links."""

    counts: dict[str, np.ndarray]
    groups: pa.LargeStringArray
    pairs: np.ndarray
    pair_of: np.ndarray
    links: np.ndarray
    starts: np.ndarray


class Aligner:
    """Both tokenizers with the bytes of their tokens.  Ids of the second follow those of the first in a window."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.first = WordEncoder(tokenizer_json, CAPACITY)
        self.first.tokenizer.encode_special_tokens = True
        self.second = PieceEncoder(model)
        self.pieces = byte_pieces(tokenizer_json), self.second.pieces()
        self.sizes = [len(p) for p in self.pieces]
        both = pa.concat_arrays(self.pieces)
        self.lengths = pc.binary_length(both).to_numpy()
        self.spaced = np.array([p[:1] == b" " for p in both.to_pylist()])

    def forget(self) -> None:
        """Give back the memory of the words seen so far."""
        self.first.ids, self.second.ids = {}, {}
        pa.default_memory_pool().release_unused()

    def tokenise(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Ids of both tokenizers for the texts that both give back byte for byte, and which texts these are."""
        kept = pc.greater(pc.binary_length(texts), 0)
        texts = texts.filter(kept)
        words = spaced_words(texts)
        keys = [LITERAL + BLANK + k if k[:1] == LITERAL else k for k in words.keys]
        ids = [place_ids(words, self.first.encode_keys(keys)), place_ids(words, self.second.encode_keys(words.keys))]
        spaced = pc.binary_join_element_wise(pa.scalar(BLANK, pa.large_string()), texts.cast(pa.large_string()), pa.scalar("", pa.large_string()))
        same = pc.and_(*(pc.equal(decode_ids(i, p), spaced) for i, p in zip(ids, self.pieces, strict=True)))
        valid = kept.to_numpy(zero_copy_only=False).copy()
        valid[valid] = same.to_numpy(zero_copy_only=False)
        return ids[0].filter(same), ids[1].filter(same), valid

    def cut(self, first: pa.Array, second: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """All windows, as ids of both sides in a row, and the first window of each text."""
        a, text_starts = flat_ids(first)
        b = flat_ids(second)[0] + self.sizes[0]
        begins = [np.cumsum(self.lengths[ids]) - self.lengths[ids] for ids in (a, b)]
        blanks = [np.zeros(int(self.lengths[a].sum()), bool) for _ in (a, b)]
        for ids, begin, blank in zip((a, b), begins, blanks, strict=True):
            blank[begin[self.spaced[ids]]] = True
        anchors = blanks[0] & blanks[1]
        opens = [np.flatnonzero(anchors[begin]) for begin in begins]
        sizes = [np.diff(np.append(o, len(ids))) for o, ids in zip(opens, (a, b), strict=True)]
        window = np.empty(len(a) + len(b), ID_TYPE)
        window[runs(opens[0] + opens[1], sizes[0])] = a
        window[runs(opens[0] + opens[1] + sizes[0], sizes[1])] = b
        starts = np.append(opens[0] + opens[1], len(window)) * ID_TYPE.itemsize
        windows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(opens[0]), [None, pa.py_buffer(starts), pa.py_buffer(window)])
        return windows, np.searchsorted(opens[0], text_starts)

    def align(self, windows: pa.LargeBinaryArray) -> Alignment:
        """Groups and links of distinct windows."""
        ids, starts = flat_ids(windows)
        of = np.repeat(np.arange(len(windows)), np.diff(starts))
        is_second = ids >= self.sizes[0]
        sides = [np.flatnonzero(~is_second), np.flatnonzero(is_second)]
        ends = [np.cumsum(self.lengths[ids[side]]) for side in sides]
        shared = np.intersect1d(*ends, assume_unique=True)
        group = np.empty(len(ids), np.int64)
        for side, end in zip(sides, ends, strict=True):
            group[side] = np.searchsorted(shared, end)
        window_of_group = np.empty(len(shared), np.int64)
        window_of_group[group] = of

        order = np.argsort(group * 2 + is_second, kind="stable")
        ordered, second, own = group[order], is_second[order], np.where(is_second, ids - self.sizes[0], ids)
        after = np.where(np.append(ordered[1:] != ordered[:-1], True), 2, np.append(second[1:] != second[:-1], False))
        marks = pa.array([",", "|", ";"], pa.large_string()).take(pa.array(after.astype(np.int64)))
        said = pc.binary_join_element_wise(pa.array(own[order]).cast(pa.large_string()), marks, pa.scalar("", pa.large_string()))
        _, offsets, data = said.buffers()
        text_starts = np.frombuffer(offsets, np.int64)[starts] if len(ids) else starts
        groups = pa.LargeStringArray.from_buffers(len(windows), pa.py_buffer(text_starts), data or pa.py_buffer(b""))

        distinct = [np.unique(group[side] * max(self.sizes) + own[side], return_counts=True) for side in sides]
        (a_group, a), (b_group, b) = (np.divmod(keys, max(self.sizes)) for keys, _ in distinct)
        partners = np.bincount(b_group, minlength=len(shared))
        left = np.repeat(np.arange(len(a)), partners[a_group])
        right = runs((np.cumsum(partners) - partners)[a_group], partners[a_group])
        pairs, pair_of = np.unique(a[left] * self.sizes[1] + b[right], return_inverse=True)
        links = distinct[0][1][left] * distinct[1][1][right]
        pair_starts = np.searchsorted(window_of_group[a_group[left]], np.arange(len(windows) + 1))
        counts = {
            "n_a": sums(~is_second, starts),
            "n_b": sums(is_second, starts),
            "n_groups": np.bincount(window_of_group, minlength=len(windows)),
            "n_links": sums(links, pair_starts),
        }
        return Alignment(counts, groups, pairs, pair_of, links, pair_starts)


@lru_cache(maxsize=1)
def shared_aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """An aligner that the tasks of a Python worker hand on."""
    return Aligner(tokenizer_json, model)


def documents_per_pair(found: Alignment, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """In how many documents each pair of ``found`` is linked; ``codes`` are the documents' windows in a row."""
    width = max(1, len(found.starts) - 1)
    held = np.unique(np.repeat(np.arange(len(starts) - 1), np.diff(starts)) * width + codes)
    doc, window = np.divmod(held, width)
    counts = np.diff(found.starts)[window]
    pairs = found.pair_of[runs(found.starts[window], counts)]
    each = np.unique(np.repeat(doc, counts) * max(1, len(found.pairs)) + pairs)
    return np.bincount(each % max(1, len(found.pairs)), minlength=len(found.pairs))


def align_tokens(docs: DataFrame, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """Tokens of every document under both tokenizers, aligned.

    Returns doc_id; n_a and n_b, the tokens of each; n_groups; n_links, the pairs of a token of each side
    within one group; n_best, the links whose id pair no other pair of the same first id exceeds in the
    number of documents that link it; count_sum, those numbers summed over all links; and groups, the ids as
    ``a1,a2|b1;a3|b2``.  Texts that are null or empty, or that a tokenizer doesn't give back byte for byte,
    have no tokens: zeros and empty groups.  Strings of special tokens are ordinary text.  Other columns are
    left out; rows with a null or repeated doc_id come out as often as they go in.
    """
    with open(tokenizer_file(tokenizer), encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(piece_file(model), "rb") as file:
        proto = file.read()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    second_size = len(PieceEncoder(proto).pieces())

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(tokenizer_json, proto)
        for batch in batches:
            at = 0
            for texts in slices(batch["text"], BLOCK_BYTES):
                *ids, valid = aligner.tokenise(texts)
                windows, text_windows = aligner.cut(*ids)
                coded = windows.dictionary_encode()
                codes = coded.indices.to_numpy()
                aligned = aligner.align(coded.dictionary)
                held = documents_per_pair(aligned, codes, text_windows)
                windows_of = np.zeros(len(texts), np.int64)
                windows_of[valid] = np.diff(text_windows)
                payload = [
                    pa.table({"doc_id": batch["doc_id"][at : at + len(texts)], "windows": windows_of}),
                    pa.table({"code": codes.astype(np.min_scalar_type(len(coded.dictionary)))}),
                    pa.table({"window": coded.dictionary}),
                ]
                yield pa.RecordBatch.from_pydict({
                    **{name: pa.array([pack(table)], pa.binary()) for name, table in zip(("docs", "codes", "windows"), payload, strict=True)},
                    "pairs": pa.array([aligned.pairs]),
                    "held": pa.array([held]),
                })
                at += len(texts)
        aligner.forget()

    schema = "docs binary, codes binary, windows binary, pairs array<long>, held array<long>"
    blocks = docs.select("doc_id", "text").mapInArrow(tokenise, schema).withColumn("block", F.monotonically_increasing_id())
    blocks = written(blocks, "aligned-windows")
    asked = blocks.select(F.col("block").alias("asker"), F.posexplode(F.arrays_zip("pairs", "held")).alias("at", "asked"))
    asked = asked.select("asker", "at", "asked.*")
    counts = asked.groupBy("pairs").agg(F.sum("held").alias("count")).withColumn("first", F.expr(f"pairs div {second_size}"))
    highest = counts.groupBy("first").agg(F.max("count").alias("highest"))
    graded = counts.join(highest, "first").select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = asked.join(graded, "pairs").select("asker", "at", "count", "best")

    def put_in_place(block: pa.Table, answers: pa.Table) -> pa.Table:
        doc_ids, windows_of = unpack(block["docs"][0].as_py()).columns
        codes = unpack(block["codes"][0].as_py())["code"].to_numpy()
        aligned = shared_aligner(tokenizer_json, proto).align(unpack(block["windows"][0].as_py())["window"].combine_chunks())
        starts = np.concatenate([[0], np.cumsum(windows_of.to_numpy())])
        count, best = np.zeros(len(aligned.pairs), np.int64), np.zeros(len(aligned.pairs), bool)
        at = answers["at"].to_numpy()
        count[at], best[at] = answers["count"].to_numpy(), answers["best"].to_numpy()
        per_window = aligned.counts | {
            "n_best": sums(aligned.links * best[aligned.pair_of], aligned.starts),
            "count_sum": sums(aligned.links * count[aligned.pair_of], aligned.starts),
        }
        _, offsets, data = aligned.groups.take(pa.array(codes)).buffers()
        text_starts = np.frombuffer(offsets, np.int64)[starts] if len(codes) else starts
        groups = pa.LargeStringArray.from_buffers(len(doc_ids), pa.py_buffer(text_starts), data or pa.py_buffer(b""))
        columns = {name: pa.array(sums(values[codes], starts)) for name, values in per_window.items()}
        return pa.table({"doc_id": doc_ids, **columns, "groups": pc.utf8_rtrim(groups, ";").cast(pa.string())})

    columns = ", ".join(f"{name} long" for name in (*TOKEN_COLUMNS, "n_best", "count_sum"))
    payloads = blocks.select("block", "docs", "codes", "windows").groupBy("block")
    return payloads.cogroup(answers.groupBy("asker")).applyInArrow(put_in_place, f"doc_id {id_type}, {columns}, groups string")
