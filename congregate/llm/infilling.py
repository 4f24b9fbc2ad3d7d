"""Fill-in-the-middle: documents rearranged so that a model learns to write a missing middle.

A document is cut at two random places into prefix, middle and suffix.  The parts are written with a
mark before each, the middle last; some documents stay as they are.

Cuts are drawn in characters, but texts are stored as UTF-8.  Most characters take one byte, so only
the others are indexed: their positions, and the bytes they take beyond one.  A binary search in this
sparse index turns characters into bytes and back, and within runs of ASCII that is plain arithmetic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from congregate.llm.bpe import slices

#: Marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
#: As it was; prefix, suffix, middle; suffix, prefix, middle.
FORMS = ("plain", "psm", "spm")
TEXT = pa.large_string()


class CharacterIndex:
    """Positions of the characters of some UTF-8 bytes that take more than one byte."""

    def __init__(self, data: np.ndarray):
        self.bytes_at = np.flatnonzero(data >= 0xC0)
        first = data[self.bytes_at]
        excess = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(excess)])
        self.chars_at = self.bytes_at - self.excess[:-1]

    def to_chars(self, offsets: np.ndarray) -> np.ndarray:
        """Characters before each byte offset."""
        return offsets - self.excess[np.searchsorted(self.bytes_at, offsets)]

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        """Byte offset of each character position."""
        return chars + self.excess[np.searchsorted(self.chars_at, chars)]


def draws(doc_ids: Sequence, seed: int) -> np.ndarray:
    """Four unsigned 32-bit numbers per document, from the digest of seed and doc_id (null: empty)."""
    digests = b"".join(sha256(f"{seed}:{'' if i is None else i}".encode()).digest() for i in doc_ids)
    return np.frombuffer(digests, ">u4").reshape(-1, 8)[:, :4].astype(np.int64)


def rearranged(texts: pa.Array, drawn: np.ndarray, plain: int, suffix_first: int, marks: Sequence[str]) -> dict[str, pa.Array]:
    """Length, form, cuts and output of each text; see :func:`fill_in_middle`."""
    texts = texts.cast(TEXT)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = (data or pa.py_buffer(b"")).slice(bounds[0], bounds[-1] - bounds[0])
    bounds = bounds - bounds[0]
    index = CharacterIndex(np.frombuffer(data, np.uint8))
    starts = index.to_chars(bounds)
    length = np.diff(starts)
    first, second = np.sort(drawn[:, :2] % (length + 1)[:, None]).T
    cuts = index.to_bytes(np.stack([starts[:-1], starts[:-1] + first, starts[:-1] + second], axis=1).ravel())
    parts = pa.LargeStringArray.from_buffers(len(cuts), pa.py_buffer(np.append(cuts, bounds[-1])), data)
    prefix, middle, suffix = (parts.take(pa.array(np.arange(i, len(cuts), 3))) for i in range(3))
    marked = [pc.match_substring(texts, m).to_numpy(zero_copy_only=False) for m in marks]
    stays = (length == 0) | np.any(marked, axis=0) | (drawn[:, 2] % 100 >= 100 - plain)
    form = np.where(stays, 0, np.where(drawn[:, 3] % 100 < suffix_first, 2, 1))
    p, s, m = (pa.scalar(mark, TEXT) for mark in marks)
    psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, pa.scalar("", TEXT))
    spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, pa.scalar("", TEXT))
    return {
        "n_chars": pa.array(length),
        "form": pa.array(FORMS).take(pa.array(form)),
        "prefix_chars": pa.array(first, mask=stays),
        "middle_chars": pa.array(second - first, mask=stays),
        "output": pc.choose(pa.array(form), texts, psm, spm).cast(pa.string()),
    }


def check_marks(marks: Sequence[str]) -> None:
    """Marks must be told apart wherever they stand: none is empty, in another, or begins with another's end."""
    for a, b in permutations(marks, 2):
        if not a or a in b:
            raise ValueError(f"mark {a!r} is empty or part of {b!r}")
    for a, b in product(marks, repeat=2):
        if any(a.endswith(b[:k]) for k in range(1, min(len(a), len(b)))):
            raise ValueError(f"mark {b!r} begins with the end of {a!r}")


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20, marks: Sequence[str] = MARKS
) -> DataFrame:
    """Every document rearranged for infilling.

    ``plain`` percent of the documents stay as they are, and so do empty texts and texts that hold a mark;
    ``suffix_first`` percent of the others begin with the suffix.  Returns doc_id, n_chars, form (see
    FORMS), prefix_chars and middle_chars (null if plain), output.  The doc_id alone decides, so rows that
    repeat a text and its doc_id come out alike.  A null text counts as an empty one.  Other columns are
    left out.
    """
    check_marks(marks)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                doc_ids = batch["doc_id"][at : at + len(texts)]
                columns = rearranged(texts, draws(doc_ids.to_pylist(), seed), plain, suffix_first, marks)
                yield pa.RecordBatch.from_pydict({"doc_id": doc_ids, **columns})
                at += len(texts)

    schema = f"doc_id {id_type}, n_chars long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select("doc_id", "text").mapInArrow(rearrange, schema)


def restored(form: str = "form", output: str = "output", marks: Sequence[str] = MARKS) -> Column:
    """The original text, from columns ``form`` and ``output`` of :func:`fill_in_middle`."""
    parts = F.split(output, "|".join(map(re.escape, marks)))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    psm, spm = F.concat(first, middle, second), F.concat(second, middle, first)
    return F.when(F.col(form) == "plain", F.col(output)).when(F.col(form) == "psm", psm).otherwise(spm)
