"""BPE encoding and decoding through a table of distinct words.

A text is cut into words at each single space between two characters that aren't white space; the
tokenizer never merges across such a space, so a text's ids are its words' ids in a row.  Most words
of a corpus are repeats: every distinct word is sent once from each block of documents to the task
that owns it, encoded once there, and its ids come back to the block, where they are put in place by
position.  Decoding looks each id up in the vocabulary's table of byte pieces.

A special token written out in a text becomes that token's id, as in the tokenizer's own ``encode``.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A single space with other characters on both sides; \S leaves out all that any tokenizer takes for white space.
CUT = re.compile(r"(?<=\S)(?= \S)")
#: Letters whose kind all versions of Unicode agree on, and marks behind them that begin no contraction; perhaps the same on a new line.
LETTERS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([.,;:!?*#%&$|()]*)(?:\n([A-Za-zÀ-ÖØ-öø-ɏ]+)([.,;:!?*#%&$|()]*))?")
#: Begins the key of a word that is written out; any other key stands for a blank and itself.
LITERAL = "\x00"
BLANK = " "
#: Texts that can't simply be cut at every blank: one is next to other white space or ends the text, or a key would look literal.
SPACES = r"\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
IRREGULAR = rf" [{SPACES}]|[{SPACES}] | \z|\x00"
ID_TYPE = np.dtype("<u4")
#: Compressed transport of documents and words between tasks.
PACKED = pa.ipc.IpcWriteOptions(compression="zstd")
#: UTF-8 bytes of text per block of documents; a block's distinct words fit in a task's memory.
BLOCK_BYTES = 20 << 20
#: UTF-8 bytes of text handled at once within a task.
SLICE_BYTES = 16 << 20


def tokenizer_file(path: str | None = None) -> str:
    """Path of the byte-level BPE file: ``path``, or the default file in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class Words:
    """The words of some texts: distinct keys, each word's position among them, and each text's first word."""

    keys: list[str]
    codes: np.ndarray
    starts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """The words of texts without nulls; joined together, a text's words are the text again."""
    chunks = pc.split_pattern(texts, " ")
    starts = chunks.offsets.to_numpy().astype(np.int64)
    coded = chunks.flatten().dictionary_encode()
    keys, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy().copy()
    literal: dict[str, int] = {}
    heads = [keys[c] for c in codes[starts[:-1]]]
    odd_texts = np.flatnonzero(pc.match_substring_regex(texts, IRREGULAR).to_numpy(zero_copy_only=False))
    codes[starts[:-1]] = [len(keys) + literal.setdefault(LITERAL + h, len(literal)) for h in heads]
    if len(odd_texts):
        runs = np.split(codes, starts[1:-1])
        for i in odd_texts:
            runs[i] = np.array([len(keys) + literal.setdefault(LITERAL + w, len(literal)) for w in CUT.split(texts[i].as_py())], np.int32)
        codes, starts = np.concatenate(runs), np.cumsum([0, *map(len, runs)])
    return Words([*keys, *literal], codes, starts)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of consecutive texts, null ones empty, of up to ``most`` bytes, or one longer text."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
    at = 0
    while at < len(texts):
        until = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right"))
        yield texts[at : max(until, at + 1)]
        at = max(until, at + 1)


def place_ids(words: Words, ids: list[bytes]) -> pa.LargeBinaryArray:
    """The ids of each text, from those of each distinct word, in order of position."""
    table = pa.array(ids, pa.large_binary())
    placed = table.take(pa.array(words.codes))
    _, offsets, data = placed.buffers()
    ends = np.frombuffer(offsets, np.int64)[words.starts]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), data])


class WordEncoder:
    """Ids of words and texts, keeping those of words seen before (up to ``capacity`` words)."""

    def __init__(self, tokenizer_json: str, capacity: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.printed = {byte: printed for printed, byte in printed_bytes().items()}
        self.blank = self.printed[ord(BLANK)]
        self.capacity = capacity
        self.ids: dict[str, bytes] = {}

    def encode_keys(self, keys: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers."""
        if len(self.ids) + len(keys) > self.capacity:
            self.ids = {}
        ids, other = self.ids, []
        found = [*map(ids.get, keys)]
        for at in [i for i, f in enumerate(found) if f is None]:
            key = keys[at]
            if key.isascii() and key.isalpha():
                found[at] = ids[key] = self.letters(BLANK + key)
            elif parts := LETTERS.fullmatch(key):
                word, marks, line, more = parts.groups()
                if word not in ids:
                    ids[word] = self.letters(BLANK + word)
                after = self.marks("\n") + self.line_start(line) + self.marks(more) if line else b""
                found[at] = ids[key] = ids[word] + self.marks(marks) + after
            else:
                other.append(at)
        texts = [keys[i][1:] if keys[i][:1] == LITERAL else BLANK + keys[i] for i in other]
        for at, coded in zip(other, self.encode(texts), strict=True):
            found[at] = ids[keys[at]] = coded
        return found

    def letters(self, piece: str) -> bytes:
        """Ids of letters, with or without a blank before them, which the tokenizer hands to its model as one piece."""
        piece = piece.replace(BLANK, self.blank) if piece.isascii() else piece.encode().decode("latin-1").translate(self.printed)
        return array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()

    def line_start(self, word: str) -> bytes:
        key = LITERAL + word
        if key not in self.ids:
            self.ids[key] = self.letters(word)
        return self.ids[key]

    def marks(self, marks: str) -> bytes:
        key = LITERAL + marks
        if key not in self.ids:
            self.ids[key] = self.encode([marks])[0]
        return self.ids[key]

    def encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_texts(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """The ids of each text of one slice (see :func:`slices`)."""
        words = split_words(texts)
        return place_ids(words, self.encode_keys(words.keys))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """An encoder that the tasks of a Python worker hand on, with the words it has seen."""
    return WordEncoder(tokenizer_json)


def printed_bytes() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes, with the byte each stands for.

    A byte is written as itself if Latin-1 prints it, else as the next free character from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_pieces(tokenizer_json: str) -> pa.Array:
    """The bytes that each id stands for, by id."""
    to_byte = printed_bytes()
    file = json.loads(tokenizer_json)
    ids = {i: piece for piece, i in file["model"]["vocab"].items()} | {t["id"]: t["content"] for t in file["added_tokens"]}
    pieces = [ids.get(i, "") for i in range(max(ids) + 1)]
    return pa.array([bytes(to_byte[c] for c in p) if all(c in to_byte for c in p) else p.encode() for p in pieces], pa.large_binary())


def decode_ids(ids: pa.LargeBinaryArray, pieces: pa.Array) -> pa.Array:
    """The text of each row of ids; bytes that are no UTF-8 become replacement characters."""
    _, offsets, data = ids.buffers()
    starts = np.frombuffer(offsets, np.int64)[ids.offset : ids.offset + len(ids) + 1] // ID_TYPE.itemsize
    found = pieces.take(pa.array(np.frombuffer(data, ID_TYPE)[starts[0] : starts[-1]] if data else np.zeros(0, ID_TYPE)))
    _, offsets, data = found.buffers()
    ends = np.frombuffer(offsets, np.int64)[starts - starts[0]] if len(found) else np.zeros(len(ids) + 1, np.int64)
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), data or pa.py_buffer(b"")])
    try:
        return texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array([t.as_py().decode("utf-8", "replace") for t in texts], pa.large_string())


def pack(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=PACKED) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def block_words(payloads: list[bytes]) -> tuple[pa.ChunkedArray, list[Words]]:
    """Ids of a block's documents, and the words of its texts by slice."""
    docs = pa.concat_tables([unpack(data) for data in payloads]).combine_chunks()
    return docs["doc_id"], [split_words(texts) for column in docs["text"].chunks for texts in slices(column)]


def owned_keys(words: list[Words], owners: int) -> list[list[str]]:
    """Distinct keys by owner, each owner's in ascending order."""
    owned: list[list[str]] = [[] for _ in range(owners)]
    for key in sorted({k for w in words for k in w.keys}):
        owned[zlib.crc32(key.encode()) % owners].append(key)
    return owned


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Ids of every document's text, and the text decoded from them.

    Returns doc_id, ids (binary, little-endian unsigned 32-bit integers) and decoded.  A null text
    counts as an empty one: no ids and an empty decoded text.  Other columns of ``docs`` are left out;
    rows with a null or repeated doc_id come out as often as they go in.
    """
    with open(tokenizer_file(tokenizer), encoding="utf-8") as file:
        tokenizer_json = file.read()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = owners = size // BLOCK_BYTES + 1
    id_type = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"), "doc_id", "text")

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for block in table["block"].unique().to_pylist():
                own = table.filter(pc.equal(table["block"], block)).select(["doc_id", "text"])
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "docs": [pack(own)]})

    def list_words(table: pa.Table) -> pa.Table:
        owned = owned_keys(block_words(table["docs"].to_pylist())[1], owners)
        rows = [(k, pack(pa.table({"word": pa.array(words, pa.string())}))) for k, words in enumerate(owned) if words]
        return pa.table({
            "owner": pa.array([k for k, _ in rows], pa.int32()),
            "block": pa.array([table["block"][0].as_py()] * len(rows), pa.int32()),
            "words": pa.array([words for _, words in rows], pa.binary()),
        })

    def encode_words(table: pa.Table) -> pa.Table:
        encoder, coded = WordEncoder(tokenizer_json, capacity=1 << 62), []
        for data in table["words"].to_pylist():
            words = unpack(data)["word"].to_pylist()
            coded.append(pack(pa.table({"ids": pa.array(encoder.encode_keys(words), pa.binary())})))
        return pa.table({"owner": table["owner"], "block": table["block"], "ids": pa.array(coded, pa.binary())})

    def put_in_place(documents: pa.Table, coded: pa.Table) -> pa.Table:
        doc_ids, words = block_words(documents["docs"].to_pylist())
        owned, ids, pieces = owned_keys(words, owners), {}, byte_pieces(tokenizer_json)
        for owner, data in zip(coded["owner"].to_pylist(), coded["ids"].to_pylist(), strict=True):
            ids.update(zip(owned[owner], unpack(data)["ids"].to_pylist(), strict=True))
        found = [place_ids(w, [ids[k] for k in w.keys]) for w in words]
        decoded = pa.chunked_array([decode_ids(f, pieces) for f in found])
        return pa.table({"doc_id": doc_ids, "ids": pa.chunked_array(found).cast(pa.binary()), "decoded": decoded.cast(pa.string())})

    packed = keyed.mapInArrow(pack_blocks, "block int, docs binary").groupBy("block")
    words = packed.applyInArrow(list_words, "owner int, block int, words binary")
    coded = words.groupBy("owner").applyInArrow(encode_words, "owner int, block int, ids binary")
    return packed.cogroup(coded.groupBy("block")).applyInArrow(put_in_place, f"doc_id {id_type}, ids binary, decoded string")
