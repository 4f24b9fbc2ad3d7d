"""Token files with keyed access: raw id payloads and a minimal perfect hash index.

``write_store`` encodes documents in ascending key order.  Each task writes one segment: a Parquet
file whose rows are blocks of consecutive documents.  A block holds its documents' ids as one raw
payload (each document ended by an end id) and an index over its keys: the key's hash picks a
pilot, pilot and key together give a slot that no other key has, and the slot holds a fingerprint
and the document's place.  A lookup thus costs the same however many documents a block has, and a
key that was never stored is told from one that was by its fingerprint.

Keys are 64-bit integers.  Documents with a null key are stored, in front, but can't be looked up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from congregate.llm.bpe import ID_TYPE, shared_encoder, slices, tokenizer_file
from congregate.llm.stored import part_offsets

#: A block is closed at this many ids or documents.
BLOCK_IDS, BLOCK_DOCS = 1 << 20, 1 << 12
KEYS_PER_PILOT = 4
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

BLOCK_SCHEMA = (
    "part int, first_key bigint, last_key bigint, keys array<bigint>, n_ids array<bigint>, ids_before bigint,"
    " pilots array<int>, fingerprints array<bigint>, places array<int>, id_bytes int, ids binary"
)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and 32-bit fingerprint of each key."""
    first = mix(keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    return first, mix(first ^ np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)


def slots_of(first: np.ndarray, pilots: np.ndarray, n: int) -> np.ndarray:
    return (mix(first ^ mix(pilots.astype(np.uint64) + np.uint64(1))) % np.uint64(n)).astype(np.int64)


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pilots, and per slot the fingerprint and position of its key, for distinct keys."""
    n = len(keys)
    first, prints = hashes(keys)
    pilots = np.zeros(-(-n // KEYS_PER_PILOT), np.int32)
    if not n:
        return pilots, prints, np.zeros(0, np.int32)
    groups = (first % np.uint64(len(pilots))).astype(np.int64)
    order = np.argsort(groups, kind="stable")
    counts = np.bincount(groups, minlength=len(pilots))
    ends = np.cumsum(counts)
    taken, slot_of_key = np.zeros(n, bool), np.zeros(n, np.int64)
    for g in np.argsort(-counts, kind="stable"):
        own = order[ends[g] - counts[g] : ends[g]]
        start = 0
        while len(own):
            tries = np.arange(start, start + 64)
            slots = slots_of(first[own][None, :], tries[:, None], n)
            ranked = np.sort(slots, axis=1)
            good = ~taken[slots].any(axis=1) & (ranked[:, 1:] != ranked[:, :-1]).all(axis=1)
            if good.any():
                k = int(good.argmax())
                pilots[g], slot_of_key[own], taken[slots[k]] = tries[k], slots[k], True
                break
            start += 64
    places = np.empty(n, np.int32)
    places[slot_of_key] = np.arange(n, dtype=np.int32)
    return pilots, prints[places], places


def find(keys: np.ndarray, pilots: np.ndarray, fingerprints: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Position of each key among the indexed keys, or -1."""
    if not len(places):
        return np.full(len(keys), -1)
    first, prints = hashes(keys)
    slots = slots_of(first, pilots[(first % np.uint64(len(pilots))).astype(np.int64)], len(places))
    return np.where(fingerprints[slots].astype(np.uint64) == prints, places[slots], -1)


def write_store(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 0) -> None:
    """Encode every text (null: empty) of ``docs`` (doc_id, text) into a new store at ``folder``."""
    with open(tokenizer_file(tokenizer), encoding="utf-8") as file:
        tokenizer_json = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(tokenizer_json), np.array([end_id], ID_TYPE).tobytes()
        narrow = np.dtype("<u2") if encoder.tokenizer.get_vocab_size() <= 1 << 16 else ID_TYPE
        part, before, keys, coded = TaskContext.get().partitionId(), 0, [], []

        def block() -> pa.RecordBatch:
            counts = np.array([len(c) // ID_TYPE.itemsize for c in coded], np.int64)
            known = np.array([k for k in dict.fromkeys(keys) if k is not None], np.int64)
            pilots, fingerprints, places = build_index(known)
            row = {
                "part": part, "first_key": min(known, default=None), "last_key": max(known, default=None), "keys": keys,
                "n_ids": counts, "ids_before": before, "pilots": pilots, "fingerprints": fingerprints.astype(np.int64),
                "places": places, "id_bytes": narrow.itemsize, "ids": np.frombuffer(b"".join(coded), ID_TYPE).astype(narrow).tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_ARROW)

        size = 0
        for batch in batches:
            doc_ids = iter(batch.column("doc_id").to_pylist())
            for texts in slices(batch.column("text")):
                for ids in encoder.encode_texts(texts).to_pylist():
                    keys.append(next(doc_ids))
                    coded.append(ids + end)
                    size += len(coded[-1]) // ID_TYPE.itemsize
                    if size >= BLOCK_IDS or len(keys) >= BLOCK_DOCS:
                        yield block()
                        before, size, keys, coded = before + size, 0, [], []
        if keys:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    ranged = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ranged.mapInArrow(encode, BLOCK_SCHEMA).write.options(**COMPRESSION).parquet(folder)


BLOCK_ARROW = pa.schema([
    ("part", pa.int32()), ("first_key", pa.int64()), ("last_key", pa.int64()), ("keys", pa.list_(pa.int64())),
    ("n_ids", pa.list_(pa.int64())), ("ids_before", pa.int64()), ("pilots", pa.list_(pa.int32())),
    ("fingerprints", pa.list_(pa.int64())), ("places", pa.list_(pa.int32())), ("id_bytes", pa.int32()), ("ids", pa.binary()),
])


def stored_documents(block: dict, wanted: np.ndarray | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(key, ids before it in the block, ids) of a block's documents with the ``wanted`` keys, or of all."""
    ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}")
    ends = np.cumsum(block["n_ids"])
    keys = block["keys"]
    known = [k for k in dict.fromkeys(keys) if k is not None]
    runs = {}
    for position, key in enumerate(keys):
        runs.setdefault(key, []).append(position)
    if wanted is None:
        for position in runs.get(None, []):
            yield None, int(ends[position] - block["n_ids"][position]), ids[ends[position] - block["n_ids"][position] : ends[position]]
        wanted = np.array(known, np.int64)
    index = [np.array(block[c]) for c in ("pilots", "fingerprints", "places")]
    for key, place in zip(wanted.tolist(), find(wanted, *index).tolist(), strict=True):
        for position in runs[known[place]] if place >= 0 and known[place] == key else []:
            start = int(ends[position] - block["n_ids"][position])
            yield key, start, ids[start : ends[position]]


def read_store(spark: SparkSession, folder: str, keys: list[int] | None = None) -> DataFrame:
    """Documents of a store with the given keys, or all: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of the
    document's ids, end id included, as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(folder)
    before = part_offsets(blocks, F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, b: a + b))
    wanted = None if keys is None else np.array(sorted(set(keys)), np.int64)
    if keys is not None:
        blocks = blocks.where(F.col("first_key") <= int(max(keys, default=0))).where(F.col("last_key") >= int(min(keys, default=0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                near = wanted if wanted is None else wanted[(wanted >= block["first_key"]) & (wanted <= block["last_key"])]
                found = [
                    (key, block["before"] + block["ids_before"] + start, len(ids), zlib.crc32(ids.astype(ID_TYPE).tobytes()))
                    for key, start, ids in stored_documents(block, near)
                ]
                columns = list(zip(*found, strict=True)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.join(F.broadcast(before), "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
