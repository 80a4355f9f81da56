"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last few bytes decides where a chunk ends, so an edit changes only
the chunks that it touches. Each chunk gives one symbol of a signature. The expected chunk
length, the block size, follows the text's length; a second signature at twice the block
size lets texts be compared whose lengths differ by up to a factor of two and more.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dealboard.llm.batches import by_size
from dealboard.session import new_run_dir

WINDOW = 7
# Odd factors of the rolling hash, one for each distance from the last byte of the window.
FACTORS = [0x9E3779B1 * (2 * back + 1) ** 3 & 0xFFFFFFFF for back in range(WINDOW)]
MIN_BLOCK = 3
SIGNATURE_CHUNKS = 64
BLOCK_BYTES = 1 << 20
DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
# Each chunk is written as two digits, so unrelated chunks rarely share a symbol.
SYMBOL = [a + b for a in DIGITS for b in DIGITS]


def _chunk_ends(data: bytes, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks end at ``block``, about one in ``block`` bytes, and at twice the block size."""
    ends, hashes = [], []
    for start in range(0, len(data), BLOCK_BYTES):
        # The bytes before the block fill the window of its first positions.
        lead = min(start, WINDOW - 1)
        part = np.frombuffer(data, np.uint8, min(BLOCK_BYTES, len(data) - start) + lead, start - lead).astype(np.uint32)
        rolling = part * np.uint32(FACTORS[0])
        for back in range(1, WINDOW):
            rolling[back:] += part[:-back] * np.uint32(FACTORS[back])
        rolling ^= rolling >> np.uint32(15)
        found = np.flatnonzero(rolling[lead:] % np.uint32(block) == block - 1)
        ends.append(found + start + 1)
        hashes.append(rolling[lead:][found])
    if not ends:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    all_ends, rolling = np.concatenate(ends), np.concatenate(hashes)
    return all_ends, all_ends[rolling % np.uint32(2 * block) == 2 * block - 1]


def _signature(data: bytes, ends: np.ndarray, longest: int) -> str:
    """Two digits for each chunk. Repetitive texts may have no chunk ends; their chunks are cut at ``longest``."""
    cuts = [0]
    for end in [*ends.tolist(), len(data)]:
        while end - cuts[-1] > longest:
            cuts.append(cuts[-1] + longest)
        if end > cuts[-1]:
            cuts.append(end)
    return "".join([SYMBOL[zlib.crc32(data[a:b]) >> 20] for a, b in zip(cuts, cuts[1:])])


def fingerprint(text: str | None) -> str:
    """Block size and both signatures, joined by colons. A null text counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    block = MIN_BLOCK
    while block * SIGNATURE_CHUNKS < len(data):
        block *= 2
    near, far = _chunk_ends(data, block)
    return f"{block}:{_signature(data, near, 4 * block)}:{_signature(data, far, 8 * block)}"


def _similarity(one: str, other: str) -> float:
    """1 minus the edit distance of two signatures over their length.

    Only insertions and deletions count, so the distance follows from the longest common
    subsequence, found with one machine operation per symbol on whole rows of bits.
    """
    if one == other:
        return 1.0
    a = [one[i : i + 2] for i in range(0, len(one), 2)]
    b = [other[i : i + 2] for i in range(0, len(other), 2)]
    places: dict[str, int] = {}
    for i, symbol in enumerate(a):
        places[symbol] = places.get(symbol, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for symbol in b:
        found = places.get(symbol)
        if found:
            match = row & found
            row = (row + match | row - match) & full
    common = len(a) - row.bit_count()
    return 2 * common / (len(a) + len(b))


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 to 1; 0 if their block sizes don't fit."""
    (block, near, far), (other_block, other_near, other_far) = one.split(":"), other.split(":")
    if block == other_block:
        return max(_similarity(near, other_near), _similarity(far, other_far))
    if int(block) == 2 * int(other_block):
        return _similarity(near, other_far)
    if 2 * int(block) == int(other_block):
        return _similarity(far, other_near)
    return 0.0


def with_borrowed_half(text: str | None, lender: str | None) -> str:
    """A text whose last half is replaced by as many characters from the start of another."""
    text, half = text or "", len(text or "") // 2
    return text[: len(text) - half] + (lender or "")[:half]


RESULT = pa.schema(
    [
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ]
)
# Rows handed on from a partition's ends carry its first and its last text.
STAGED = pa.schema([*RESULT, ("head", pa.string()), ("tail", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _compare(doc_id: int | None, text: str | None, following: str | None, mark: str, next_mark: str) -> tuple:
    edited = with_borrowed_half(text, following)
    edited_mark = mark if edited == (text or "") else fingerprint(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return (doc_id, len(text or ""), digest, mark, edited_mark, likeness(mark, edited_mark), likeness(mark, next_mark))


def _compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each row with the next one; the last one's follower is in another partition."""
    first = held = None
    for batch in by_size(batches, "text"):
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            now = (doc_id, text, fingerprint(text))
            if held is None:
                first = now
            else:
                rows.append((*_compare(held[0], held[1], now[1], held[2], now[2]), None, None))
            held = now
        yield _batch(rows, STAGED)
    if held is not None:
        yield _batch([(held[0], *[None] * 6, first[1] or "", held[1] or "")], STAGED)


def _compare_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(r["doc_id"], r["tail"], r["next_head"]) for r in batch.to_pylist()]
        yield _batch([_compare(*r, fingerprint(r[1]), fingerprint(r[2])) for r in rows], RESULT)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and how alike each is to its edited text and to the next document.

    The next document is that of the next lower ``doc_id``, after the last one the first; null
    ids come last and equal ids are ordered by a hash of their texts. The edited text has its
    last half replaced by the next document's start. Null texts count as empty.

    Texts are shuffled once, into ranges of ids. Only each range's first and last text are
    handed on to be compared across ranges.
    """
    spark = docs.sparkSession
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    ranges = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    path = f"{new_run_dir(spark, 'fingerprints')}/ranges"
    staged = ranges.mapInArrow(_compare_partition, from_arrow_schema(STAGED))
    staged.withColumn("range", F.spark_partition_id()).write.parquet(path)
    staged = spark.read.parquet(path)
    # One row per range: the numbers alone are put in order, and the texts then joined by them.
    ends = staged.where("n_chars IS NULL")
    by_range = Window.orderBy("range")
    next_range = F.coalesce(F.lead("range").over(by_range), F.first("range").over(by_range))
    followers = ends.select("range").select("range", next_range.alias("next_range"))
    heads = ends.select(F.col("range").alias("next_range"), F.col("head").alias("next_head"))
    ends = ends.select("doc_id", "tail", "range").join(followers, "range").join(heads, "next_range")
    ends = ends.select("doc_id", "tail", "next_head")
    inner = staged.where("n_chars IS NOT NULL").select(RESULT.names)
    return inner.union(ends.mapInArrow(_compare_ends, from_arrow_schema(RESULT)))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with their edited texts and their neighbours."""
    return compare_with_next(spark.read.parquet(f"{tables_dir}/documents.parquet"))
