"""Near-duplicate detection by SimHash fingerprints and Golay-code keys.

Two fingerprints are linked if they differ in at most two of 64 bits. The bits are cut
into three segments. With two errors, going around the ring of segments there is always
one that is equal and followed by one with at most one error. The first gives its exact
bits to the key. The second is decoded with the perfect binary Golay code (23, 12), which
maps every word to its one codeword within three errors: a word and its one-bit
neighbours decode to at most a handful of codewords, one of which is that of any word one
bit away. Equal keys give candidates, whose distance is then checked.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealboard.llm.batches import by_size
from dealboard.llm.components import connected_components
from dealboard.session import new_run_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# First bit and length of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Generator polynomial of the binary Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_POLYNOMIAL = 0b110001110101


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the text's shingle hashes.

    Words are split at ASCII white space after lower-casing A-Z. A text shorter than one
    shingle counts as a single one; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if count > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=">u8", count=count)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, 1 << 14):
        block = hashes[start : start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def add_fingerprints(docs: DataFrame, keep: list[str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows of ``kept`` (a struct of the named columns) and the 64 bits as long ``bits``."""
    rows = docs.select(F.struct(*keep).alias("kept"), F.col("text").alias("text"))
    schema = T.StructType([rows.schema["kept"], T.StructField("bits", T.LongType())])

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            texts = batch["text"].cast(pa.binary())
            bits = [simhash(text.as_py(), shingle_words) for text in texts]
            yield pa.RecordBatch.from_arrays([batch["kept"], pa.array(bits, pa.int64())], names=["kept", "bits"])

    return rows.mapInArrow(hash_texts, schema)


@functools.cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of all 23-bit words' three bytes, and the error pattern of each remainder."""
    powers = []
    for bit in range(23):
        rest = 1 << bit
        for high in range(22, 10, -1):
            if rest >> high & 1:
                rest ^= GOLAY_POLYNOMIAL << (high - 11)
        powers.append(rest)
    bytes_ = np.zeros((3, 256), dtype=np.int64)
    for bit, rest in enumerate(powers):
        bytes_[bit // 8] ^= np.where(np.arange(256) >> (bit % 8) & 1, rest, 0)
    errors = np.zeros(1 << 11, dtype=np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            errors[functools.reduce(int.__xor__, (powers[b] for b in bits))] = sum(1 << b for b in bits)
    return bytes_, errors


def golay_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit number of the codeword nearest to each 23-bit word."""
    bytes_, errors = _golay_tables()
    rest = bytes_[0][words & 255] ^ bytes_[1][words >> 8 & 255] ^ bytes_[2][words >> 16]
    return (words ^ errors[rest]) >> 11


def candidate_keys(bits: np.ndarray, neighbours: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and join keys of fingerprints.

    Without ``neighbours`` there is a key per segment pair; with them, also the keys that
    a fingerprint one bit away in the decoded segment would have.
    """
    segments = [bits >> start & (1 << length) - 1 for start, length in SEGMENTS]
    rows, keys = [], []
    for exact in range(3):
        decoded = (exact + 1) % 3
        flips = [0, *(1 << b for b in range(SEGMENTS[decoded][1]))] if neighbours else [0]
        found = np.sort(golay_index(segments[decoded][:, None] ^ np.array(flips)), axis=1)
        new = np.ones(found.shape, dtype=bool)
        new[:, 1:] = found[:, 1:] != found[:, :-1]
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append(exact << 34 | segments[exact][row] << 12 | found[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(fingerprints: DataFrame, neighbours: bool, name: str) -> DataFrame:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bits"].to_numpy()
            rows, keys = candidate_keys(bits, neighbours)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(bits[rows])], names=["key", name])

    return fingerprints.select("bits").mapInArrow(emit, f"key long, {name} long")


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct ``bits`` that differ in at most two bits.

    A pair may come more than once. Only distinct fingerprints are joined, so copies of a
    text add nothing.
    """
    index, queries = _keyed(fingerprints, False, "b"), _keyed(fingerprints, True, "a")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    return queries.join(index, "key").where(F.col("a") < F.col("b")).where(near).select("a", "b")


def group_fingerprints(members: DataFrame) -> DataFrame:
    """For each of the ``bits`` the ``root`` of its group and ``component_id``, its smallest id.

    ``members`` has the columns ``doc_id`` and ``bits``. Null ids are passed over; a group
    that has no other id gets null.
    """
    spark = members.sparkSession
    path = f"{new_run_dir(spark, 'fingerprints')}/distinct"
    members.groupBy("bits").agg(F.min("doc_id").alias("least_id")).write.parquet(path)
    distinct = spark.read.parquet(path)
    roots = connected_components(link_fingerprints(distinct)).withColumnRenamed("node", "bits")
    linked = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    ids = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return linked.join(ids, "root").select("bits", "root", "component_id")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of all documents, one row each.

    Texts without words share fingerprint 0 and are one group.
    """
    path = f"{new_run_dir(spark, 'simhash')}/documents"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    add_fingerprints(docs, ["doc_id"]).select("kept.doc_id", "bits").write.parquet(path)
    members = spark.read.parquet(path)
    return members.join(group_fingerprints(members), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: that of the smallest id.

    Rows are written once with a row number, so that one row stays even where ids repeat.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'simhash')}/rows"
    add_fingerprints(docs, ["*"]).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    members = rows.select(F.col("kept.doc_id").alias("doc_id"), "bits", "row")
    first = (
        members.join(group_fingerprints(members), "bits")
        .groupBy("root")
        .agg(F.min_by("row", F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)), "row")).alias("row"))
    )
    return rows.join(first.select("row"), "row", "left_semi").select("kept.*")
