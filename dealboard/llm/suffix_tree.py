"""Language-model scores from a probabilistic suffix tree over classes of words.

Words are classed by their endings. The tree has contexts of up to three classes. A context
stays if it was seen often enough and the next classes differ enough from those after its own
suffix. A word's probability is that of its class, after the longest kept suffix of what came
before, times that of the word in its class. Distributions are smoothed by those of shorter
suffixes.

Both the vocabulary and the tree grow with the corpus, so neither is ever gathered in one
place: texts are cut into blocks, and each block sends its distinct words and class sequences
to shards. A shard holds whole branches of the tree. It answers with one value for each entry,
in the order in which they came, so the keys need not travel back.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealboard.llm.batches import by_size
from dealboard.llm.language_id import in_fold
from dealboard.session import new_run_dir

CLASSES = 256
END_WORD = b"\xff"  # never part of UTF-8: follows the last word of a text
END = CLASSES - 1  # its class, which also stands before a text's start
ENDING_BYTES = 3
BLOCK_BYTES = 16 << 20
TEXTS_AT_ONCE = 200
SHARD_BITS = 10
# Odd, so that multiplying 16-bit numbers by it only reorders them: frequent contexts spread over the shards.
SPREAD = 0x9E37
GATHER = pow(SPREAD, -1, 1 << 16)


def split_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or b"").lower().split()


def word_key(word: bytes) -> int:
    """A 64-bit number for a word: its hash with its class in the lowest bits."""
    kind = END if word == END_WORD else zlib.crc32(word[-ENDING_BYTES:]) % END
    return xxhash.xxh64_intdigest(word) & -CLASSES | kind


def _encode(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words, with an end after each text, their class sequences, and the texts' sizes."""
    keys, found, sizes = {END_WORD: word_key(END_WORD)}, [], []
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        words = [[*split_words(text.as_py()), END_WORD] for text in texts[first : first + TEXTS_AT_ONCE]]
        keys.update((word, word_key(word)) for word in set().union(*words).difference(keys))
        sizes += map(len, words)
        found += (np.fromiter(map(keys.__getitem__, own), dtype=np.uint64, count=len(own)) for own in words)
    found, sizes = np.concatenate(found), np.array(sizes)
    return found, class_sequences((found & np.uint64(END)).astype(np.uint32), sizes), sizes


def class_sequences(classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each class with the three before it in its text, as one number; ends stand before the first.

    The two latest are in the highest bits, so sorting keeps branches of the tree together.
    """
    offset = np.arange(len(classes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    before = np.full((3, len(classes)), END, dtype=np.uint32)
    for back in (1, 2, 3):
        inside = np.flatnonzero(offset >= back)
        before[back - 1, inside] = classes[inside - back]
    latest = (before[0] << 8 | before[1]) * np.uint32(SPREAD) & np.uint32(0xFFFF)
    return latest << 16 | before[2] << 8 | classes


def _latest_class(sequences: np.ndarray) -> np.ndarray:
    return ((sequences >> 16) * np.uint32(GATHER) & np.uint32(0xFFFF)) >> 8


def _pack(values: np.ndarray) -> bytes:
    """The values' bytes, compressed; bytes of the same rank stand together."""
    ranks = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(4, "little") + pa.compress(ranks.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(packed[:4], "little"), np.dtype(kind).itemsize
    ranks = pa.decompress(packed[4:], size * width, "zstd", asbytes=True) if size else b""
    return np.frombuffer(ranks, dtype=np.uint8).reshape(width, size).T.copy().view(kind).reshape(size)


def _pack_texts(batch: pa.RecordBatch) -> bytes:
    """A block's texts with their ids, compressed together, as they are shuffled once."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=values.dtype.type(0)))


def _unpack_sorted(packed: bytes, kind: type) -> np.ndarray:
    return np.cumsum(_unpack(packed, kind), dtype=kind)


BLOCKS = (
    "block long, kind string, shard int, texts binary, "
    "words binary, word_uses binary, sequences binary, sequence_uses binary, pairs array<long>"
)


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's texts, followed by its entries for each shard, and at last the counts of pairs of classes.

    Entries are listed for all texts; only those outside the held-out fold are counted.
    """
    part = TaskContext.get().partitionId() << 32
    pairs = np.zeros(CLASSES**2, dtype=np.int64)
    for number, batch in enumerate(by_size(batches, "text", BLOCK_BYTES)):
        found, sequences, sizes = _encode(batch["text"])
        trained = np.repeat(~batch["held_out"].fill_null(True).to_numpy(zero_copy_only=False), sizes)
        pairs += np.bincount((_latest_class(sequences) << 8 | sequences & END)[trained], minlength=len(pairs))
        columns = {}
        for name, own in (("word", found), ("sequence", sequences)):
            keys, at = np.unique(own, return_inverse=True)
            uses = np.bincount(at[trained], minlength=len(keys)).astype(np.uint32)
            shift = 8 * keys.itemsize - SHARD_BITS
            cuts = np.searchsorted(keys, np.arange(1, 1 << SHARD_BITS, dtype=keys.dtype) << keys.dtype.type(shift))
            columns[f"{name}s"] = [*map(_pack_sorted, np.split(keys, cuts))]
            columns[f"{name}_uses"] = [*map(_pack, np.split(uses, cuts))]
        yield _rows("text", part + number, 1, texts=[_pack_texts(batch)])
        yield _rows("shard", part + number, 1 << SHARD_BITS, shard=range(1 << SHARD_BITS), **columns)
    yield _rows("pairs", part, 1, pairs=[pairs])


def _rows(kind: str, block: int, size: int, **columns) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    columns |= {"kind": [kind] * size, "block": [block] * size}
    fields = dict(field.split() for field in BLOCKS.split(", "))
    made = [pa.array(columns.get(name, [None] * size), types[of]) for name, of in fields.items()]
    return pa.RecordBatch.from_arrays(made, names=[*fields])


def after_one_class(pairs: np.ndarray, prior: float = 100.0) -> np.ndarray:
    """Probabilities of each class after each single class, from the counts of both together."""
    single = pairs.sum(axis=0)
    alone = (single + prior / CLASSES) / (single.sum() + prior)
    return (pairs + prior * alone) / (pairs.sum(axis=1, keepdims=True) + prior)


def sequence_scores(
    sequences: np.ndarray, uses: np.ndarray, shorter: np.ndarray, least_uses: int = 20, divergence: float = 1.0, prior: float = 100.0
) -> np.ndarray:
    """Log probability of the last class of each sequence, after the longest kept suffix of those before.

    ``sequences`` are sorted and hold all that were seen with their two latest classes before the last.
    ``shorter`` has the probabilities after one class; these contexts are always kept. A longer one is
    kept if it was seen ``least_uses`` times, however large the corpus, and the code length that it
    saves over its suffix is at least ``divergence`` nats for each class seen after it, or if a longer
    one needs it. ``prior`` is the weight, in observations, of the suffix's distribution in its own.
    """

    def grow(contexts: np.ndarray, n: np.ndarray, suffix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = np.bincount(contexts, n)
        ratio = np.where(n > 0, n / np.maximum(size[contexts], 1) / suffix, 1)
        gain = np.bincount(contexts, n * np.log(ratio)) / np.maximum(np.bincount(contexts, n > 0), 1)
        return (n + prior * suffix) / (size[contexts] + prior), (size >= least_uses) & (gain >= divergence)

    last = sequences & END
    pairs, at = np.unique(sequences >> 16 << 8 | last, return_inverse=True)
    one = shorter[_latest_class(pairs << 8), pairs & END]
    _, of_pair = np.unique(pairs >> 8, return_inverse=True)
    two, kept_two = grow(of_pair, np.bincount(at, uses), one)
    _, of_three = np.unique(sequences >> 8, return_inverse=True)
    three, kept_three = grow(of_three, uses, two[at])
    kept_two[of_pair[at[kept_three[of_three]]]] = True
    return np.log(np.where(kept_three[of_three], three, np.where(kept_two[of_pair], two, one)[at])).astype(np.float32)


def _sum_uses(keys: list[np.ndarray], uses: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of all blocks, their uses, and the place of each block's keys among them."""
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(uses), minlength=len(distinct)), at


def _entries(rows: pa.Table, name: str, kind: type) -> tuple[list[np.ndarray], list[np.ndarray]]:
    keys = [_unpack_sorted(own, kind) for own in rows[f"{name}s"].to_pylist()]
    return keys, [_unpack(own, np.uint32) for own in rows[f"{name}_uses"].to_pylist()]


def _count_kinds(rows: pa.Table) -> pa.Table:
    """How many distinct words of each class a shard has seen in training."""
    words, uses, _ = _sum_uses(*_entries(rows, "word", np.uint64))
    kinds = np.bincount((words[uses > 0] & np.uint64(END)).astype(np.int64), minlength=CLASSES)
    return pa.table({"class": np.arange(CLASSES), "kinds": kinds})


SCORES = "id long, held_out boolean, n_tokens long, n_known long, word_score double, score double"


def score_texts(docs: DataFrame, id_column: str, held_out: Column) -> DataFrame:
    """Scores of all whole texts by models learned from those that are not held out.

    ``word_score`` is the log10 probability under smoothed word frequencies. ``score`` is that
    under the suffix tree. Both give half a count to a word that training has not seen. Words are counted with one end for each text; ``n_known`` are those
    seen in training. A null text has no words. ``train_tokens`` is the size of the training data.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'suffix-tree')}/blocks"
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"), held_out.alias("held_out"), F.col("text").cast("binary").alias("text")
    )
    rows.mapInArrow(_cut_blocks, BLOCKS).write.partitionBy("kind").option("compression", "zstd").parquet(path)
    staged = lambda kind: spark.read.schema(BLOCKS).parquet(path).where(F.col("kind") == kind)

    pairs = np.zeros(CLASSES**2)
    for row in staged("pairs").select(F.posexplode("pairs")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        pairs[row["pos"]] = row["n"]
    pairs = pairs.reshape(CLASSES, CLASSES)
    in_class, total = pairs.sum(axis=0), int(pairs.sum())
    kinds = np.zeros(CLASSES)
    found = staged("shard").select("shard", "words", "word_uses").groupBy("shard").applyInArrow(_count_kinds, "class long, kinds long")
    for row in found.groupBy("class").agg(F.sum("kinds").alias("kinds")).collect():
        kinds[row["class"]] = row["kinds"]
    shorter = after_one_class(pairs)

    def answer(rows: pa.Table) -> pa.Table:
        words, word_uses = _entries(rows, "word", np.uint64)
        _, uses, at = _sum_uses(words, word_uses)
        uses = np.split(uses[at].astype(np.uint64), np.cumsum([*map(len, words)])[:-1])
        sequences, sequence_uses = _entries(rows, "sequence", np.uint32)
        distinct, n, at = _sum_uses(sequences, sequence_uses)
        scores = np.split(sequence_scores(distinct, n, shorter)[at], np.cumsum([*map(len, sequences)])[:-1])
        packed = [pa.array([*map(_pack, own)], pa.binary()) for own in (uses, scores)]
        return pa.table([rows["block"], rows["shard"], *packed], names=["block", "shard", "uses", "scores"])

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        texts = pa.ipc.open_stream(blocks["texts"][0].as_py()).read_all()
        answers = answers.sort_by("shard")
        found, sequences, sizes = _encode(texts["text"])
        own = lambda name, kind: np.concatenate([_unpack(packed, kind) for packed in answers[name].to_pylist()])
        n = own("uses", np.uint64)[np.unique(found, return_inverse=True)[1]].astype(np.float64)
        after = own("scores", np.float32)[np.unique(sequences, return_inverse=True)[1]]
        classes = sequences & END
        by_word = np.log((n + 0.5) / (total + 0.5 * (kinds.sum() + 1)))
        by_class = np.log((n + 0.5) / (in_class + 0.5 * (kinds + 1))[classes])
        starts = np.cumsum(sizes) - sizes
        n_known, word_score, scores = (np.add.reduceat(v, starts, dtype=np.float64) for v in (n > 0, by_word, by_class + after))
        return pa.table(
            [texts["id"], texts["held_out"], sizes.astype(np.int64), n_known.astype(np.int64)]
            + [word_score / np.log(10), scores / np.log(10)],
            names=[field.split()[0] for field in SCORES.split(", ")],
        )

    blocks = staged("text").select("block", "texts")
    entries = staged("shard").select("block", "shard", "words", "word_uses", "sequences", "sequence_uses")
    answers = entries.groupBy("shard").applyInArrow(answer, "block long, shard int, uses binary, scores binary")
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; a fifth of them is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scores = score_texts(docs, "doc_id", in_fold("doc_id", 5, 1))
    return scores.withColumnsRenamed({"id": "doc_id", "word_score": "base_score"})
