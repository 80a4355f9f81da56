"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log probabilities, hash buckets by languages. Its size depends
only on those two numbers, so it is broadcast; each Arrow batch is scored by looking up
the rows of its n-grams and summing them per document.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealboard.llm.batches import by_size

UNDETERMINED = "und"
PIECE_CHARS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order and, per hash bucket, their log probabilities; bucket 0 is neutral."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray

    @property
    def bits(self) -> int:
        return int(self.log_prob.shape[0]).bit_length() - 1

    @property
    def usual_fit(self) -> np.ndarray:
        """Mean log probability of an n-gram of each language's own texts."""
        return (np.exp(self.log_prob[1:]) * self.log_prob[1:]).sum(axis=0, dtype=np.float64)


@functools.cache
def _letters() -> np.ndarray:
    """Per code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Documents' numbers and texts in groups of about PIECE_CHARS characters.

    Every text starts with two characters of context: blanks, or what came before where a
    long text is cut. So each n-gram of a text is seen once and memory stays bounded.
    """
    owners, parts, size = [], [], 0
    for number, text in enumerate(texts):
        text = f"  {text or ''} "
        for start in range(0, len(text) - 2, PIECE_CHARS):
            part = text[start : start + PIECE_CHARS + 2]
            owners.append(number)
            parts.append(part)
            size += len(part)
            if size >= PIECE_CHARS:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def _hash_grams(parts: list[str], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the bigrams and trigrams that end at each character, and each part's start."""
    letters = _letters()[np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])[:-1]])
    grams = np.zeros((2, len(letters)), dtype=np.uint32)
    grams[0, 1:] = letters[:-1] * np.uint32(0x9E3779B1) + letters[1:] * np.uint32(0x85EBCA6B)
    grams[1, 2:] = grams[0, 1:-1] * np.uint32(0xC2B2AE35) + letters[2:] * np.uint32(0x27D4EB2F)
    grams >>= np.uint32(32 - bits)
    grams[:, starts] = 0
    grams[:, starts + 1] = 0
    return grams, starts, letters


def train(
    labelled: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    id_column: str = "doc_id",
    docs_per_language: int = 3000,
    bits: int = 15,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fits the model on about ``docs_per_language`` labelled documents of each language.

    The sample is chosen by a hash of id and text: reruns agree, and copies of a text are drawn one by
    one. Rows without a language are ignored; an empty table gives a model without languages.
    """
    rows = labelled.select(
        F.col(text_column).alias("text"),
        F.col(lang_column).cast("string").alias("lang"),
        F.xxhash64(id_column, text_column).alias("hash"),
    )
    rows = rows.where("lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros(0), np.zeros((1 << bits, 0), dtype=np.float32))
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, docs_per_language / n))).otherwise(share)
    draw = F.pmod("hash", F.lit(1_000_003)) / 1_000_003

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in by_size(batches, "text"):
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                total = totals.setdefault(lang, np.zeros(1 << bits, dtype=np.int64))
                for _, parts in _pieces(texts):
                    total += np.bincount(_hash_grams(parts, bits)[0].ravel(), minlength=1 << bits)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(used), pa.string()), "bucket": used, "n": total[used]}
            )

    counts = (
        rows.where(draw < share)
        .select("text", "lang")
        .mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    grams = np.zeros((1 << bits, len(languages)))
    column = counts["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(dtype=np.int64)
    grams[counts["bucket"].to_numpy(dtype=np.int64), column] = counts["n"]
    grams[0] = 0
    log_prob = np.log(grams + smoothing) - np.log(grams.sum(axis=0) + smoothing * len(grams))
    log_prob[0] = 0
    known = np.array([sizes[lang] for lang in languages], dtype=float)
    return LanguageModel(languages, np.log(known / known.sum()), log_prob.astype(np.float32))


def _likelihoods(model: LanguageModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's log probability in every language, how many n-grams it has, and whether it has letters."""
    likelihood, sizes = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts), dtype=np.int64)
    has_letters = np.zeros(len(texts), dtype=bool)
    for owners, parts in _pieces(texts):
        grams, starts, letters = _hash_grams(parts, model.bits)
        np.logical_or.at(has_letters, owners, np.logical_or.reduceat(letters > 0, starts))
        if model.languages:
            for row in grams:
                sums = np.add.reduceat(model.log_prob[row], starts, axis=0, dtype=np.float64)
                np.add.at(likelihood, owners, sums)
                np.add.at(sizes, owners, np.add.reduceat(row > 0, starts, dtype=np.int64))
    return likelihood, sizes, has_letters


def predict_batch(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """The most probable language of each text and its probability.

    A text without letters, and any text when no language was learned, is ``und`` with 0.
    """
    likelihood, _, has_letters = _likelihoods(model, texts)
    if not model.languages:
        return [UNDETERMINED] * len(texts), [0.0] * len(texts)
    likelihood += model.log_prior
    best = likelihood.argmax(axis=1)
    share = 1 / np.exp(likelihood - likelihood.max(axis=1, keepdims=True)).sum(axis=1)
    names = [model.languages[b] if known else UNDETERMINED for b, known in zip(best, has_letters)]
    return names, np.where(has_letters, share, 0.0).tolist()


def identify(docs: DataFrame, model: LanguageModel, keep: list[str], text_column: str = "text") -> DataFrame:
    """The ``keep`` columns of every document with ``lang_pred`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text_column).alias("text"))
    schema = T.StructType(
        [rows.schema["kept"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            names, scores = predict_batch(shared.value, batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["kept"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["kept", "lang_pred", "score"],
            )

    return rows.mapInArrow(predict, schema).select("kept.*", "lang_pred", "score")


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether an id belongs to a fold: the CRC-32 of its text modulo the number of folds."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all documents, learned from three quarters of the labelled ones.

    Null texts and texts without letters are ``und`` with score 0. Equal texts get equal predictions.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", in_fold("doc_id", 4, 2))
    model = train(docs.where(~F.col("held_out")))
    return identify(docs, model, ["doc_id", "held_out"])


def is_identified(model: LanguageModel, texts: list[str | None], max_gap: float) -> np.ndarray:
    """Whether each text fits a learned language, by its mean log probability per n-gram.

    That of the best language may lie ``max_gap`` nats below what is usual for the language's own texts.
    Unlike a text's probability among the languages, it doesn't approach 1 with length, so texts in a
    language that was not learned are told apart. After a few kilobytes of labelled text, nothing is usual yet and nearly
    all texts fit; without any, all do. Texts without letters never fit.
    """
    likelihood, sizes, has_letters = _likelihoods(model, texts)
    if not model.languages:
        return has_letters
    fit = likelihood / np.maximum(sizes, 1)[:, None]
    best = (likelihood + model.log_prior).argmax(axis=1)
    return has_letters & (fit[np.arange(len(texts)), best] >= model.usual_fit[best] - max_gap)


def keep_identified(docs: DataFrame, max_gap: float = 2.25) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that ``docs`` are labelled with.

    Null, empty and letterless texts are dropped, and so are texts in other languages; see
    ``is_identified``. Labels only serve to learn the languages. All columns are kept, and repeated
    rows are decided alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            yield batch.filter(pa.array(is_identified(shared.value, batch["text"].to_pylist(), max_gap)))

    return docs.mapInArrow(keep, docs.schema)
