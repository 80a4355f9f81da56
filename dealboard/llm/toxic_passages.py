"""Toxic documents, found by their passages.

Every word has a score: how much likelier it is in toxic documents. The odds of a word are
drawn towards those of its stem, and these towards the stem's own beginning, each by a
Dirichlet prior, so unseen inflections of an insult count too. A linear scan finds all
maximal-scoring passages of a text. How high a passage scores by chance in a clean text of the
same length follows an extreme-value distribution; a document's passages are judged together
against it.
"""

from __future__ import annotations

import functools
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealboard.llm.batches import by_size
from dealboard.llm.language_id import in_fold
from dealboard.session import new_run_dir

# Labelled documents of each label to learn from, at most.
DOCS_PER_LABEL = 20_000
# Size of the count table, a power of two: stems and words share its places.
PLACES = 1 << 20
SHORTEST_STEM, LONGEST_STEM = 3, 12
# Weight of the prior in documents, and what each word costs a passage.
PRIOR, STEP_COST = 4.0, 0.6
# A passage counts if a clean text has this many as good ones by chance, or fewer.
MAX_CHANCE = 0.37
# Words whose scores a worker remembers.
MEMO_WORDS = 500_000

find_words = re.compile(r"[^\W\d_]+").findall


def stem_places(word: str) -> Iterator[int]:
    """Places of a word's beginnings in the count table, shortest first, and of the word itself."""
    for end in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1):
        yield zlib.crc32(word[:end].encode()) & PLACES - 1
    yield zlib.crc32(f"{word}$".encode()) & PLACES - 1


def toxic_passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (start, end, score), by one scan from left to right.

    Each is the best segment of what is left once better ones are cut out. A candidate joins an
    earlier one if that begins lower and ends lower; ``link`` names the last that begins lower.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive = np.flatnonzero(scores > 0)
    found: list[tuple[int, int, float, float, int]] = []
    for at, low, high in zip(positive.tolist(), sums[positive].tolist(), sums[positive + 1].tolist()):
        start, link = at, len(found) - 1
        while True:
            while link >= 0 and found[link][2] >= low:
                link = found[link][4]
            if link < 0 or found[link][3] >= high:
                break
            start, _, low, _, before = found[link]
            del found[link:]
            link = before
        found.append((start, at + 1, low, high, link))
    return [(start, end, high - low) for start, end, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Clean and toxic documents per place of the count table, and the calibration.

    By chance, a clean text of n words has ``rate * n * exp(-decay * s)`` passages of score s or more.
    """

    table: np.ndarray
    sizes: tuple[int, int] = (0, 0)
    decay: float = 1.0
    rate: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0
    memo: dict[str, float] = field(default_factory=dict)

    @functools.cached_property
    def counts(self) -> list[tuple[float, float]]:
        """The table as plain numbers, which single lookups read faster."""
        return list(zip(*self.table.tolist()))

    def word_score(self, word: str) -> float:
        """Log odds of a word over those of any word, less the cost of a step.

        A stem's prior is what its beginning shows in documents without the stem itself.
        """
        base = share = (self.sizes[1] + 1) / (sum(self.sizes) + 2)
        toxic = clean = 0.0
        for place in stem_places(word):
            own_clean, own_toxic = self.counts[place]
            if toxic + clean:
                others, peers = max(0.0, toxic - own_toxic), max(0.0, clean - own_clean)
                share = (others + PRIOR * share) / (others + peers + PRIOR)
            toxic, clean = own_toxic, own_clean
            if not toxic + clean:
                break
        share = (toxic + PRIOR * share) / (toxic + clean + PRIOR)
        return math.log(share / (1 - share)) - math.log(base / (1 - base)) - STEP_COST

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Scores of the words of a text; a word that scores counts at its first place only."""
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        first = {}
        for at, word in enumerate(words):
            if word not in first:
                first[word] = at
                if word not in self.memo:
                    self.memo[word] = self.word_score(word)
        scores = np.full(len(words), -STEP_COST)
        scores[list(first.values())] = [self.memo[word] for word in first]
        return scores

    def evidence(self, scores: list[float], n_words: int) -> float:
        """Sum over the significant passages of how far each exceeds what chance gives a clean text."""
        chance = math.log(self.rate * max(1, n_words) / MAX_CHANCE)
        return sum(max(0.0, self.decay * score - chance) for score in scores)

    def judge(self, text: str | None) -> tuple[float, int, float]:
        """Best passage score, number of words, and evidence of a text."""
        words = find_words((text or "").lower())
        scores = [score for _, _, score in toxic_passages(self.word_scores(words))]
        return max(scores, default=0.0), len(words), self.evidence(scores, len(words))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * np.log1p(evidence), -500, 500)))


def fit_extremes(best: np.ndarray, n_words: np.ndarray) -> tuple[float, float]:
    """Decay and rate under which the best passages of clean texts are likeliest.

    For a given decay, n * exp(-decay * best) is exponentially distributed, which gives the rate.
    """
    if not len(best):
        return 1.0, 1.0

    def fit(decay: float) -> tuple[float, float, float]:
        spread = np.maximum(n_words * np.exp(-decay * best), 1e-300)
        return math.log(decay) + np.log(spread).mean() - math.log(spread.mean()), decay, 1 / spread.mean()

    return max(map(fit, np.geomspace(0.05, 5, 200).tolist()))[1:]


def fit_logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression on one value, by Newton's method.

    One added row of value and label 0 stands for all clean texts, so that no labels mean no toxicity.
    """
    values, labels = np.append(values, 0.0), np.append(labels, 0)
    rows = np.column_stack([np.ones(len(values)), values])
    weights = np.zeros(2)
    for _ in range(50):
        share = 1 / (1 + np.exp(-rows @ weights))
        bend = rows.T @ (rows * (share * (1 - share))[:, None]) + 0.01 * np.eye(2)
        weights -= np.linalg.solve(bend, rows.T @ (share - labels) + 0.01 * weights)
    return float(weights[0]), float(weights[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, docs_per_label: int) -> DataFrame:
    """``text``, ``toxic`` and ``half`` of at most ``docs_per_label`` distinct texts of each label.

    Documents are drawn by a hash of their id. Their texts are stored, so that the corpus is read once.
    """
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(docs_per_label) for label in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    folder = new_run_dir(docs.sparkSession, "toxicity-sample")
    texts.groupBy("text").agg(F.max("toxic").alias("toxic")).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder).withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)))


def train(docs: DataFrame, labels: DataFrame, docs_per_label: int = DOCS_PER_LABEL) -> ToxicityModel:
    """Learns from the labelled documents: words from one half, the calibration from the other.

    Without labels, every text scores below 0.5.
    """
    sample = labelled_sample(docs, labels, docs_per_label)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sizes = np.zeros((2, PLACES), dtype=np.int64), [0, 0]
        for batch in by_size(batches, "text"):
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                places = {place for word in set(find_words((text or "").lower())) for place in stem_places(word)}
                counts[toxic, list(places)] += 1
                sizes[toxic] += 1
        for toxic in (0, 1):
            used = np.flatnonzero(counts[toxic])
            columns = [[toxic] * (len(used) + 1), [-1, *used.tolist()], [sizes[toxic], *counts[toxic, used].tolist()]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["toxic", "place", "n"])

    cells = sample.where("half = 0").select("text", "toxic").mapInArrow(count, "toxic long, place long, n long")
    sums = cells.groupBy("toxic", "place").agg(F.sum("n").cast("int").alias("n"))
    found = sums.select(F.col("toxic").cast("int"), F.col("place").cast("int"), "n").toArrow()
    toxic, place, n = (found[name].to_numpy() for name in ("toxic", "place", "n"))
    table = np.zeros((2, PLACES), dtype=np.float32)
    table[toxic[place >= 0], place[place >= 0]] = n[place >= 0]
    sizes = [int(n[(toxic == label) & (place < 0)].sum()) for label in (0, 1)]
    model = ToxicityModel(table, (sizes[0], sizes[1]))
    others = sample.where("half = 1")
    judged = judge_texts(others, model, ["toxic"]).toPandas()
    clean = judged[judged["toxic"] == 0]
    model.decay, model.rate = fit_extremes(clean["best"].to_numpy(), np.maximum(clean["n_words"].to_numpy(), 1))
    judged = judge_texts(others, model, ["toxic"]).toPandas()
    model.intercept, model.slope = fit_logistic(np.log1p(judged["evidence"].to_numpy()), judged["toxic"].to_numpy())
    return model


def judge_texts(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with the ``best`` passage score, ``n_words``, ``evidence`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*keep).alias("kept"), F.col("text").alias("text"))
    measures = [T.StructField("best", T.DoubleType()), T.StructField("n_words", T.LongType())]
    measures += [T.StructField(name, T.DoubleType()) for name in ("evidence", "score")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            best, n_words, evidence = zip(*map(shared.value.judge, batch["text"].to_pylist()))
            score = shared.value.probability(np.array(evidence))
            columns = [pa.array(best, pa.float64()), pa.array(n_words, pa.int64()), pa.array(evidence, pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [batch["kept"], *columns, pa.array(score, pa.float64())], names=["kept", *(m.name for m in measures)]
            )

    judged = rows.mapInArrow(judge, T.StructType([rows.schema["kept"], *measures]))
    return judged.select("kept.*", *(m.name for m in measures))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four fifths of them.

    Whole texts are read. A null or empty text has no passage and scores like a text without
    evidence. Repeated rows get a row each.
    """
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = train(docs, labels.where(~in_fold("doc_id", 5, 0)))
    judged = judge_texts(docs.withColumn("held_out", in_fold("doc_id", 5, 0)), model, ["doc_id", "held_out"])
    return judged.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "best", "evidence")
