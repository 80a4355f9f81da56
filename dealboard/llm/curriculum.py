"""Mixing sources to target weights over a curriculum that changes with time.

A source's target is its share of all words. Its weight in each phase of the training
is a schedule; the integral of the schedule is the source's cumulative demand. Documents
of a source stand in a random but fixed order, repeated as often as the target needs.
Inverting the demand at a document's running word count gives its training position, and
sorting by position gives the training order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealboard.session import new_run_dir

WORD = "[^ \\t-\\r]+"


@dataclass(frozen=True)
class Phase:
    """A stretch of the training: its share of the time and the sharpness of the weights.

    A source of weight w is drawn with w to the power of ``sharpness``: 0 treats all
    sources alike, 1 uses the weights as they are, more favours the heavy ones.
    """

    length: float
    sharpness: float


WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
PHASES = (Phase(0.5, 0.5), Phase(0.3, 1.0), Phase(0.2, 2.0))
ROWS_PER_BLOCK = 20_000


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Adds ``rank``, 0 for the first row in the order, without gathering rows in one task."""
    spark = rows.sparkSession
    path = f"{new_run_dir(spark, 'rank')}/sorted"
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()
    ).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("part", F.shiftright("at", 33))
    parts = placed.groupBy("part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("part", before.alias("before"))
    rank = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(offsets, "part").withColumn("rank", rank).drop("at", "part", "before")


def set_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target``: each source's share by ``weight`` of all words, ``max_repeats`` times its size at most.

    What capped sources leave is shared again by weight until none is above its cap. Only
    four sums reach the driver in each pass.
    """
    cap = F.col("source_size") * max_repeats
    level, closed = 0.0, -1
    while True:
        full = (cap <= F.col("weight") * F.lit(level)) if closed >= 0 else F.lit(False)
        total, n, taken, weight = sources.agg(
            F.sum("source_size"),
            F.count(F.when(full, 1)),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0)),
            F.sum(F.when(~full, F.col("weight"))),
        ).first()
        if n == closed or not total or not weight:
            return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(level)))
        level, closed = (total - taken) / weight, n


def _demand(weight: Column, phases: tuple[Phase, ...]) -> list[tuple[Column, float, float]]:
    """Share of a source's words asked for by each phase, with the phase's start and length."""
    drawn = [F.pow(weight, F.lit(p.sharpness)) * p.length for p in phases]
    whole = sum(drawn[1:], drawn[0])
    span = sum(p.length for p in phases)
    starts = [sum(p.length for p in phases[:i]) / span for i in range(len(phases))]
    return [(d / whole, start, p.length / span) for d, start, p in zip(drawn, starts, phases)]


def training_time(share: Column, weight: Column, phases: tuple[Phase, ...] = PHASES) -> Column:
    """The time from 0 to 1 at which a source's demand reaches a share of its target."""
    time, reached = F.lit(0.0), F.lit(0.0)
    for part, start, length in _demand(weight, phases):
        time = F.when(share >= reached, F.lit(start) + (share - reached) / part * length).otherwise(time)
        reached = reached + part
    return F.least(time, F.lit(1.0))


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 7,
) -> DataFrame:
    """How many words the mix takes of each document, and where its source stands.

    ``docs`` has ``doc_id``, ``source`` and ``text``; further columns named in it are kept
    if they do not clash with the plan's. Sources in code point order, null last, get
    ``weights`` in turn. ``taken`` counts whole passes over a source and then the documents
    at the start of its order; the last of them is taken in part, so that the source meets
    its target to the word. A text's size is its number of words; null has none.

    Running sums are taken per block of about ``ROWS_PER_BLOCK`` documents and then over the
    blocks, so a source that holds most documents is spread over many tasks.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'mix')}/sizes"
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    keep = [c for c in docs.columns if c in ("doc_id", "source", "row")]
    docs.select(*keep, size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")).write.parquet(path)
    sizes = spark.read.parquet(path)

    sources = numbered(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")),
        F.col("source").asc_nulls_last(),
    )
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = set_targets(sources.withColumn("weight", weight), max_repeats)
    sources = sources.withColumn("n_blocks", F.ceil(F.col("n_docs") / ROWS_PER_BLOCK)).withColumnRenamed("source", "name")

    spread = F.floor(F.shiftrightunsigned("draw", 32) / F.lit(float(1 << 32)) * F.col("n_blocks"))
    rows = (
        sizes.join(sources, sizes["source"].eqNullSafe(sources["name"]))
        .withColumn("block", spread)
        .drop("name", "n_docs", "n_blocks")
    )
    order = [F.shiftrightunsigned("draw", 32), "draw", "doc_id", "size", *(["row"] if "row" in keep else [])]
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        F.col("source").alias("name"), F.col("block").alias("number"),
        F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("earlier"),
    )
    inside = Window.partitionBy("source", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    rows = rows.join(blocks, rows["source"].eqNullSafe(blocks["name"]) & (rows["block"] == blocks["number"]))
    before = F.col("earlier") + F.col("inside")
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = F.greatest(F.lit(0), F.least(F.col("size"), budget - passes * F.col("source_size") - before))
    return rows.select(
        *keep, "size", "source_size", "target", "weight",
        before.alias("before"), (passes * F.col("size") + rest).alias("taken"),
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes of all documents, in the order in which training first meets them.

    ``position`` is the time from 0 to 1 of the first reading; it is null where nothing is taken.
    """
    plan = plan_mix(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text"))
    first = F.when(F.col("taken") > 0, training_time(F.col("before") / F.col("target"), F.col("weight")))
    return plan.select("doc_id", "source", "size", "source_size", "target", "taken", first.alias("position")).orderBy(
        F.col("position").asc_nulls_last(), "doc_id"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the mix takes it.

    Documents stay whole: one that is taken in part counts as taken if at least half of it
    is. So a source misses its target by half a document at most.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'mix')}/rows"
    docs.select(F.struct("*").alias("kept"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    plan = plan_mix(rows.select("kept.doc_id", "kept.source", "kept.text", "row"))
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    share = (F.col("before") + F.col("pass") * F.col("source_size")) / F.col("target")
    readings = (
        plan.where(copies > 0)
        .withColumn("pass", F.explode(F.sequence(F.lit(0), copies - 1)))
        .select("row", "pass", training_time(share, F.col("weight")).alias("position"))
    )
    mixed = rows.join(readings, "row")
    return mixed.repartitionByRange("position", "row").sortWithinPartitions("position", "row", "pass").select("kept.*")
