"""How document filters interact: what each removes in every order, and what it costs.

For each part of the corpus and each filter there is a sorted posting list of the ids that
fail it, kept per range of ids. A galloping merge of a range's lists tells how many ids are in
exactly which lists. Summed over the ranges, these sizes give every union and difference, and
so the effect of any order of filters, without another look at the documents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealboard.llm.quality_ledger import WORD_BREAKS, let
from dealboard.session import new_run_dir

# The filters by letter: few words, few distinct words, many capitals, symbols, a repeated text.
FILTERS = "ABCDE"
REPEATED = "E"
# Lists of documents to keep an eye on, whatever filters they fail.
GOOD, TOXIC = "g", "t"
# Ids in a range. It bounds the length of a posting list.
RANGE_IDS = 4096
NO_ID = -(1 << 63)


def text_failures(text: Column) -> Column:
    """Struct with a boolean for each filter that looks at one text alone."""
    words = F.array_remove(F.split(text, WORD_BREAKS), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return let(
        words,
        lambda w: F.struct(
            (F.size(w) < 200).alias("A"),
            (100 * F.size(F.array_distinct(w)) < 50 * F.size(w)).alias("B"),
            (100 * capitals.cast("long") > 2 * F.char_length(text)).alias("C"),
            text.rlike("[#$%&*|]").alias("D"),
        ),
    )


def failing_ids(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Sorted posting lists per ``part`` and range of ids, and ``total``, the number of its ids.

    Lists hold offsets in their range. Texts are read once; what they fail is stored and read again.
    The first id of each text is found by its digest, so that a text with very many copies is
    counted before it is shuffled.
    """
    spark = docs.sparkSession
    folder = f"{new_run_dir(spark, 'filter-audit')}/failures"
    text = F.coalesce("text", F.lit(""))
    docs.select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"),
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text_failures(text).alias("fails"),
    ).select("doc_id", "part", "digest", "fails.*").write.parquet(folder)
    failures = spark.read.parquet(folder)
    firsts = failures.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").agg(F.lit(True).alias("first"))
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias(GOOD), F.max(F.col("toxic") == 1).alias(TOXIC))
    rows = failures.join(firsts, "doc_id", "left").join(marked, "doc_id", "left").withColumn(REPEATED, F.isnull("first"))
    lists = [*FILTERS, GOOD, TOXIC]
    documents = rows.groupBy("doc_id", "part").agg(*(F.max(name).alias(name) for name in lists))
    offset = F.pmod("doc_id", F.lit(RANGE_IDS)).cast("int")
    return documents.groupBy("part", F.shiftright("doc_id", RANGE_IDS.bit_length() - 1).alias("range")).agg(
        F.count("*").alias("total"), *(F.sort_array(F.collect_list(F.when(F.col(name), offset))).alias(name) for name in lists)
    )


def gallop(ids: list[int], start: int, limit: int) -> int:
    """The place of the first id from ``start`` on that is not below ``limit``, by doubling steps."""
    step = 1
    while start + step < len(ids) and ids[start + step] < limit:
        start, step = start + step, 2 * step
    return bisect_left(ids, limit, start, min(start + step, len(ids)))


def merge_lists(lists: dict[str, list[int]]) -> Counter[str]:
    """The number of ids in exactly which of the sorted lists, by their joined names."""
    sizes: Counter[str] = Counter()
    places = {name: 0 for name, ids in lists.items() if ids}
    while places:
        heads = {name: lists[name][place] for name, place in places.items()}
        least = min(heads.values())
        holders = [name for name, head in heads.items() if head == least]
        if len(holders) == 1:
            following = min((head for head in heads.values() if head != least), default=RANGE_IDS)
            stop = gallop(lists[holders[0]], places[holders[0]], following)
            sizes[holders[0]] += stop - places[holders[0]]
            places[holders[0]] = stop
        else:
            sizes["".join(holders)] += 1
            for name in holders:
                places[name] += 1
        for name in holders:
            if places[name] == len(lists[name]):
                del places[name]
    return sizes


def region_sizes(postings: DataFrame) -> DataFrame:
    """Per ``part`` and set of lists, ``held``, the number ``n`` of documents in exactly these lists."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[tuple[str, str]] = Counter()
            for start in range(0, batch.num_rows, 64):
                for row in batch.slice(start, 64).to_pylist():
                    part, total = row.pop("part"), row.pop("total")
                    sizes = merge_lists(row)
                    sizes[""] = total - sizes.total()
                    found.update({(part, held): n for held, n in sizes.items()})
            parts, helds = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.string()), pa.array(helds, pa.string()), pa.array(found.values(), pa.int64())],
                names=["part", "held", "n"],
            )

    merged = postings.drop("range").mapInArrow(merge, "part string, held string, n long")
    return merged.groupBy("part", "held").agg(F.sum("n").alias("n"))


def compare_orders(regions: DataFrame) -> DataFrame:
    """The effect of each step of every order of the filters, per part.

    A part has at most 2^7 regions, whose sizes are added up for each step.
    """
    orders = F.split(F.lit(" ".join(map("".join, permutations(FILTERS)))), " ")
    parts = regions.groupBy("part").agg(F.collect_list(F.struct("held", "n")).alias("regions"))
    steps = (
        parts.select("*", F.explode(orders).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
        .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
        .withColumn("before", F.substring("filter_order", F.lit(1), F.col("step") - 1))
    )
    without = lambda held, letters: F.call_function("translate", held, letters, F.lit("")) == held
    fails = lambda held: F.contains(held, F.col("filter"))
    count = lambda wanted: F.aggregate(
        F.filter("regions", lambda x: wanted(x["held"])), F.lit(0).cast("long"), lambda total, x: total + x["n"]
    )
    removed = lambda held: fails(held) & without(held, F.col("before"))
    others = F.call_function("translate", F.lit(FILTERS), F.col("filter"), F.lit(""))
    counted = steps.select(
        "part", "filter_order", "step", "filter",
        count(lambda held: without(held, F.concat("before", "filter"))).alias("kept"),
        count(removed).alias("removed"),
        count(lambda held: fails(held) & ~without(held, F.col("before"))).alias("redundant"),
        count(lambda held: fails(held) & without(held, others)).alias("unique_fails"),
        count(lambda held: removed(held) & F.contains(held, F.lit(GOOD))).alias("good_lost"),
        count(lambda held: removed(held) & F.contains(held, F.lit(TOXIC))).alias("toxic_lost"),
    )
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part (source), order of the filters and step: documents kept, removed and lost.

    Null texts and sources count as empty. Rows that share an id count once per part, and fail what
    any of them fails; rows without an id share one. Labels that are null or missing count as 0.
    An empty table has no parts.
    """
    return compare_orders(region_sizes(failing_ids(docs, labels)))


def audit_document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_filters(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels")))
