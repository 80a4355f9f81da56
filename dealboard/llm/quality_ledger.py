"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and
one bit per failed rule, so a policy (a versioned set of rules) can be applied,
changed or compared later without reading any text again.

All steps are column expressions: they run inside Spark's executors without Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space: space and the five controls from tab to carriage return.
WORD_BREAKS = "[ \\t-\\r]+"
NOT_SYMBOLS = "[^#*$%&|<>]+"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")

# Rules in bit order. New rules go to the end: stored ledgers keep their meaning.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m["n_words"] < MIN_WORDS,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "duplicate_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "mostly_upper_case": lambda m: 2 * m["n_upper"] > m["word_chars"],
    "odd_word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules; a document is kept if it fails none of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << bit for bit, rule in enumerate(RULES) if rule in self.rules)


BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_windows"))
DEFAULT_POLICY = Policy("full-1", tuple(RULES))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, even where Spark inlines the expression.

    Filters on derived columns are pushed down by copying their expressions; binding the
    value to a lambda variable keeps long texts from being split again for each use.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the list.

    Windows are hashed and sorted with their positions, so equal ones are neighbours:
    n log n steps in the number of words, also for very long texts.
    """
    windows = F.sort_array(
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.struct(
                F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
                i.alias("at"),
            ),
        )
    )
    repeated = lambda sorted_windows: F.sort_array(
        F.transform(
            F.filter(
                sorted_windows,
                lambda x, i: x["h"].eqNullSafe(F.get(sorted_windows, i + 1)["h"])
                | x["h"].eqNullSafe(F.get(sorted_windows, i - 1)["h"]),
            ),
            lambda x: x["at"],
        )
    )
    covered = lambda starts: F.aggregate(
        F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, step: total + step,
    )
    return F.when(F.size(words) > 3, let(let(windows, repeated), covered)).otherwise(F.lit(0).cast("long"))


def _measures(text: Column) -> Column:
    counts = lambda words, lines: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeat_words(words).alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        F.char_length(F.regexp_replace(text, "\\P{Lu}+", "")).cast("long").alias("n_upper"),
    )
    words = F.array_remove(F.split(text, WORD_BREAKS), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    return let(words, lambda w: let(lines, lambda x: counts(w, x)))


def _failures(measures: Column) -> Column:
    bits = F.lit(0).cast("long")
    for bit, fails in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(fails(measures), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return bits


def ledger_entry(text: Column) -> Column:
    """Struct of a text's measurements and ``failures``, the bit mask of the rules it fails.

    The whole text is read; null counts as empty. Lines count only if they hold a word; a
    line is a duplicate if it equals an earlier one exactly.
    """
    return let(
        _measures(F.coalesce(text, F.lit(""))),
        lambda m: F.struct(*(m[name].alias(name) for name in MEASURES), _failures(m).alias("failures")),
    )


def build_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One ledger row per document: its id, the measurements and ``failures``.

    Repeated ids and rows get a row each; other columns are not read.
    """
    entries = docs.select(F.col(id_column).alias("doc_id"), ledger_entry(F.col(text_column)).alias("entry"))
    return entries.select("doc_id", "entry.*")


def passes(policy: Policy, failures: Column) -> Column:
    """Whether the failure bits pass every rule of the policy."""
    return failures.bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents it fails, and those that only it rejects.

    ``rescued`` documents would be kept if the rule were dropped. The ledger is first
    counted per bit mask, so at most 2^rules rows are shuffled per task.
    """
    masks = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("mask")).count()
    rules = [
        F.struct(
            F.lit(name).alias("rule"),
            F.when(F.col("mask").bitwiseAND(F.lit(1 << bit)) != 0, F.col("count")).otherwise(0).alias("failed"),
            F.when(F.col("mask") == 1 << bit, F.col("count")).otherwise(0).alias("rescued"),
        )
        for bit, name in enumerate(RULES)
        if name in policy.rules
    ]
    rows = masks.select(F.explode(F.array(*rules)).alias("r")).select("r.*")
    return rows.groupBy("rule").agg(F.sum("failed").alias("failed"), F.sum("rescued").alias("rescued"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality ledger of all documents, with the verdicts of the base and the full policy.

    Empty and null texts have no words and fail. Repeated rows get a row each.
    """
    ledger = build_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    failures = F.col("failures")
    return ledger.select(
        "*", (~passes(BASE_POLICY, failures)).alias("base_failed"), passes(DEFAULT_POLICY, failures).alias("kept")
    )


def keep_good_documents(docs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The rows of ``docs`` that pass the policy, with all their columns."""
    return docs.where(passes(policy, ledger_entry(F.col("text"))["failures"]))
