"""The corpus operators against brute-force versions and on odd rows. All texts are made up."""

import hashlib
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealboard.llm import (
    curriculum,
    language_id,
    license_scan,
    main_text,
    piecewise_hash,
    quality_ledger,
    sentencepiece_bpe,
    simhash,
    suffix_tree,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, bits int, row int, kept string"
ENGLISH = "the cat and the dog are with their friends in the house"
GERMAN = "der Hund und die Katze sind mit ihren Freunden in dem Haus"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 5)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 150))) for _ in range(40)]
    texts += [None, "", " \n\t", "a", "a b c a b c a b c", "x\nx\n\ny\nx", "# | 50% <b>", texts[0], texts[0] + " tail"]
    texts += ["long " * 30_000, ENGLISH, ENGLISH, GERMAN, GERMAN]
    rows = [
        (i if i != 7 else None, t, "de" if t == GERMAN else "en" if i % 9 else None, f"s{i % 4}" if i % 11 else None, 1, 2, "x")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).cache()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_ledger_counts_match_a_plain_count(docs):
    def expected(text):
        words = words_of(text)
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        covered = {at + k for at, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)

    ledger = quality_ledger.build_ledger(docs)
    found = ledger.select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((r.doc_id, *expected(r.text))) for r in docs.collect())


def test_ablation_counts_what_only_one_rule_rejects(docs):
    ledger = quality_ledger.build_ledger(docs)
    failures = [r.failures for r in ledger.collect()]
    for row in quality_ledger.ablation(ledger, quality_ledger.DEFAULT_POLICY).collect():
        bit = 1 << list(quality_ledger.RULES).index(row["rule"])
        assert (row["failed"], row["rescued"]) == (sum(f & bit > 0 for f in failures), failures.count(bit))


def test_languages_are_told_apart(docs):
    model = language_id.train(docs.where(F.col("text").isin(ENGLISH, GERMAN)))
    names, scores = language_id.predict_batch(model, ["the house and the dog", "die Katze und der Hund", None, "12 ?"])
    assert names == ["en", "de", "und", "und"]
    assert scores[2:] == [0, 0] and all(0 <= s <= 1 for s in scores)


def test_fingerprint_groups_match_all_pairs(docs):
    bits = {0: 1, 1: 1 | 1 << 22, 2: 1 | 1 << 22 | 1 << 43 | 1 << 63, 3: (1 << 40) - 1, 4: (1 << 40) - 1, 5: 0b111 << 50}
    signed = lambda b: b - (1 << 64) if b >> 63 else b
    members = docs.sparkSession.createDataFrame([(i, signed(b)) for i, b in bits.items()], "doc_id long, bits long")
    groups = {r.bits: r.component_id for r in simhash.group_fingerprints(members).collect()}
    assert [groups[signed(b)] for b in bits.values()] == [0, 0, 0, 3, 3, 5]


def test_near_duplicates_leave_one_row(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    prints = {simhash.simhash((r.text or "").encode()) for r in docs.collect()}
    assert 0 < kept.count() <= len(prints)


def test_tokens_equal_the_library(docs):
    tokenizer = sentencepiece_bpe.MergeTokenizer(sentencepiece_bpe.read_model())
    rng = random.Random(2)
    texts = ["".join(rng.choices(" ▁\n\tabcé漢😀.th", k=rng.randint(0, 30))) for _ in range(3000)] + [" ", "a  b"]
    ids = tokenizer.encode_batch(texts)
    assert ids.to_pylist() == tokenizer.library.encode(texts)
    assert tokenizer.decode_batch(ids).to_pylist() == tokenizer.library.decode(ids.to_pylist())
    assert sentencepiece_bpe.tokenized_documents(docs).count() == docs.count()


def test_mix_meets_its_targets(docs):
    plan = curriculum.plan_mix(docs).toPandas()
    assert len(plan) == docs.count() and (plan["taken"] <= 3 * plan["size"]).all()
    for _, own in plan.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 1
        assert own["target"].iloc[0] <= 3 * own["source_size"].iloc[0]
    assert abs(plan["taken"].sum() - plan["size"].sum()) <= 5
    assert curriculum.mixed_documents(docs).columns == docs.columns


def test_edited_texts_and_likeness(docs):
    known = docs.where("doc_id IS NOT NULL AND doc_id <> 3")
    texts = [r.text or "" for r in known.orderBy(F.desc("doc_id")).collect()]
    found = piecewise_hash.compare_with_next(known).orderBy(F.desc("doc_id")).collect()
    for row, text, following in zip(found, texts, texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == piecewise_hash.fingerprint(text)
        assert 0 <= row.near_next <= 1 and (text != edited or row.near_edited == 1)


def test_rules_come_before_the_classifier(spark):
    urls = [None, "x", "http://A.example.ORG/es/1", "http://b.com/de/", "http://best-casino.test/slots", "ftp://library.test/books#a"]
    found = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), ["url"]).collect()
    assert [r.verdict for r in found] == ["allow", "allow", "block", "block", "block", "allow"]
    assert [r.rule for r in found] == [None, None, "example.org/es/", "com/de/", None, None]


def test_word_scores_match_a_plain_count(docs):
    import math

    held = lambda r: r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 1
    rows = docs.collect()
    split = lambda t: [*(t or "").encode().lower().split(), b"\xff"]
    counts = Counter(w for r in rows if not held(r) for w in split(r.text))
    total = sum(counts.values())
    cost = lambda w: math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1)))
    found = suffix_tree.score_texts(docs, "doc_id", language_id.in_fold("doc_id", 5, 1)).collect()
    key = lambda i, n, s: (str(i), n, round(s, 4))
    assert sorted(key(r.id, r.n_tokens, r.word_score) for r in found) == sorted(
        key(r.doc_id, len(split(r.text)), sum(map(cost, split(r.text)))) for r in rows
    )


def test_the_third_word_before_tells_the_next(spark):
    texts = ["red on top fox", "tin on top jar"] * 200 + ["red on top fox", "red on top jar"]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    found = suffix_tree.score_texts(docs, "doc_id", F.col("doc_id") >= 400).where("held_out").orderBy("id").collect()
    assert found[0].word_score == pytest.approx(found[1].word_score)
    assert found[0].score > found[1].score + 0.3


def test_a_context_stays_however_large_the_corpus():
    pairs = np.full((suffix_tree.CLASSES, suffix_tree.CLASSES), 100_000)
    sequences = suffix_tree.class_sequences(np.array([1, 2, 3, 4], dtype=np.uint32), np.array([4]))[3:]
    score = suffix_tree.sequence_scores(sequences, np.array([1000]), suffix_tree.after_one_class(pairs))
    assert np.exp(score[0]) > 0.9


def test_article_is_found_without_its_surroundings():
    page = (
        '<body><nav><a href="/">Home</a></nav><div class="ad">Buy</div><article><h1>Title &amp; more</h1>'
        "<p><b>One<br><p>two  three</p></article><footer>Imprint</footer></body>"
    )
    assert main_text.extract_batch(main_text.train(), [page, None, ""]) == ["Title & more One two three", "", ""]


@pytest.mark.parametrize("tag", ["<svg-icon></svg-icon>", "<title-bar>", "<svg/>", '<svg class="a>b" />', "<svg><path/></svg>"])
def test_text_after_an_icon_stays(tag):
    blocks = main_text.split_blocks(f"<p>before</p>{tag}<p>after</p>")
    assert [text for _, text, _ in blocks] == ["before", "after"]


@pytest.mark.parametrize("tag", ['<div "', "<svg ", "<a ", "<!-- ", "<p>x</p><b '"])
def test_broken_markup_takes_linear_time(tag):
    start = time.process_time()
    main_text.split_blocks(tag * (1_000_000 // len(tag)))
    assert time.process_time() - start < 5


def test_text_after_the_last_tag():
    texts = lambda page: [text for _, text, _ in main_text.split_blocks(page)]
    assert texts("<p>a</p>b <c") == ["a", "b <c"]
    assert texts("<p>a</p>b<!-- c") == ["a", "b"]
    assert texts("<p>a</p><!-- <b> c") == texts("<p>a</p><script>if (1 > 0) c") == ["a"]


def test_licences(spark):
    texts = ["Intro\nReleased under the MIT License.", "He lost his driving license.", None]
    found = license_scan.find_licenses(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert [r.licenses for r in found] == [["mit"], [], []]


def test_notices_without_usual_words_and_of_other_licences(spark):
    texts = {
        "Distributed under the GPL, version 3.": ["gpl"], "BSD-3-Clause": ["bsd"], "Released under the\nMIT\nterms": ["mit"],
        "Distributed under the Eclipse Public License.": ["unknown"], "Released under the Ruby License.": ["unknown"],
        "We went to the house with the dog.": [], "Er kam gern mit.": [], "LGPL-2.1": ["lgpl"],
        "He was released under the terms of the agreement.": [],
        "Use of the gym is subject to the terms of the member agreement.": [],
    }
    found = license_scan.find_licenses(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert [r.licenses for r in found] == [*texts.values()]


def test_lines_without_a_telling_word_hold_no_notice(spark):
    rng = random.Random(9)
    notices = [line for own in license_scan.TEMPLATES.values() for line in own.strip().split("\n")]
    words = " ".join(notices).split()
    lines = notices + [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(600)]
    docs = spark.createDataFrame([(i, "\n".join(lines[i::60])) for i in range(60)], "doc_id long, text string")
    every = license_scan.find_licenses(docs, every_line=True).collect()
    assert sorted(license_scan.find_licenses(docs).collect()) == sorted(every)


def test_empty_tables(docs):
    empty = docs.limit(0)
    for result in (
        quality_ledger.keep_good_documents(empty), language_id.keep_identified(empty), simhash.drop_near_duplicates(empty),
        curriculum.mixed_documents(empty), sentencepiece_bpe.tokenized_documents(empty),
        piecewise_hash.compare_with_next(empty), suffix_tree.score_texts(empty, "doc_id", F.lit(False)),
        license_scan.find_licenses(empty),
    ):
        assert result.count() == 0
