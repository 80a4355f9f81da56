"""The filter audit, centroid clusters and toxic passages against plain versions. All rows are made up."""

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest

from dealboard.llm import centroids, filter_audit, toxic_passages

DOCS = "doc_id long, text string, source string, quality int, toxic int, step string"


@pytest.fixture(scope="module")
def audited(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["ab ", "c ", "D", "x", "# ", "\n"]) for _ in range(rng.choice([3, 900, 1500]))) for _ in range(150)]
    texts += [None, "", " \t", *texts[:40], texts[5], "w " * 300, " ".join(map(str, range(300)))]
    ids = [*range(100), *(filter_audit.RANGE_IDS - 3 + i for i in range(len(texts) - 100))]
    rng.shuffle(ids)
    rows = [(i, text, rng.choice(["web", "book", None]), 1, 2, "x") for i, text in zip(ids, texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in ids[::2]] + [(10**6, 1, 1)]
    return rows, {i: (quality, toxic) for i, quality, toxic in labels}


def plain_failures(rows):
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < i,
        }
        yield i, {letter for letter, fails in checks.items() if fails}


def test_audit_matches_filtering_in_every_order(spark, audited):
    rows, labels = audited
    fails = dict(plain_failures(rows))
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    expected, shares = {}, {}
    for part in {source or "" for _, _, source, *_ in rows}:
        own = [i for i, _, source, *_ in rows if (source or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, letter in enumerate(order, start=1):
                failing = {i for i in own if letter in fails[i]}
                removed = left & failing
                left -= removed
                lost = [sum(labels.get(i, (0, 0))[at] == 1 for i in removed) for at in (0, 1)]
                alone = sum(fails[i] == {letter} for i in own)
                expected[part, order, step] = [len(left), len(removed), len(failing) - len(removed), alone, *lost]
                shares[part, letter] = shares.get((part, letter), 0) + len(removed)
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    marks = spark.createDataFrame([(i, *both) for i, both in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, marks).collect()
    assert len(found) == len(expected)
    for row in found:
        key = row["part"], row["filter_order"], row["step"]
        assert [row[c] for c in columns] == [*expected[key], shares[row["part"], row["filter"]]]


def test_lists_are_merged_like_sets():
    rng = random.Random(1)
    for _ in range(300):
        lists = {n: sorted(rng.sample(range(60), rng.randint(0, 60))) for n in "ABCg"}
        holders = ["".join(n for n in lists if i in lists[n]) for i in range(60)]
        assert filter_audit.merge_lists(lists) == {h: holders.count(h) for h in set(holders) - {""}}


def test_an_id_without_text_or_labels_and_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, None, None, 1, 1, "x")] * 3, DOCS)
    found = filter_audit.audit_filters(docs, labels).where("filter_order = 'ABCDE'").orderBy("step").collect()
    assert [(r.part, r.kept, r.removed) for r in found] == [("", 0, 1), *[("", 0, 0)] * 4]
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(5)
    table = rng.normal(size=(60, 64)).astype(np.float32)
    table[7] = table[8]
    rows = [(i, own.tolist(), "x") for i, own in enumerate(table)] + [(3, table[3].tolist(), "x")]
    odd = [(90, None, "x"), (91, [], "x"), (92, [1.0] * 63, "x"), (93, [None] + [1.0] * 63, "x")]
    odd += [(94, [float("nan")] * 64, "x"), (95, [float("inf")] * 64, "x")]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, distance string").repartition(4)

    points = {(n, i): [int(np.floor(64 * float(x))) for x in own] for n, (i, own, _) in enumerate(rows)}
    digest = lambda key: hashlib.sha256(f"1:{key[1]}".encode()).hexdigest()
    middle = [points[key] for key in sorted(points, key=digest)[:5]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p: min(range(len(middle)), key=lambda c: (apart(p, middle[c]), c))
    for _ in range(2):
        groups = {}
        for p in points.values():
            groups.setdefault(nearest(p), []).append(p)
        middle = [[sum(x) // len(groups[c]) for x in zip(*groups[c])] if c in groups else m for c, m in enumerate(middle)]
    expected = sorted((key[1], nearest(p), apart(p, middle[nearest(p)])) for key, p in points.items())

    found = centroids.cluster_vectors(docs, clusters=5, rounds=2).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == expected
    for row in found:
        assert row.inertia == sum(d for *_, d in expected)
        assert row.cluster_inertia == sum(d for _, c, d in expected if c == row.cluster)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, middle[row.cluster])).encode()).hexdigest()
    assert centroids.cluster_vectors(docs.limit(0)).count() == 0
    assert centroids.cluster_vectors(docs.where("vec_id = 3"), clusters=5).count() == 2


def best_segments(scores, start=0):
    """The best segment, then those left and right of it: the plain definition."""
    sums = np.concatenate([[0], np.cumsum(scores)])
    pairs = [(sums[e] - sums[s], s - e, -s) for s in range(len(scores)) for e in range(s + 1, len(scores) + 1)]
    if not pairs or max(pairs)[0] <= 0:
        return []
    _, length, at = max(pairs)
    begin, end = -at, -at - length
    return (
        best_segments(scores[:begin], start)
        + [(start + begin, start + end, sums[end] - sums[begin])]
        + best_segments(scores[end:], start + end)
    )


def test_passages_match_their_definition():
    rng = np.random.default_rng(2)
    for size in range(40):
        scores = rng.normal(-0.2, 1, size)
        found = toxic_passages.toxic_passages(scores)
        expected = best_segments(scores)
        assert [s[:2] for s in found] == [s[:2] for s in expected]
        assert [s[2] for s in found] == pytest.approx([s[2] for s in expected])


def test_insults_are_found_in_new_texts_and_forms(spark):
    rng = random.Random(8)
    plain = lambda n: ["".join(rng.choices("aeinrst", k=rng.randint(2, 6))) for _ in range(n)]
    insult = lambda: "grumblo" + rng.choice(["", "s", "ck", "ne", *plain(1)])

    def text(toxic):
        words = plain(rng.randint(20, 120))
        for _ in range(4 * toxic):
            words.insert(rng.randint(0, len(words)), insult())
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), i % 5 == 0) for i in range(800)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(toxic)) for i, _, toxic in rows if i < 600], "doc_id long, toxic int")
    model = toxic_passages.train(docs, labels)
    odd = spark.createDataFrame([(801, None, "x"), (802, "", "x"), (803, "?! 12", "x")], docs.schema)
    found = {r.doc_id: r.score for r in toxic_passages.judge_texts(docs.union(odd), model, ["doc_id"]).collect()}
    wrong = [i for i, _, toxic in rows[600:] if (found[i] >= 0.5) != toxic]
    assert len(wrong) <= 4
    assert all(0 <= found[i] < 0.5 for i in (801, 802, 803))
    unlabelled = toxic_passages.train(docs, labels.limit(0))
    assert all(r.score < 0.5 for r in toxic_passages.judge_texts(docs, unlabelled, ["doc_id"]).collect())
    assert toxic_passages.judge_texts(docs.limit(0), model, ["doc_id"]).count() == 0
