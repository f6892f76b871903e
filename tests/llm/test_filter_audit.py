"""The filter audit against a plain walk through every order, on made-up texts."""

import random
import re
from collections import Counter
from itertools import permutations

from tripflow.llm.filter_audit import filter_audit


def fails(docs):
    seen = {}
    for i, text, _ in sorted((d for d in docs if d[0] is not None), key=lambda d: d[0]):
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0d]+", text) if w]
        found = {"A"} if len(words) < 200 else set()
        found |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else set()
        found |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        yield i, found | ({"E"} if text in seen else set())
        seen[text] = i


def test_audit_equals_a_walk_through_every_order(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices([f"w{i}é" for i in range(rng.choice([30, 2000]))] + ["Big", "a\x0bb"] * rng.choice([0, 30]), k=rng.choice([3, 250, 600]))) for _ in range(40)]
    texts += [t + " 5%" for t in texts[:8]] + texts[:12] + texts[3:5] * 3 + ["", None, " \n", "ONE"]
    docs = [(i, t, rng.choice(["web", "book", None])) for i, t in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)]
    table = spark.createDataFrame([(*d, "x", 1) for d in [*docs, (None, "no key", "web")]], "doc_id long, text string, source string, part string, good int")
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    failed, part = dict(fails(docs)), {i: s or "" for i, _, s in docs}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    shapley = Counter()
    for order in permutations("ABCDE"):
        for p in set(part.values()):
            now = {i for i in failed if part[i] == p}
            for step, f in enumerate(order, 1):
                hit = {i for i in failed if part[i] == p and f in failed[i]}
                removed, r = now & hit, got[p, "".join(order), step]
                assert (r.removed, r.redundant, r.kept) == (len(removed), len(hit - now), len(now - hit))
                assert r.unique_fails == sum(failed[i] == {f} for i in hit)
                assert (r.good_lost, r.toxic_lost) == (len(removed & good), len(removed & toxic))
                shapley[p, f] += len(removed)
                now -= hit
    assert len(got) == 600 * len(set(part.values()))
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in got.values())


def test_audit_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
