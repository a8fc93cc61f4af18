"""Runs of repeated words against brute force.  All texts here are made up for the tests."""

import hashlib
import random
from fractions import Fraction

from tabspark.llm.periodic_runs import LEAST_WORDS, collapse_runs, describe_runs, z_function

SCHEMA = "doc_id long, text string, runs int, row string"


def runs_of(words):
    """All (start, length, period) by comparing every word with the one a period later."""
    found = []
    for p in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - p:
            end = start
            while end < len(words) - p and words[end] == words[end + p]:
                end += 1
            root = words[start:start + p]
            if end - start + p >= max(LEAST_WORDS, 3 * p) and not any(
                    p % d == 0 and root == root[:d] * (p // d) for d in range(1, p)):
                found.append((start, end - start + p, p))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words):
    dropped = {i for start, length, period in runs_of(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n ", "a", "a " * 23, "a " * 24, "x " + "a b " * 40 + "a c", "  é\t" * 30, "a" * 5000]
    for _ in range(60):
        words = []
        few = rng.choice([1, 2, 3, 40])
        for _ in range(rng.randrange(1, 5)):
            root = [str(rng.randint(0, few)) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 33, 64, 90]))]
            words += (root * 60)[:rng.randint(5, 500)] + [str(rng.randint(0, few)) for _ in range(rng.randint(0, 30))]
        texts.append(rng.choice([" ", "\n", "\t  "]).join(words))
    return texts + texts[-3:]


def test_runs_and_what_is_left_equal_brute_force(spark):
    texts = made_up_texts()
    rows = [(i // 2, text, 1, "x") for i, text in enumerate(texts)] + [(None, texts[-1], 1, "x")]
    found = collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        words = [word.decode() for word in words]
        want.append((doc_id, sorted(runs_of(words)), collapsed(words)))
    key = repr
    assert sorted(((r.doc_id, sorted(map(tuple, r.runs)), r.text) for r in found), key=key) == sorted(want, key=key)


def test_report_names_the_run_with_most_periods(spark):
    words = ["a", "b"] * 20 + ["c"] * 30 + ["d"] * 30
    runs = runs_of(words)
    most = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]))
    lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    docs = spark.createDataFrame([(1, " ".join(words), 0, ""), (2, None, 0, "")], SCHEMA)
    report = {row.doc_id: row for row in describe_runs(docs).collect()}
    assert tuple(report[1])[1:7] == (len(runs), *most, 30_000, hashlib.sha256(lines.encode()).hexdigest())
    assert report[1].collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(report[2]) == (2, 0, None, None, None, None, empty, empty)


def test_no_rows(spark):
    assert describe_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_z_function():
    assert z_function(list("aabaab")) == [0, 1, 0, 3, 1, 0]
