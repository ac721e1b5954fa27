"""Runs of repeated words against a search of every period. All texts are made up for the test."""

import hashlib
import random

import numpy as np

from tidemark.llm.periodic_runs import collapse_runs, find_runs, run_digests

SCHEMA = "doc_id long, text string, runs string, id int"


def runs_of(words):
    """Every stretch that equals itself q places on, for every q; equal stretches keep the least q."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_search_of_every_period():
    draw = random.Random(2)
    for _ in range(4000):
        words = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randint(0, 40))]
        period, start = draw.randint(1, 9), draw.randint(0, 30)
        words[start:] = [words[start + i % period] for i in range(len(words) - start)] if start + period < len(words) else words[start:]
        assert find_runs(np.array(words, np.uint64)) == runs_of(words), words


def test_a_phrase_that_returns_far_apart_is_no_run_and_takes_little_time():
    phrase, n = [1, 2, 3, 4, 5], 20_000
    words = [w for i in range(n) for w in (*phrase, 10 + i, 10 + n + i)]
    assert find_runs(np.array(words, np.uint64)) == []
    assert find_runs(np.ones(100_000, np.uint64)) == [(0, 100_000, 1)]


def test_collapsed_texts_keep_one_period(spark):
    rows = [(1, "so  very\nvery very very very\tvery good"), (2, None), (3, ""), (4, " \n"), (5, "a b a b a b a b a c"), (5, "a b a b a b a b a c"),
            (None, "x " * 3000), (6, "é é é é é"), (7, "no run here at all today")]
    docs = spark.createDataFrame([(*row, "x", 0) for row in rows], SCHEMA)
    got = sorted((r.doc_id or 0, [tuple(run) for run in r.runs], r.collapsed_text) for r in collapse_runs(docs).collect())
    assert got == [(0, [(0, 3000, 1)], "x"), (1, [(1, 6, 1)], "so very good"), (2, [], ""), (3, [], ""), (4, [], ""),
                   (5, [(0, 9, 2)], "a b c"), (5, [(0, 9, 2)], "a b c"), (6, [], "é é é é é"), (7, [], "no run here at all today")]
    assert collapse_runs(docs.where("doc_id = 99")).collect() == []


def test_the_strongest_run_is_reported(spark):
    text = "a b c a b c a b c a b c x y y y y y y z z z z z z"
    got = run_digests(spark.createDataFrame([(1, text, "x", 0), (2, None, "x", 0)], SCHEMA)).orderBy("doc_id").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[0]) == (1, 3, 13, 6, 1, 6000, digest("0,12,3\n13,6,1\n19,6,1\n"), digest("a b c x y z"))
    assert tuple(got[1]) == (2, 0, None, None, None, None, digest(""), digest(""))
