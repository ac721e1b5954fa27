"""Stretches of text that repeat the same few words over and over, and texts without the repeats.

A run of period q is a stretch whose words equal those q places on. Its first word and the
word q later start a maximal pair: two equal passages that differ in the word before and in the word
after. So runs are read off from maximal pairs, and nothing is extended word by word. The pairs come from
the tree of common prefixes of all suffixes, built from its deepest nodes up.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.word_hashes import hash_runs, texts_of_words

#: A run holds its period this many times at least, and this many words.
TIMES, LEAST = 4, 6

RUNS = "array<struct<start: long, length: long, period: long>>"


def sort_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes in order, and the length of the common prefix of each with the next one.

    Ranks by the first 1, 2, 4, ... words are kept, so common prefixes are found from the longest
    step down. That takes 4 bytes per word for every doubling.
    """
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int32)
    ranks, step = [rank], 1
    while True:
        key = rank.astype(np.int64) * (n + 1)
        key[: n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        new = np.zeros(n, np.int32)
        new[1:] = key[order][1:] != key[order][:-1]
        rank = np.empty(n, np.int32)
        rank[order] = np.cumsum(new)
        if rank[order[-1]] == n - 1:
            break
        ranks.append(rank)
        step *= 2
    common, one, other = np.zeros(n - 1, np.int64), order[:-1].copy(), order[1:].copy()
    for k in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(one, other) < n)
        equal = inside[ranks[k][one[inside]] == ranks[k][other[inside]]]
        for counted in (common, one, other):
            counted[equal] += 1 << k
    return order, common


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of word hashes, by start, then period.

    The passage of a maximal pair at distance q is q words shorter than the run, so at least TIMES - 1
    times as long as q. Passages that overlap so far stand at equal steps, and all but the
    first of them have the same word before. So a member of the smaller child meets at most one partner of
    another class to its left, the first within reach, and one to its right, the next.
    """
    # The passage of a run of period 1 has LEAST - 1 words, that of a longer period (TIMES - 1) * 2 or more.
    shortest = min(LEAST - 1, (TIMES - 1) * 2)
    passages = np.sort(hash_runs(words, shortest))
    if not (passages[1:] == passages[:-1]).any():
        return []
    order, common = sort_suffixes(words)
    word_before = [None, *words[:-1].tolist()]
    suffix = order.tolist()
    # A node is a block of neighbouring suffixes: its members at both ends of the block, its far end beside them.
    members: dict[int, list[int]] = {}
    far_end: dict[int, int] = {}
    found: dict[tuple[int, int], int] = {}
    deep = np.flatnonzero(common >= shortest)
    deep = deep[np.argsort(-common[deep], kind="stable")]
    for left, length in zip(deep.tolist(), common[deep].tolist(), strict=True):
        right = left + 1
        large, small = members.get(left) or [suffix[left]], members.get(right) or [suffix[right]]
        first, last = far_end.get(left, left), far_end.get(right, right)
        if len(large) < len(small):
            large, small = small, large
        reach = length // (TIMES - 1)
        places = []
        for at in small:
            k = bisect_left(large, at)
            places.append(k)
            if k < len(large) and large[k] - at <= reach and word_before[large[k]] != word_before[at]:
                period = large[k] - at
                stretch = (at, length + period)
                found[stretch] = min(period, found.get(stretch, period))
            if k and at - large[k - 1] <= reach:
                start = large[bisect_left(large, at - reach, 0, k)]
                if word_before[start] != word_before[at]:
                    stretch = (start, length + at - start)
                    found[stretch] = min(at - start, found.get(stretch, at - start))
        if len(small) * 8 < len(large):
            for k, at in zip(reversed(places), reversed(small), strict=True):
                large.insert(k, at)
        else:
            large += small
            large.sort()
        members.pop(left, None)
        members.pop(right, None)
        members[first] = members[last] = large
        far_end[first], far_end[last] = last, first
    return sorted((start, length, period) for (start, length), period in found.items() if length >= LEAST)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1)
        runs, kept = [], []
        for row, hashes in texts_of_words(texts):
            # Splits at the same six blanks as the hashes.
            words = (texts[row].as_py() or "").encode().split()
            here = find_runs(hashes) if len(hashes) >= LEAST else []
            if here:
                keep = np.ones(len(words), bool)
                for start, length, period in here:
                    keep[start + period: start + length] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            runs.append([{"start": start, "length": length, "period": period} for start, length, period in here])
            kept.append(b" ".join(words).decode())
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, kind), pa.array(kept, pa.string())],
                                         names=["id", "runs", "collapsed_text"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``runs`` and ``collapsed_text`` of every document.

    A run is a stretch of at least 6 words that holds its smallest period 4 times or more and can't be
    extended. The collapsed text keeps the first period of each run; its words are joined by one space.
    Null, empty and blank texts have no runs and collapse to nothing. Repeated rows are treated one
    by one, and other columns are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(_collapse, f"id long, runs {RUNS}, collapsed_text string").withColumnRenamed("id", id_col)


def strongest_run(runs: Column) -> Column:
    """The run that holds its period most often; of equal ones the first. Null if there is none."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """How repetitive every document is: its runs, the strongest of them, and digests of the runs and of the collapsed text."""
    line = lambda run: F.concat_ws(",", run.start, run.length, F.concat(run.period.cast("string"), F.lit("\n")))
    collapsed = collapse_runs(docs).withColumn("best", strongest_run(F.col("runs")))
    return collapsed.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
