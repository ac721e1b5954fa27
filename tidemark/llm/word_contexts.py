"""A probabilistic suffix tree over words: what the words before a word tell about it.

A context is the last one or two words of the same text, or its start. The tree grows by a word at a
time: only a context that is common enough is lengthened. A word is listed under a context if it
follows there clearly more or less often than under the shorter one; its own count, less a discount,
then gives its probability, and what the listed words leave goes to all others in proportion to their
probability under the shorter context. So the probabilities of all words under a context sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.word_hashes import texts_of_words

#: Words of the longest context.
CONTEXT_WORDS = 2
#: Share of all tokens from which a context, and a word in one, takes part; so there are at most 100,000 a level.
CONTEXT_SHARE = 1e-5
#: Share of all tokens from which a context with its next word is looked at; so there are at most a million a level.
NEXT_SHARE = 1e-6
#: Nats of evidence that a word has to bring to be listed under a context.
EVIDENCE = 10.0
#: Taken from each listed word's count.
DISCOUNT = 0.5
#: A context's number stands above this many bits, its next word's below.
WORD_BITS = 21
#: Hash that no word has; stands between texts.
BREAK = np.ones(1, np.int64)
#: Hash of a text's start and end.
EDGE = np.zeros(1, np.int64)


def places(keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Place of each asked number in the sorted ``keys``, from 1; 0 where it is missing."""
    if not len(keys):
        return np.zeros(len(asked), np.int64)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, at + 1, 0)


@dataclass
class ContextTree:
    """``words`` are the hashes of the words that take part, in order; a word's number is its place, from 1.

    Each level holds the nodes that are a word longer: context and next word as one number; the log10
    probability that a listed word gains there, by language (not a number: not listed); and what all
    other words gain under each context of the level before.
    """

    words: np.ndarray
    languages: int
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def longest(self, words: np.ndarray) -> np.ndarray:
        """The deepest level's node that ends at each of the numbered words."""
        node = words
        for keys, _, _ in self.levels:
            node = places(keys, np.append(0, node[:-1]) << WORD_BITS | words)
        return node

    def gains(self, words: np.ndarray) -> np.ndarray:
        """What each of the numbered words gains by those before it, in log10, by language."""
        total, node = np.zeros((len(words), self.languages)), words
        for keys, listed, others in self.levels:
            before = np.append(0, node[:-1])
            node = places(keys, before << WORD_BITS | words)
            total += others[before]
            hit = np.flatnonzero(node)
            own = listed[node[hit] - 1]
            total[hit] = np.where(np.isnan(own), total[hit], own)
        return total


def count_next(texts: DataFrame, tree: ContextTree, open_: np.ndarray) -> DataFrame:
    """(gram, n0, n1 ...): how often each word follows each open context of the deepest level, by language."""
    shared = texts.sparkSession.sparkContext.broadcast((tree, open_))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, open_ = shared.value
        for batch in batches:
            for part in pc.unique(batch.column(1)).to_pylist():
                hashes = []
                for _, own in texts_of_words(batch.column(0).filter(pc.equal(batch.column(1), part)), lower=True):
                    hashes += [EDGE, own.view(np.int64), EDGE, BREAK]
                words = places(tree.words, np.concatenate(hashes))
                before = np.append(0, tree.longest(words)[:-1])
                taken = open_[before] & (words > 0)
                gram, n = np.unique(before[taken] << WORD_BITS | words[taken], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram), pa.array(np.full(len(gram), part, np.int32)), pa.array(n)], names=["gram", "part", "n"])

    return texts.select("text", "part").mapInArrow(counted, "gram long, part int, n long").groupBy("gram").agg(
        *(F.sum(F.when(F.col("part") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(tree.languages)))


def learn_contexts(texts: DataFrame, words: pd.DataFrame, languages: int, tokens: int) -> ContextTree:
    """The tree of the training ``texts`` (text, part: number of the language).

    ``words`` has the frequent words' ``key`` in order, their counts n0, n1 ... and log10 probabilities
    m0, m1 ... without a context. All texts are counted once for each level.
    """
    count_names = [f"n{k}" for k in range(languages)]
    words = words[words[count_names].sum(axis=1) >= max(1, CONTEXT_SHARE * tokens)]
    tree = ContextTree(words["key"].to_numpy(), languages)
    alone = words[[f"m{k}" for k in range(languages)]].to_numpy()
    counts, paths = words[count_names].to_numpy(), np.arange(1, len(words) + 1)[:, None]
    for _ in range(CONTEXT_WORDS):
        open_ = np.append(False, counts.sum(axis=1) >= CONTEXT_SHARE * tokens)
        enough = sum((F.col(name) for name in count_names), F.lit(0)) >= NEXT_SHARE * tokens
        found = count_next(texts, tree, open_).where(enough).toPandas().sort_values("gram")
        gram, n = found["gram"].to_numpy(np.int64), found[count_names].to_numpy(np.int64)
        before, word = gram >> WORD_BITS, gram & (1 << WORD_BITS) - 1
        path = np.column_stack([paths[before - 1], word])
        # Each path without its first word, after a 0 that parts it from the one before.
        shorter = np.column_stack([np.zeros(len(path), np.int64), path[:, 1:]])
        width = shorter.shape[1]
        usual = 10 ** (alone[word - 1] + tree.gains(shorter.ravel())[width - 1::width])
        total = np.maximum(counts[before - 1], 1)
        own, expected = np.maximum(n - DISCOUNT, DISCOUNT) / total, total * usual
        listed = (n > 0) & (n * np.log(np.maximum(n, 1) / expected) - n + expected >= EVIDENCE)
        others = np.zeros((len(counts) + 1, languages))
        for k in range(languages):
            left, left_usually = (
                1 - np.bincount(before, np.where(listed[:, k], p[:, k], 0), len(others)) for p in (own, usual))
            others[:, k] = np.log10(np.maximum(left, 1e-9) / np.maximum(left_usually, 1e-9))
        kept = listed.any(axis=1) | (n.sum(axis=1) >= CONTEXT_SHARE * tokens)
        tree.levels.append((gram[kept], np.where(listed, np.log10(own) - alone[word - 1], np.nan)[kept], others))
        counts, paths = n[kept], path[kept]
    return tree
