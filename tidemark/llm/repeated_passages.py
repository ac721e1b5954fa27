"""Removing passages that earlier documents hold, with suffix trees of bounded size.

Only suffixes that start a repeated window can matter, and a cheap sign finds them: the
least hash among the short runs inside a window, its anchor, is the same wherever the window
stands. Windows whose anchor occurs in one document only are unique and go no further.

The others are dealt into groups by prefix. A prefix is the anchor's run of words as long as
few documents have it, and then neighbouring windows travel together; where many have it,
the prefix grows to the whole window. In each group, suffixes are sorted into the nodes of
their tree by doubling the depth. A node as deep as a window with leaves in two documents is
a repeat, and windows in a row make up the maximal ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import cut_lineage
from tidemark.llm.word_hashes import hash_runs, texts_of_words

#: Words of an anchor.
ANCHOR = 8
#: Documents with one anchor, from which the prefix grows to the whole window.
MANY = 100
#: Rows of a group on average, and the least number of groups.
GROUP_ROWS, LEAST_GROUPS = 5000, 512


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all anchor-long runs, and for each window the position of its least one."""
    runs = hash_runs(words, ANCHOR)
    if len(words) < window:
        return runs, np.zeros(0, np.int64)
    inside = np.lib.stride_tricks.sliding_window_view(runs, window - ANCHOR + 1)
    return runs, inside.argmin(axis=1) + np.arange(len(inside))


def tree_nodes(words: np.ndarray, depth: int) -> np.ndarray:
    """For every suffix of ``words`` of ``depth`` words or more, the number of its node at that depth.

    Suffixes share a node if they start with the same words. Depths 1, 2, 4 and so on are
    each made of two nodes of the level above.
    """
    node = np.unique(words, return_inverse=True)[1].astype(np.int64)
    size = 1
    while size < depth:
        step = min(size, depth - size)
        pair = node[: len(node) - step] * (len(words) + 1) + node[step:]
        node = np.unique(pair, return_inverse=True)[1].astype(np.int64)
        size += step
    return node


def earlier_windows(group: pd.DataFrame, window: int) -> pd.DataFrame:
    """Per document of a group, the hashes of its windows that a smaller id holds too."""
    ids, texts = group["id"].to_numpy(), group["words"]
    alone = texts.str.len().to_numpy() == 8  # a whole window under its own prefix
    nodes, owners, names = [], [], []
    if alone.any():
        name = np.frombuffer(b"".join(texts[alone]), np.int64)
        pair = np.stack([group["anchor"].to_numpy()[alone], name])
        nodes.append(np.unique(pair, axis=1, return_inverse=True)[1].ravel())
        owners.append(ids[alone])
        names.append(name)
    if not alone.all():
        words = np.frombuffer(b"".join(texts[~alone]), np.uint64)
        sizes = texts[~alone].str.len().to_numpy() // 8
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))
        whole = np.flatnonzero(left >= window)
        nodes.append(tree_nodes(words, window)[whole] + (nodes[0].max() + 1 if nodes else 0))
        owners.append(np.repeat(ids[~alone], sizes)[whole])
        names.append(hash_runs(words, window)[whole].astype(np.int64))
    node, owner, name = map(np.concatenate, (nodes, owners, names))
    first = np.full(node.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, node, owner)
    late = first[node] < owner
    order = np.argsort(owner[late], kind="stable")
    found, start = np.unique(owner[late][order], return_index=True)
    windows = [part.tolist() for part in np.split(name[late][order], start[1:])]
    return pd.DataFrame({"id": found, "windows": pd.Series(windows[: len(found)], dtype=object)})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Remove every word inside a run of ``window`` words that a document of smaller id holds too.

    Returns the id, n_words, n_removed, ``kept_text`` (null if nothing was removed: the text
    stays as it is) and kept_sha256 of the kept words joined by single spaces. Runs are
    judged on the input. A null text has no words. Ids are unique; rows without an id are
    left out, and so are other columns. Equal texts count as one: all but the first
    are removed whole, if they are as long as a window.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, anchors, digests = [], [], [], []
            for i, words in texts_of_words(batch.column(1)):
                runs, at = window_anchors(words, window)
                sizes.append(len(words))
                names.append(xxhash.xxh128_digest(words.tobytes()))
                anchors.append(np.unique(runs[np.unique(at)]).astype(np.int64))
                digests.append(hashlib.sha256(b" ".join(batch.column(1)[i].as_py().encode().split())).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(anchors, pa.list_(pa.int64())), pa.array(digests, pa.string())],
                names=["id", "n_words", "name", "anchors", "sha256"])

    described = cut_lineage(texts.mapInArrow(
        describe, "id long, n_words long, name binary, anchors array<long>, sha256 string"))
    firsts = described.where(F.col("n_words") >= window).groupBy("name").agg(
        F.min("id").alias("first"), F.first("anchors").alias("anchors"))
    anchors = firsts.select(F.col("first").alias("id"), F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("documents")).where("documents > 1")
    wanted = cut_lineage(anchors.join(shared, "anchor").groupBy("id").agg(
        F.collect_list(F.struct("anchor", (F.col("documents") > MANY).alias("many"))).alias("anchors")))
    rows = wanted.agg(F.coalesce(F.sum(F.size("anchors")), F.lit(0))).first()[0]
    groups = max(LEAST_GROUPS, rows // GROUP_ROWS)
    touched = cut_lineage(texts.join(wanted, "id"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a group: the words of neighbouring windows of one anchor, or one window's hash."""
        for batch in batches:
            out = []
            for i, words in texts_of_words(batch.column(1)):
                many = {a["anchor"]: a["many"] for a in batch.column(2)[i].as_py()}
                runs, at = window_anchors(words, window)
                names = hash_runs(words, window).astype(np.int64)
                start = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else at
                seen = set()
                for first, last in zip(start.tolist(), np.append(start[1:], len(at)).tolist(), strict=True):
                    anchor = int(runs[at[first]].astype(np.int64))
                    if anchor not in many:
                        continue
                    if many[anchor]:
                        parts = [(name % groups, name.to_bytes(8, "little", signed=True)) for name in names[first:last].tolist()]
                    else:
                        parts = [(anchor % groups, words[first: last + window - 1].tobytes())]
                    out += [(part[0], i, anchor, part[1]) for part in parts if part not in seen]
                    seen.update(parts)
            group, row, anchor, part = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(group, pa.int64()), batch.column(0).take(pa.array(row, pa.int64())),
                 pa.array(anchor, pa.int64()), pa.array(part, pa.binary())], names=["group", "id", "anchor", "words"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept_texts, digests = [], [], []
            for i, words in texts_of_words(batch.column(1)):
                late = np.isin(hash_runs(words, window).astype(np.int64), np.array(batch.column(2)[i].as_py(), np.int64))
                change = np.zeros(len(words) + 1, np.int64)
                change[: len(late)] += late
                change[window: window + len(late)] -= late
                keep = np.cumsum(change[:-1]) == 0
                kept = b" ".join(compress(batch.column(1)[i].as_py().encode().split(), keep))
                removed.append(int((~keep).sum()))
                kept_texts.append(kept.decode())
                digests.append(hashlib.sha256(kept).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.int64()), pa.array(kept_texts, pa.string()), pa.array(digests, pa.string())],
                names=["id", "n_removed", "kept_text", "kept_sha256"])

    late = (
        touched.mapInArrow(suffixes, "group long, id long, anchor long, words binary").groupBy("group")
        .applyInPandas(lambda group: earlier_windows(group, window), "id long, windows array<long>")
        .groupBy("id").agg(F.flatten(F.collect_list("windows")).alias("windows"))
    )
    changed = touched.select("id", "text").join(late, "id").mapInArrow(
        cut, "id long, n_removed long, kept_text string, kept_sha256 string")
    copy = F.coalesce(F.col("first") < F.col("id"), F.lit(False))
    return (
        described.select("id", "name", "n_words", "sha256").join(firsts.select("name", "first"), "name", "left")
        .join(changed, "id", "left")
        .select(
            F.col("id").alias(id_col), "n_words",
            F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(copy, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"),
            F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"))
    )
