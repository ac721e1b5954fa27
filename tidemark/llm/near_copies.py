"""Near-duplicate documents by MinHash with one permutation.

A text is the set of its word shingles. One hash per shingle is enough: the range of
hashes is cut into bins, each bin's least hash is a signature value, and an empty bin takes
the value of a random other one (optimal densification). Bands of the signature are buckets,
a bucket's documents form stars around two of them, and each edge is confirmed on full sets.
Where a bucket still holds several groups, its documents outside the largest one visit all others
there, in slots of bounded size, and only links leave a slot. Documents that have too few shingles
in common with any others take no part, so groups of heavily edited copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import cut_lineage
from tidemark.llm.components import connected_components
from tidemark.llm.word_hashes import hash_runs, mixed, texts_of_words

#: 32 bands of 5: two sets of similarity 0.75 share no band in 2 of 10,000 cases, of 0.8 in 3 of 1,000,000.
BANDS, ROWS = 32, 5
#: A bucket has two stars: around its smallest id, mostly the original of edited copies, and around
#: a drawn document, so that copies that resemble only each other meet too. Bands share so many draws.
DRAWS = 2
#: Documents of a bucket's largest group that one task compares with those of other groups.
SLOT = 256


def shingle_set(words: np.ndarray, length: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words; a shorter text is one run."""
    return np.unique(hash_runs(words, min(length, len(words)))) if len(words) else np.zeros(0, np.uint64)


def signature(shingles: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """One value per bin of the sorted, non-empty set."""
    edges = (np.arange(bins + 1, dtype=object) * (1 << 64) // bins)[:-1].astype(np.uint64)
    first = np.searchsorted(shingles, edges)
    filled = first < np.append(first[1:], len(shingles))
    source = np.arange(bins)
    attempt = 0
    while len(empty := np.flatnonzero(~filled[source])):
        attempt += 1
        draw = mixed((empty + attempt * bins).astype(np.uint64))
        source[empty] = (draw % np.uint64(bins)).astype(np.int64)
    return shingles[first[source]]


def bucket_names(shingles: np.ndarray) -> np.ndarray:
    """A 64-bit name for each band of the signature."""
    values = signature(shingles).reshape(BANDS, ROWS)
    names = np.arange(BANDS, dtype=np.uint64)
    for column in values.T:
        names = mixed(names * np.uint64(0x9E3779B97F4A7C15) + column)
    return names.astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: the size of its set, a 128-bit name of the set, its buckets."""
    for batch in batches:
        sizes, names, buckets = [], [], []
        for _, words in texts_of_words(batch.column(1), lower=True):
            shingles = shingle_set(words)
            sizes.append(len(shingles))
            names.append(xxhash.xxh128_digest(shingles.tobytes()) if len(shingles) else None)
            buckets.append(bucket_names(shingles) if len(shingles) else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
             pa.array(buckets, pa.list_(pa.int64()))], names=["id", "n_shingles", "name", "buckets"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(words).view(np.int64) for _, words in texts_of_words(batch.column(1), lower=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])


def _could_link(percent: int, shared: str, n: str, other_n: str) -> str:
    """SQL: enough shingles occur in other documents for a link with a set of ``other_n``.

    Sets a and b are linked if they have at least percent / (100 + percent) * (a + b) shingles in common.
    """
    return f"{100 + percent} * {shared} >= {percent} * ({n} + {other_n})"


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar."""
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")
    )


def _shared_shingles(sets: DataFrame) -> DataFrame:
    """``shared`` of each id: its shingles that another set has too."""
    owner = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("sets"), F.min("id").alias("id")).where("sets = 1").groupBy("id").agg(F.count("*").alias("alone"))
    return sets.join(owner, "id", "left").select("id", (F.size("shingles") - F.coalesce("alone", F.lit(0))).alias("shared"))


def _meetings(member: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Who has to be compared in buckets that hold several groups.

    Members of a bucket's largest group stand in one slot each; all others, ``guest``, also visit every other slot.
    """
    labelled = member.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = labelled.groupBy("bucket").agg(F.min("n_shingles").alias("least"))
    able = labelled.join(least, "bucket").where(_could_link(percent, "shared", "n_shingles", "least"))
    largest = able.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("members"), F.count("*").alias("groups"))
    slots = F.ceil(F.col("members") / SLOT).cast("int")
    home = F.pmod(F.xxhash64("id"), slots).cast("int")
    guest = F.col("component") != F.col("largest")
    return able.join(largest.where("groups > 1"), "bucket").withColumns({"guest": guest, "home": home}).select(
        "bucket", "band", "id", "component", "shared", "guest", "home",
        F.explode(F.when(guest, F.sequence(F.lit(0), slots - 1)).otherwise(F.array(home))).alias("slot"))


def _compare(percent: int):
    """Compare the guests of one slot with its own members; gives the groups that belong together."""
    def compare(slot: pa.Table) -> pa.Table:
        slot = slot.combine_chunks()
        ids, component, shared, guest, home, at, band = (slot.column(name).to_numpy() for name in (
            "id", "component", "shared", "guest", "home", "slot", "band"))
        sets, buckets = slot.column("shingles").chunk(0), slot.column("buckets").chunk(0)
        start = sets.offsets.to_numpy()
        shingles, buckets = sets.flatten().to_numpy(), buckets.flatten().to_numpy().reshape(-1, BANDS)
        start, size, here = start[:-1] - start[0], np.diff(start), home == at
        found = set()
        for i in np.flatnonzero(guest):
            able = here & (component != component[i]) & (~guest | (ids > ids[i]))
            able &= (100 + percent) * np.minimum(shared, shared[i]) >= percent * (size + size[i])
            others = np.flatnonzero(able)
            # Two documents are compared only in the first of the buckets they share.
            others = others[(buckets[others] == buckets[i]).argmax(axis=1) == band[i]]
            own = shingles[start[i]: start[i] + size[i]]
            for j in others:
                if (component[i], component[j]) not in found:
                    common = len(np.intersect1d(own, shingles[start[j]: start[j] + size[j]], assume_unique=True))
                    if 100 * common >= percent * (size[i] + size[j] - common):
                        found.add((component[i], component[j]))
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return compare


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      percent: int = 75) -> DataFrame:
    """The id, n_shingles, component_id and kept of every document.

    Documents are linked if their sets of five-word shingles, A-Z lowered, have ``percent``
    of their union in common. A component is named for its smallest id, and that document is
    kept. Equal sets count as one until the end, however many documents have them. Null,
    empty and blank texts have no shingles and stay alone. Other columns are left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    described = cut_lineage(texts.mapInArrow(_describe, "id long, n_shingles long, name binary, buckets array<long>"))
    distinct = described.where("n_shingles > 0").groupBy("name").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets"))

    # Only sets that share a bucket, and enough shingles with any others there, can have links.
    banded = distinct.select("id", "n_shingles", F.posexplode("buckets").alias("band", "bucket"))
    met = cut_lineage(banded.join(banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket", "left_semi"))
    sets = cut_lineage(texts.join(met.select("id").distinct(), "id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>"))
    shared = _shared_shingles(sets)
    member = cut_lineage(met.join(shared, "id"))

    drawn = F.struct(F.xxhash64("id", F.col("band") % DRAWS), "id", "n_shingles", "shared")
    stars = member.groupBy("bucket").agg(F.min(F.struct("id", "n_shingles", "shared")).alias("first"), F.min(drawn).alias("drawn"))
    centre = F.explode(F.array("first", F.struct("drawn.id", "drawn.n_shingles", "drawn.shared"))).alias("centre")
    pairs = (
        member.join(stars, "bucket").select("id", "n_shingles", "shared", centre).where("id <> centre.id")
        .where(_could_link(percent, "least(shared, centre.shared)", "n_shingles", "centre.n_shingles"))
        .select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct()
    )
    groups = connected_components(_links(pairs, sets, percent), "a", "b")

    # Stars miss copies that resemble each other but no centre.
    meetings = cut_lineage(_meetings(member, groups, percent))
    buckets = distinct.select("id", "buckets").join(meetings.select("id").distinct(), "id", "left_semi")
    found = meetings.join(sets.join(buckets, "id"), "id").groupBy("bucket", "slot").applyInArrow(_compare(percent), "a long, b long")
    known = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
    groups = connected_components(known.union(found), "a", "b")
    of_set = distinct.select("name", "id").join(groups, "id", "left").select(
        "name", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return described.select("id", "n_shingles", "name").join(of_set, "name", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))
