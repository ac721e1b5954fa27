"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import cut_lineage, word_count


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: float) -> DataFrame:
    """Source and its size -> the words the mix shall take from it.

    Sources in code-point order, null last, take ``weights`` in turn and divide
    ``share`` times all words. A source gives at most ``most_copies`` times its size;
    what it can't give goes to the others by weight. So each target is the lesser of
    its cap and weight x level, with one level that makes the targets add up. Sources
    whose cap per weight lies below the level are full; sorted by that ratio, the level
    is read off from running sums.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy("source")
    by_ratio = Window.orderBy("_ratio", "source")
    ranked = (
        sizes.withColumn("_turn", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                            (F.col("_turn") % len(weights) + 1).cast("int")))
        .withColumn("_cap", most_copies * F.col("source_size"))
        .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
    )
    full = F.coalesce(F.sum("_cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - full) / open_weight
    return (
        ranked.withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(everything))
        .select("source", "source_size",
                F.coalesce(F.least("_cap", F.col("_weight") * F.col("_level")), F.col("_cap")).alias("target"))
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_copies: float = 2,
                seed: int = 1) -> DataFrame:
    """How many copies of each document the mix takes.

    Every document of a source expects target / size copies. Documents are lined up by
    size within their source, expected copies are summed along the line from one random
    offset, and a document is emitted once per whole number its sum passes. Since
    neighbours are alike in size, the words taken stay close to the target.

    The line is cut into chunks (size class, then hash of the id), so no task holds a whole
    source: a chunk's start is the sum over the chunks before it. Chunks grow with the root
    of the source's rows. A null text has size 0; a null source is a source; repeated rows
    count one by one. Returns the id, source, size, source_size, target, copies, taken.
    """
    source = F.struct(F.col(source_col).isNull().alias("unknown"),
                      F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("name"))
    sizes = cut_lineage(docs.select(
        F.col(id_col).alias("id"), source.alias("source"), word_count(F.col(text_col)).alias("size"),
    ).withColumn("size_class", F.floor(8 * F.log2(F.col("size") + 1)).cast("int")))

    classes = sizes.groupBy("source", "size_class").agg(F.count("*").alias("_rows"), F.sum("size").alias("_words"))
    targets = source_targets(classes.groupBy("source").agg(F.sum("_words").alias("source_size")),
                             weights, share, most_copies)
    in_source = Window.partitionBy("source")
    parts = classes.select(
        "source", "size_class",
        F.ceil(F.col("_rows") / F.greatest(F.lit(100.0), F.sqrt(F.sum("_rows").over(in_source)))).alias("_parts"))

    chunk = ["source", "size_class", "part"]
    dealt = sizes.join(parts, ["source", "size_class"]).withColumn(
        "part", F.pmod(F.xxhash64("id", F.lit(seed)), F.col("_parts"))).drop("_parts")
    starts = dealt.groupBy(*chunk).agg(F.count("*").alias("_rows")).select(
        *chunk, (F.sum("_rows").over(in_source.orderBy("size_class", "part")) - F.col("_rows")).alias("_start"))
    dealt = dealt.repartition(*chunk)  # else the join's coarser partitions serve, which hold all parts of a class
    place = F.row_number().over(Window.partitionBy(*chunk).orderBy("size", "id"))
    placed = dealt.withColumn("_place", place).join(starts, chunk).join(targets, "source")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)

    def passed(place: Column) -> Column:
        return F.floor(rate * place + offset)

    rank = F.col("_start") + F.col("_place")
    return placed.withColumn("copies", passed(rank) - passed(rank - 1)).select(
        F.col("id").alias(id_col), F.when(~F.col("source.unknown"), F.col("source.name")).alias("source"),
        "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
