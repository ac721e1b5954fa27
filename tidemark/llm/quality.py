"""Quality rules as a short-circuit cascade.

Each rule measures something in a text and rejects beyond a limit. On a sample from all parts
of the table, the cascade times every rule and counts what it rejects, then asks the rules with the most
rejections per second first; a document that one rule rejects is not measured by the
next. The order changes the cost, never the result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import BLANKS, cut_lineage, word_count, words_of

SYMBOLS = "#*$%&|<>"
#: What decoders put for bytes they can't read, and control characters that no text holds.
UNDECODED = "\ufffd\x00\x01\x02\x03\x04\x05\x06\x07\x08"


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _simple(expression: Callable[[Column], Column]) -> Callable[[DataFrame, str, str, Column], DataFrame]:
    def measure(df: DataFrame, text: str, name: str, live: Column) -> DataFrame:
        return df.withColumn(name, F.when(live, expression(F.coalesce(F.col(text), F.lit(""))).cast("long")))
    return measure


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return F.size(lines) - F.size(F.array_distinct(lines))


def repeated_words(df: DataFrame, text: str, name: str, live: Column, window: int = 8) -> DataFrame:
    """Words inside word windows that occur at least twice in the text, the first included.

    Windows are compared as 64-bit hashes, built by doubling, so ``window`` is a power of two.
    Texts whose windows all differ stop there. In the others, windows are sorted with
    their positions, equal neighbours give the repeated positions, and these are summed
    up as covered words.
    """
    def pairs(array: str, step: int, combine: Callable[[Column, Column], Column]) -> Column:
        rest = F.greatest(F.size(array) - step, F.lit(0))
        return F.zip_with(F.slice(array, 1, rest), F.slice(array, step + 1, rest), combine)

    h = "windows"
    df = df.withColumn(h, F.when(live, words_of(F.col(text))))
    df = df.withColumn(h, F.transform(h, lambda w: F.xxhash64(w)))
    step = 1
    while step < window:
        df = df.withColumn(h, pairs(h, step, lambda a, b: F.xxhash64(a, b)))
        step *= 2
    df = df.withColumn(h, F.when(F.size(F.array_distinct(h)) < F.size(h), F.col(h)))
    df = df.withColumn(h, F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))))
    df = df.withColumn(h, pairs(h, 1, lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i))))
    df = df.withColumn(h, F.array_sort(F.array_distinct(F.flatten(F.filter(h, lambda p: p.isNotNull())))))
    df = df.withColumn(h, pairs(h, 1, lambda a, b: F.least(b - a, F.lit(window))))
    covered = F.aggregate(h, F.lit(window).cast("long"), lambda total, n: total + n)
    return df.withColumn(name, F.when(live, F.coalesce(covered, F.lit(0)).cast("long"))).drop(h)


@dataclass(frozen=True)
class Rule:
    """``measure`` adds column ``name`` where a row is live; ``rejects`` judges it beside ``n_words``."""

    name: str
    measure: Callable[[DataFrame, str, str, Column], DataFrame]
    rejects: Column | None = None


def default_rules() -> list[Rule]:
    words = F.col("n_words")
    return [
        Rule("word_chars", _simple(lambda t: _without(t, BLANKS)),
             (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 20 * words)),
        Rule("n_symbols", _simple(lambda t: F.length(t) - _without(t, SYMBOLS)), 5 * F.col("n_symbols") > words),
        Rule("n_dup_lines", _simple(_repeated_lines), 8 * F.col("n_dup_lines") > words),
        Rule("n_repeat_words", repeated_words, 100 * F.col("n_repeat_words") > 30 * words),
        Rule("n_digits", _simple(lambda t: F.length(t) - _without(t, "0123456789")), F.col("n_digits") > 4 * words),
        Rule("n_undecoded", _simple(lambda t: F.length(t) - _without(t, UNDECODED)), 20 * F.col("n_undecoded") > words),
    ]


def cheapest_first(docs: DataFrame, text: str, rules: list[Rule], sample_rows: int) -> list[Rule]:
    """Order rules by rejections per second on about ``sample_rows`` documents.

    A rule's time is the faster of two runs, less that of a run without any rule.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select(F.col(text).alias("text")).sample(share, seed=7)
    rows = cut_lineage(sample.withColumn("n_words", word_count(F.col("text"))))

    def timed(measured: DataFrame, rejects: Column) -> tuple[float, int]:
        runs = []
        for _ in range(2):
            began = time.perf_counter()
            rejected = measured.agg(F.count_if(rejects)).first()[0]
            runs.append(time.perf_counter() - began)
        return min(runs), rejected

    idle, _ = timed(rows, F.length("text") < 0)
    gain = {}
    for rule in rules:
        seconds, rejected = timed(rule.measure(rows, "text", rule.name, F.lit(True)), rule.rejects)
        gain[rule.name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def judge_quality(docs: DataFrame, text_col: str = "text", rules: list[Rule] | None = None, min_words: int = 20,
                  sample_rows: int = 2000, complete: Collection[str] = ()) -> DataFrame:
    """Add ``n_words``, the measures of the rules named in ``complete``, and ``rejected``, false for documents to keep.

    Documents of fewer than ``min_words`` words go first. Other rules than the named ones measure only
    documents that no rule has rejected yet, and their measures are left out. Null texts
    have no words. Every row, repeated or not, is judged by itself; other columns pass
    through, but for those with the names above, which are replaced.
    """
    rules = default_rules() if rules is None else rules
    added = ["n_words", *(rule.name for rule in rules if rule.name in complete)]
    passed = [c for c in docs.columns if c not in (*added, "rejected")]
    df = docs.select(F.struct(*passed).alias("row"), F.col(text_col).alias("text"), word_count(F.col(text_col)).alias("n_words"))
    df = df.withColumn("rejected", F.col("n_words") < min_words)
    for rule in cheapest_first(docs, text_col, rules, sample_rows):
        df = rule.measure(df, "text", rule.name, F.lit(True) if rule.name in complete else ~F.col("rejected"))
        df = df.withColumn("rejected", F.col("rejected") | F.coalesce(rule.rejects, F.lit(False)))
    # A filter on an exploded column stays above the measures; pushed below, it would repeat them many times over.
    return df.select("row.*", *added, F.explode(F.array("rejected")).alias("rejected"))
