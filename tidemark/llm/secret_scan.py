"""Secrets in text: fixed patterns, and values in credential contexts that are hard to guess.

A value after a word like "password" may be a secret or just prose. Its guess cost tells:
the least number of guesses, as a power of ten, over all ways to read the value as a
sequence of common words, dates, repeats, keyboard walks and brute-force spans. Words are
ranked by the number of documents of the corpus that hold them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import cut_lineage

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: A value that text calls a credential, with or without quotes; in quotes it may hold spaces.
CONTEXT = re.compile(
    r"""(?ai:pass(?:word|wd|phrase|code)|pwd|secret|token|credential|api[_\x20-]?key|(?:access|private|auth)[_\x20-]key)"""
    r"""["']?\x20{0,3}(?:[:=]|=>|\x20is\x20)\x20{0,3}(?:"([^"\r\n]{6,})"|'([^'\r\n]{6,})'|([^\s"',;<>(){}]{6,}))""")

#: Kinds of spans, in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "value")

#: Words people put in passwords and writers put after "password:", most common first.
COMMON_WORDS = (
    "password", "admin", "welcome", "login", "user", "test", "secret", "token", "default", "example", "changeme",
    "letmein", "master", "root", "guest", "hello", "dragon", "monkey", "sunshine", "princess", "football", "baseball",
    "shadow", "superman", "summer", "winter", "spring", "autumn", "love", "pass", "required", "optional", "string",
    "value", "null", "none", "true", "false", "your", "here", "new", "old", "reset", "change", "forgot", "must",
    "invalid", "expired", "secure", "server", "system", "company", "january", "february", "march", "april", "june",
    "july", "august", "september", "october", "november", "december", "monday", "friday", "sunday",
)
RANK = {word: i for i, word in enumerate(COMMON_WORDS, 1)}
LONGEST_WORD = 24
#: Most words taken from a corpus, about 5 MB in each Python process, and the documents that have to hold one.
CORPUS_WORDS, LEAST_DOCS = 50_000, 5
#: Levels of document counts from one count to its double.
LEVELS = 32
#: Words that sentences need and passphrases don't.
FUNCTION_WORDS = frozenset(
    "a an and are as at be been but by can cannot do does for from has have if in is it may must no not of on or please "
    "should that the this to was were when will with you your".split())

#: Rows of a keyboard, and the alphabet; neighbours in a row make a walk.
ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
STEPS = {pair for row in ROWS for a, b in zip(row, row[1:], strict=False) for pair in (a + b, b + a)}

DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?")

#: Guesses per character that fits no pattern, if the value looks like a word or number, and for the place where one pattern ends.
BRUTE_FORCE, BOUNDARY = math.log10(10), math.log10(2)
#: Cost per character from which a short value is hard to guess for its length.
LEAST_PER_CHARACTER = 1.5
INNER_CAPITAL = re.compile(r"[a-z0-9][A-Z]|[A-Z]{2}[a-z]")
SYMBOL = re.compile(r"[#$%^&*+=~|\\<>{}\[\]()@!?](?=.)")


def character_cost(value: str) -> float:
    """Power of ten of the guesses for one character, by the classes that ``value`` mixes.

    Capitals at the start and punctuation of prose are no class of their own.
    """
    digits, letters = any(c.isdigit() for c in value), any(c.isalpha() for c in value)
    capitals, symbols = bool(INNER_CAPITAL.search(value)), bool(SYMBOL.search(value))
    if digits * letters + capitals + symbols == 0:
        return BRUTE_FORCE
    return math.log10(10 * digits + 26 * letters + 26 * capitals + 33 * symbols)


def guess_cost(value: str, ranks: dict[str, int] = RANK) -> float:
    """Power of ten of the guesses that ``value`` needs, by its cheapest segmentation.

    Works in time linear in the length: a word or date is short, and of repeats and
    walks only the longest from each start counts.
    """
    text, n = value.lower(), len(value)
    if len(text) != n:  # a character whose lower case is longer
        text = value
    same, walk = [1] * n, [1] * n
    for i in range(n - 2, -1, -1):
        if text[i] == text[i + 1]:
            same[i] = same[i + 1] + 1
        if text[i:i + 2] in STEPS:
            walk[i] = walk[i + 1] + 1
    best = [0.0] + [math.inf] * n
    brute_force = character_cost(value)

    def reach(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    for i in range(n):
        reach(i + 1, best[i] + (BOUNDARY if text[i] == " " else brute_force))
        start = best[i] + BOUNDARY
        if same[i] >= 3:
            reach(i + same[i], start + brute_force + math.log10(same[i]))
        if walk[i] >= 3:
            reach(i + walk[i], start + math.log10(len(STEPS)) + math.log10(walk[i]))
        if date := DATE.match(text, i):
            reach(date.end(), start + math.log10(100 * 12 ** (len(date[0]) > 4) * 31 ** (len(date[0]) > 7)))
        for j in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            if rank := ranks.get(text[i:j]):
                reach(j, start + math.log10(rank) + math.log10(2) * (value[i:j] != text[i:j]))
    return best[n]


def hard_to_guess(value: str, least_cost: float, ranks: dict[str, int]) -> bool:
    """Whether ``value`` costs ``least_cost``, or if short, much for its length; sentences never do."""
    if " " in value and not FUNCTION_WORDS.isdisjoint(re.findall(r"\w+", value.lower())):
        return False
    return guess_cost(value, ranks) >= min(least_cost, LEAST_PER_CHARACTER * len(value))


def prose_words(text: Column) -> Column:
    """The distinct words of a text, lower-cased, that may be prose.

    A secret can be copied as often as a common word. So words inside credential contexts count only
    if they are spelled like words: with enough vowels and no long run of consonants.
    """
    mark = "\x01"
    context = CONTEXT.pattern.replace("(?ai:", "(?i:")
    parts = F.split(F.regexp_replace(F.translate(F.lower(text), mark, " "), context, f"{mark}$0{mark}"), mark)

    def words(inside: int) -> Column:
        return F.split(F.array_join(F.filter(parts, lambda _, i: i % 2 == inside), " "), r"[^\p{L}\p{M}\p{N}]+")

    def spelled(word: Column) -> Column:
        vowels_enough = 10 * F.length(F.translate(word, "aeiouy", "")) <= 7 * F.length(word)
        return word.rlike("[^a-z]") | vowels_enough & ~word.rlike("[^aeiouy]{4}")

    return F.array_union(words(0), F.filter(words(1), spelled))


def corpus_ranks(docs: DataFrame, text_col: str = "text") -> dict[str, int]:
    """Ranks of the words that most documents hold, ``CORPUS_WORDS`` at most, and of common password words.

    Only whole words of letters count, so parts of keys don't become words. Words are taken by levels of their
    document counts, as many levels as fit.
    """
    words = docs.select(F.explode(prose_words(F.col(text_col))).alias("word"))
    counts = words.where(rf"word rlike '^\\p{{L}}{{3,{LONGEST_WORD}}}$'").groupBy("word").count().where(F.col("count") >= LEAST_DOCS)
    counts = cut_lineage(counts.withColumn("level", F.floor(F.log2("count") * LEVELS)))
    total, least = 0, math.inf
    for level, size in sorted(counts.groupBy("level").agg(F.count("*")).collect(), reverse=True):
        total += size
        if total > CORPUS_WORDS:
            break
        least = level
    top = sorted(counts.where(F.col("level") >= least).collect(), key=lambda row: (-row["count"], row.word))
    ranks = {row.word: i for i, row in enumerate(top, 1)}
    return ranks | {word: min(rank, ranks.get(word, rank)) for word, rank in RANK.items()}


def find_secrets(text: str, least_cost: float = 10.0, ranks: dict[str, int] = RANK) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, sorted; offsets in code points, end exclusive.

    A value in a credential context is added if it is hard to guess and no other span holds it.
    """
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = list(spans)
    for m in CONTEXT.finditer(text):
        start, end = m.span(m.lastindex)
        if not any(a <= start and end <= b for _, a, b in known) and hard_to_guess(text[start:end], least_cost, ranks):
            spans.append(("value", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 least_cost: float = 10.0) -> DataFrame:
    """The id of every document with ``spans``, an array of (kind, start, stop).

    Null and empty texts have no spans; repeated rows are scanned one by one; other
    columns are left out.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(corpus_ranks(docs, text_col))
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "stop"), s, strict=True)) for s in find_secrets(t.as_py() or "", least_cost, ranks.value)]
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(kind))], names=[id_col, "spans"])

    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    return texts.mapInArrow(scanned, f"`{id_col}` {texts.schema[0].dataType.simpleString()}, "
                                     "spans array<struct<kind: string, start: long, stop: long>>")


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]",
                   least_cost: float = 10.0) -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mark``; all else stays, null texts too."""
    ranks = docs.sparkSession.sparkContext.broadcast(corpus_ranks(docs, text_col))

    @F.pandas_udf("string")
    def redact(texts):
        return texts.map(lambda text: redacted(text, mark, least_cost, ranks.value), na_action="ignore")

    return docs.withColumn(text_col, redact(F.col(text_col)))


def redacted(text: str, mark: str, least_cost: float, ranks: dict[str, int] = RANK) -> str:
    parts, at = [], 0
    for _, start, end in find_secrets(text, least_cost, ranks):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
