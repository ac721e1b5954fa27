"""Language-model scores from probabilistic suffix trees over words and their spelling.

Words are scored in the longest kept context of the words before them; see
:mod:`tidemark.llm.word_contexts`. Below that tree's root stands the probability of a word
without any context. A word that occurs clearly more often than its spelling explains has it
from its own count less a discount, and what these words leave goes to all others by their
spelling. That doesn't depend on where a word stands, so each distinct word is spelled once,
in the table of word counts.

Spelling has a suffix tree over bytes. A state is a context: the last bytes before a symbol,
back to the start of the word at most. A longer context is kept only where its next-symbol
distribution diverges from that of the shorter one by enough evidence, and a distribution is
smoothed with the shorter one's.

Each language has contexts, spelling and word counts of its own. A text's score is that of the mixture:
the probability of the text summed over languages, each weighed by its share of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import cut_lineage
from tidemark.llm.word_contexts import EDGE, learn_contexts, places
from tidemark.llm.word_hashes import hash_words, texts_of_words

#: Bytes of the longest context, the space before the word included.
DEPTH = 6
#: Share of all symbols that a context precedes at least; so there are at most DEPTH / LEAST_SHARE states.
LEAST_SHARE = 5e-5
#: Nats of evidence per next symbol that a longer context has to bring.
EVIDENCE = 3.0
#: Weight of the shorter context's distribution, in occurrences.
SMOOTHING = 2.0
#: Taken from each kept word's count.
DISCOUNT = 0.5
#: Share of all tokens from which a word's scores are sent to every task; so these are at most a million.
FREQUENT = 1e-6
#: Share of training documents from which a language has its own tree; all others share one.
LANGUAGE_SHARE = 0.01
#: Stands for the end of a text where words are expected.
END = "\n"


def symbols_of(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the words, each closed by a space; how far each stands from the space before; its word."""
    data = np.frombuffer((" " + " ".join(words) + " ").encode(), np.uint8)
    spaces = np.flatnonzero(data == 32)
    gaps = np.diff(spaces)
    age = np.arange(1, len(data)) - np.repeat(spaces[:-1], gaps)
    word = np.repeat(np.arange(len(gaps)), gaps)
    return data, age, word


def contexts(data: np.ndarray, length: int) -> np.ndarray:
    """For each byte but the first, the ``length`` bytes before it as one number, marked with the length."""
    out = np.zeros(len(data) - 1, np.int64)
    for back in range(length, 0, -1):
        out <<= 8
        out[back - 1:] |= data[: len(data) - back]
    return out | length << 48


def count_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(context, symbol) of every length, as one number, with its count; from words and their counts."""
    for batch in batches:
        words, counts = batch.column(0).to_pylist(), batch.column(1).to_numpy()
        if not words:
            continue
        data, age, word = symbols_of(words)
        after_end = (age == 2) & (data[:-1] == 10)
        grams, weights = [], []
        for length in range(DEPTH + 1):
            known = (age >= length) & ~after_end
            grams.append((contexts(data, length)[known] << 8) | data[1:][known])
            weights.append(counts[word[known]])
        gram, place = np.unique(np.concatenate(grams), return_inverse=True)
        total = np.bincount(place, np.concatenate(weights)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(total)], names=["gram", "n"])


@dataclass
class SuffixTree:
    """``states`` are contexts in order; ``scores`` the log10 probability of each byte there."""

    states: np.ndarray
    scores: np.ndarray

    def score(self, words: list[str]) -> np.ndarray:
        """log10 probability of each word with its closing space."""
        if not words:
            return np.zeros(0)
        data, age, word = symbols_of(words)
        state = np.full(len(age), -1)
        for length in range(DEPTH, -1, -1):
            open_ = np.flatnonzero((state < 0) & (age >= length))
            asked = contexts(data, length)[open_]
            at = np.minimum(np.searchsorted(self.states, asked), len(self.states) - 1)
            hit = self.states[at] == asked
            state[open_[hit]] = at[hit]
        each = self.scores[state, data[1:]].astype(float)
        each[(age == 2) & (data[:-1] == 10)] = 0  # nothing follows the end
        return np.bincount(word, each, len(words))


def grow_tree(found: list[tuple[int, list[tuple[int, int]]]]) -> SuffixTree:
    """Build the tree from contexts and their (symbol, count) pairs."""
    kept: dict[int, np.ndarray] = {}
    for context, pairs in sorted(found):
        symbols, counts = np.array(pairs).T
        total, length = counts.sum(), context >> 48
        shorter, at = np.full(256, 1 / 256), context
        while length:
            length -= 1
            at = (at & ((1 << 8 * length) - 1)) | length << 48
            if at in kept:
                shorter = kept[at]
                break
        own = SMOOTHING * shorter
        own[symbols] += counts
        own /= total + SMOOTHING
        gain = (counts * np.log(counts / total / shorter[symbols])).sum()
        if context == 0 or gain >= EVIDENCE * len(symbols):
            kept[context] = own
    if not kept:
        kept[0] = np.full(256, 1 / 256)
    states = np.array(sorted(kept), np.int64)
    return SuffixTree(states, np.log10(np.stack([kept[s] for s in states.tolist()])).astype(np.float32))


def count_words(texts: DataFrame, parts: int) -> DataFrame:
    """Each word, A-Z lowered, with its count in every part of the texts: n0, n1 and so on.

    Texts of part -1 give their words and count nothing. Ends of texts count as a word.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pc.unique(batch.column(2)).to_pylist():
                text = pc.ascii_lower(batch.column(1).filter(pc.equal(batch.column(2), part)))
                found = pc.value_counts(pc.list_flatten(pc.ascii_split_whitespace(text)))
                word = pa.concat_arrays([found.field(0), pa.array([END])])
                n = pa.concat_arrays([found.field(1), pa.array([len(text)], pa.int64())])
                some = pc.not_equal(pc.binary_length(word), 0)
                word, n = word.filter(some), n.filter(some)
                yield pa.RecordBatch.from_arrays([word, pa.array(np.full(len(word), part)), n], names=["word", "part", "n"])

    return texts.mapInArrow(counted, "word string, part long, n long").groupBy("word").agg(
        *(F.coalesce(F.sum(F.when(F.col("part") == k, F.col("n"))), F.lit(0)).alias(f"n{k}") for k in range(parts)))


def learn_tree(words: DataFrame, count: str) -> SuffixTree:
    """The suffix tree of the words with the counts in column ``count``."""
    grams = words.where(F.col(count) > 0).select("word", count).mapInArrow(count_symbols, "gram long, n long")
    grams = grams.groupBy("gram").agg(F.sum("n").alias("n"))
    found = cut_lineage(grams.groupBy(F.shiftright("gram", 8).alias("context")).agg(
        F.sum("n").alias("total"), F.collect_list(F.struct((F.col("gram") % 256).alias("symbol"), "n")).alias("next")))
    symbols = found.where("context = 0").select("total").first()
    common = found.where(F.col("total") >= LEAST_SHARE * (symbols[0] if symbols else 0)).collect()
    return grow_tree([(row.context, [tuple(pair) for pair in row.next]) for row in common])


def score_words(words: DataFrame, parts: int) -> tuple[DataFrame, int]:
    """(key, n, base, n0, n1 ..., m0, m1 ...) for every word, and the number of training tokens.

    ``key`` is the word's hash, 0 for the end of a text; ``base`` the log10 probability by
    counts alone; n0 and so on are the languages' counts, m0 and so on the log10 probabilities
    by their models, without a context.
    """
    n = sum((F.col(f"n{k}") for k in range(parts)), F.lit(0))
    *sizes, distinct = words.agg(*(F.coalesce(F.sum(f"n{k}"), F.lit(0)) for k in range(parts)), F.count_if(n > 0)).first()
    tokens = sum(sizes)
    trees = words.sparkSession.sparkContext.broadcast([learn_tree(words, f"n{k}") for k in range(parts)])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = batch.column(0).to_pylist()
            data = np.frombuffer(" ".join(w for w in word if w != END).encode(), np.uint8)
            key = hash_words(data, np.zeros(1, np.int64))[0].astype(np.int64) if len(data) else np.zeros(0, np.int64)
            if END in word:
                key = np.insert(key, word.index(END), 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), *batch.columns[1:], *(pa.array(tree.score(word)) for tree in trees.value)],
                names=["key", *(f"n{k}" for k in range(parts)), *(f"s{k}" for k in range(parts))])

    columns = [f"n{k} long" for k in range(parts)] + [f"s{k} double" for k in range(parts)]
    spelled = cut_lineage(words.mapInArrow(spell, ", ".join(["key long", *columns])))
    keep, own, shares = [], [], []
    for k, size in enumerate(sizes):
        count, expected = F.col(f"n{k}"), F.pow(F.lit(10.0), F.col(f"s{k}"))
        own.append((count - DISCOUNT) / max(size, 1))
        keep.append((count > 0) & (count * F.ln(count / (expected * max(size, 1))) >= EVIDENCE))
        shares += [F.sum(F.when(keep[k], own[k])), F.sum(F.when(keep[k], expected))]
    shares = spelled.agg(*shares).first()
    models = []
    for k in range(parts):
        rest = (1 - (shares[2 * k] or 0)) / max(1 - (shares[2 * k + 1] or 0), 1e-9)
        models.append(F.when(keep[k], F.log10(own[k])).otherwise(
            F.col(f"s{k}") + F.log10(F.lit(max(rest, 1e-9)))).alias(f"m{k}"))
    base = F.log10((n + 0.1) / F.lit(tokens + 0.1 * (distinct + 1)))
    return spelled.select("key", n.alias("n"), base.alias("base"), *(f"n{k}" for k in range(parts)), *models), tokens


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                language_col: str | None = "lang") -> DataFrame:
    """Score every text by a model of the documents whose crc32(id as text) mod 10 is not 0.

    Tokens are the words with A-Z lowered and one end. ``base_score`` is the log10
    probability by smoothed word counts alone, ``score`` that of the mixture of suffix
    trees. Also returns held_out, n_tokens, n_known (seen in training) and train_tokens. A
    null text is empty, a null language one of the rare ones; ids shall be unique; other
    columns are left out.

    Counts come from all training texts. Scores of frequent words are sent to every task,
    in number at most 1 / ``FREQUENT``, and so is the tree of contexts; occurrences of all
    other words are joined.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % 10 == 0
    language = F.coalesce(F.col(language_col).cast("string") if language_col else F.lit(""), F.lit(""))
    learned = docs.where(~held_out).groupBy(language.alias("language")).agg(F.count("*").alias("n"))
    total = learned.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    large = learned.where(F.col("n") >= LANGUAGE_SHARE * total).orderBy("language").collect()
    weights = [row.n / total for row in large]
    if 1 - sum(weights) > 1e-12:
        weights.append(1 - sum(weights))
    parts = len(weights)
    part = F.lit(parts - 1)
    for k, row in enumerate(large):
        part = F.when(language == row.language, F.lit(k)).otherwise(part)
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), held_out.alias("held_out"),
        F.when(held_out, F.lit(-1)).otherwise(part).cast("long").alias("part"))

    table, tokens = score_words(cut_lineage(count_words(texts.select("id", "text", "part"), parts)), parts)
    often = table.where((F.col("n") >= FREQUENT * tokens) & (F.col("n") > 0) | (F.col("key") == 0)).toPandas()
    often = often.sort_values("key")
    tree = learn_contexts(texts.where("part >= 0"), often, parts, tokens)
    names = ["base", *(f"m{k}" for k in range(parts))]
    frequent = spark.sparkContext.broadcast(
        (often["key"].to_numpy(), often[names].to_numpy(), (often["n"] > 0).to_numpy().astype(np.int64),
         places(tree.words, often["key"].to_numpy()), tree))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each rarer word of a text; its first row also carries the sums over the others and over all contexts."""
        keys, scores, seen, numbers, tree = frequent.value
        for batch in batches:
            row, key, tokens, known, sums = [], [], [], [], []
            for i, own in texts_of_words(batch.column(1), lower=True):
                own = np.concatenate([EDGE, own.view(np.int64), EDGE])
                at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                hit = keys[at] == own
                gained = tree.gains(np.where(hit, numbers[at], 0)).sum(axis=0)
                own, at, hit = own[1:], at[1:], hit[1:]  # the start is no token
                rare = own[~hit]
                if not len(rare):
                    rare = np.array([i + 1])  # meets no word, and so carries the sums alone
                row.append(np.full(len(rare), i))
                key.append(rare)
                rest = [None] * (len(rare) - 1)
                tokens += [len(own), *rest]
                known += [int(seen[at[hit]].sum()), *rest]
                sums += [(scores[at[hit]].sum(axis=0) + np.append(0, gained)).tolist(), *rest]
            rows = pa.array(np.concatenate(row) if row else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(2).take(rows),
                 pa.array(np.concatenate(key) if key else np.zeros(0, np.int64)), pa.array(tokens, pa.int64()),
                 pa.array(known, pa.int64()), pa.array(sums, pa.list_(pa.float64()))],
                names=["id", "held_out", "key", "tokens", "known", "sums"])

    kind = texts.schema["id"].dataType.simpleString()
    joined = texts.select("id", "text", "held_out").mapInArrow(
        occurrences, f"id {kind}, held_out boolean, key long, tokens long, known long, sums array<double>").join(table, "key", "left")

    def summed(k: int) -> Column:
        return F.coalesce(F.sum(names[k]), F.lit(0.0)) + F.sum(F.get("sums", F.lit(k)))

    scored = joined.groupBy("id", "held_out").agg(
        F.sum("tokens").alias("n_tokens"), (F.sum("known") + F.count_if(F.col("n") > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), summed(0).alias("base_score"),
        F.array(*(summed(k + 1) + float(np.log10(weights[k])) for k in range(parts))).alias("by_language"))
    best = F.array_max("by_language")
    mixture = best + F.log10(F.aggregate("by_language", F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - best)))
    return scored.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", "train_tokens", "base_score",
                         mixture.alias("score"))
