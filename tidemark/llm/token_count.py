"""Token counts of whole texts under a byte-level vocabulary.

Most pre-tokens of ordinary text are vocabulary entries. ``whole_tokens`` proves
which entries the merges rebuild as one token; such a pre-token counts one without
any merging, and only the rest is merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bpe import BYTE_LEVEL, REMEMBERED_PIECES, Vocabulary, vocabulary

#: Marks a piece that can't be counted apart from the white space around it.
NOT_ALONE = -(1 << 60)


def whole_tokens(vocab: Vocabulary) -> frozenset[str]:
    """The vocabulary's strings that encode, alone, as exactly one token."""
    whole = set()
    for token in vocab.tokens:
        if len(vocab.merge(token)) == 1:
            try:
                whole.add(token.decode())
            except UnicodeDecodeError:
                continue  # part of a character; no pre-token equals it
    return frozenset(whole)


class PieceCounts(dict):
    """Text between two spaces -> tokens of that text with the space before it."""

    def __init__(self, path: str):
        super().__init__()
        self.vocab = vocabulary(path)
        self.whole = whole_tokens(self.vocab)

    def count(self, text: str) -> int:
        """Tokens of any text."""
        if self.vocab.has_special(text):
            return len(self.vocab.library.encode(text, add_special_tokens=False).ids)
        whole, merge = self.whole, self.vocab.merge
        if text in whole:
            return 1
        return sum(1 if word in whole else len(merge(word.encode())) for word in BYTE_LEVEL.findall(text))

    def __missing__(self, piece: str) -> int:
        # A space belongs to the next word only if no other white space touches it.
        alone = piece and not piece[0].isspace() and not piece[-1].isspace()
        n = self.count(" " + piece) if alone else NOT_ALONE
        if len(self) < REMEMBERED_PIECES:
            self[piece] = n
        return n

    def of_text(self, text: str) -> int:
        first, *rest = text.split(" ")
        n = sum(map(self.__getitem__, rest))
        if n < 0 or (rest and (not first or first[-1].isspace())):
            return self.count(text)
        return n + self.count(first)


@lru_cache(maxsize=4)
def piece_counts(path: str) -> PieceCounts:
    """The counts a Python worker remembers between batches."""
    return PieceCounts(path)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file. No special tokens are added;
    their strings inside a text count as the library takes them by default. A null
    text counts as empty. Repeated rows and null ids keep a row each, other columns
    are left out. Returns the id, n_bytes, n_tokens, over_limit.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = piece_counts(tokenizer).of_text
        for batch in batches:
            ids, texts = batch.columns
            n_tokens = pa.array([of_text(t.as_py()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids, pc.cast(pc.binary_length(texts), pa.int64()), n_tokens, pc.greater(n_tokens, limit)],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"])

    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(counted, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
