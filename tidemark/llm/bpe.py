"""Byte-pair encoding of text, word by word, with the ids of a tokenizers file.

Corpora repeat their words, so a text is cut at spaces, each distinct piece is
encoded once per Python worker, and the pieces' results are joined. A piece is
merged by tiktoken's core, which is built from the file's own vocabulary; pieces
that hold special strings go to the tokenizers library itself.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

#: Distinct pieces a worker remembers; later ones are encoded each time they occur.
REMEMBERED_PIECES = 400_000

#: Stands for the end of a word inside the merging core. UTF-8 never holds this byte.
WORD_END = b"\xff"

#: How a byte-level vocabulary cuts text before merging.
BYTE_LEVEL = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for a lower-case vocabulary with word ends, which drops white space.
WORD_LEVEL = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def _byte_of_symbol() -> dict[str, int]:
    """The byte each printable stand-in of a byte-level vocabulary means.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    code points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """A tokenizers BPE file, ready to encode single pieces."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.has_special = re.compile("|".join(map(re.escape, self.specials)) or r"(?!)").search
        suffix = spec["model"].get("end_of_word_suffix") or ""
        byte_of = _byte_of_symbol()

        def raw(token: str) -> bytes:
            end = bool(suffix) and token.endswith(suffix)
            return bytes(byte_of[c] for c in (token[: -len(suffix)] if end else token)) + WORD_END * end

        vocab = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in self.specials}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        # Lone bytes first, then bytes that end a word, then the merges in their order.
        order = dict.fromkeys(bytes([b]) for b in range(256))
        if suffix:
            order |= dict.fromkeys(bytes([b]) + WORD_END for b in range(255))
        order |= dict.fromkeys(raw("".join(m)) for m in merges)
        self.tokens = vocab
        # Of each rank in the merging core, the id in the file.
        self.id_bytes = [vocab[t].to_bytes(4, "little") if t in vocab else b"" for t in order]
        core = tiktoken.Encoding("pieces", pat_str=r"\S+", special_tokens={},
                                 mergeable_ranks={t: i for i, t in enumerate(order)})
        self.merge = core._core_bpe.encode_single_piece


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, loaded once per Python process."""
    return Vocabulary(path)


class PieceIds(dict):
    """Piece of text without spaces -> its ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, vocab: Vocabulary):
        super().__init__()
        self.vocab = vocab

    def __missing__(self, piece: str) -> bytes:
        vocab = self.vocab
        if vocab.has_special(piece):
            out = b"".join(i.to_bytes(4, "little") for i in vocab.library.encode(piece, add_special_tokens=False).ids)
        else:
            if not piece.isascii():
                # Each character is lowered by itself, so a capital sigma never becomes a final one.
                lowered = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            else:
                lowered = piece.lower()
            if lowered.isalpha():
                ids = vocab.merge(lowered.encode() + WORD_END)
            elif lowered[:-1].isalpha() and lowered[-1] in ".,":
                ids = vocab.merge(lowered[:-1].encode() + WORD_END) + vocab.merge(lowered[-1].encode() + WORD_END)
            else:
                ids = [i for word in WORD_LEVEL.findall(lowered) for i in vocab.merge(word.encode() + WORD_END)]
            out = b"".join([vocab.id_bytes[i] for i in ids])
        if len(self) < REMEMBERED_PIECES:
            self[piece] = out
        return out


@lru_cache(maxsize=4)
def piece_ids(path: str) -> PieceIds:
    return PieceIds(vocabulary(path))
