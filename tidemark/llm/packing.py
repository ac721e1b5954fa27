"""Packing token sequences: first-fit decreasing in randomised groups of documents."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bpe import piece_ids

#: Ends every document.
END_ID = 1

PIECES = "start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                  capacity: int = 2048) -> DataFrame:
    """Tokenise every text, end it with ``END_ID`` and cut it into pieces of at most ``capacity``.

    Only a document longer than ``capacity`` is cut: into full sequences and one rest.
    ``ids_crc32`` is the checksum of the piece's ids as little-endian unsigned 32-bit
    numbers. A null text is empty and gives one piece that holds the end alone.
    """
    end, full = END_ID.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = piece_ids(tokenizer).__getitem__
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(1)):
                ids = b"".join(map(ids_of, text.as_py().split(" "))) + end
                for at in range(0, len(ids), full):
                    part = ids[at:at + full]
                    rows.append(row)
                    pieces.append((at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            columns = [pa.array(c, pa.int64()) for c in zip(*pieces, strict=True)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *columns],
                names=[id_col, "start", "length", "ids_crc32", "doc_tokens"])

    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(cut, f"`{id_col}` {texts.schema[0].dataType.simpleString()}, {PIECES}")


def first_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each piece; ``lengths`` falls.

    A tournament tree over the bins holds the largest free room below each node, so
    the first bin with enough room is found in a walk from the root to a leaf.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, groups: int, id_col: str = "doc_id", capacity: int = 2048) -> DataFrame:
    """Assign every piece a ``sequence_id`` and an ``offset`` in that sequence.

    Pieces are dealt into ``groups`` groups by a hash of their id and start, whatever
    their source, and each group is packed by itself: longest piece first, each into
    the first sequence with room. Equal lengths go by id and start, so reruns agree.
    Offsets are gapless from 0. An empty table stays empty.
    """

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", id_col, "start"], ascending=[False, True, True], kind="stable")
        bins, offsets = first_fit_decreasing(group["length"].tolist(), capacity)
        number = group["_group"].astype("int64") * (1 << 32) + bins
        return group.drop(columns="_group").assign(sequence_id=number, offset=offsets)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(id_col, "start"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(packed, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, docs_per_group: int = 1000) -> DataFrame:
    """Tokenise, cut and pack whole documents into sequences of ``capacity`` tokens."""
    groups = max(1, -(-docs.count() // docs_per_group))
    return pack(cut_documents(docs, tokenizer, id_col, text_col, capacity), groups, id_col, capacity)
