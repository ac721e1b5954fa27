"""Formatting conversations and the trie of their prefixes. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm.chat_format import conversation_digests, format_conversations, formatted_text, learned_text, read_turns
from tidemark.llm.prefix_trie import conversation_turns, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, pieces string, side int"


@pytest.fixture(scope="module")
def rows():
    """Conversations that share beginnings, with nulls, ties, long ones and texts made of control strings."""
    draw = random.Random(8)
    marks = ["<turn>", "</turn>", "<text>", "\\", "\n", "\\<text>", "assistant", "é🙂", ""]
    text = lambda: "".join(draw.choices(marks, k=draw.randint(0, 6)))
    shared = [(draw.choice(["user", "assistant"]), text()) for _ in range(60)]
    out = []
    for conv in range(80):
        same = draw.choice([0, 1, 3, 17, 40, 60]) if conv < 60 else 60
        turns = shared[:same] + [(draw.choice(["user", "assistant", "system"]), text()) for _ in range(draw.randint(0, 2) if conv < 60 else 0)]
        out += [(conv, i, role, said, "x", 0) for i, (role, said) in enumerate(turns)]
    out += [(100, None, None, "first", "x", 0), (100, 1, "user", None, "x", 0), (100, 1, "user", None, "x", 0), (None, 3, "user", "no id", "x", 0),
            (101, 0, "assistant", "word " * 50_000, "x", 0), (102, 0, "<turn>\\", "\n</turn>\n", "x", 0)]
    return out


def conversations(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [(role, text) for *_, role, text in sorted(said)] for conv, said in turns.items()}


def test_formatted_conversations_read_back_exactly(spark, rows):
    made = format_conversations(spark.createDataFrame(rows, SCHEMA)).select(
        "conv_id", formatted_text(F.col("pieces")).alias("formatted"), learned_text(F.col("pieces")).alias("learned"))
    got = {r.conv_id: r for r in made.withColumn("turns", read_turns(F.col("formatted"))).collect()}
    want = conversations(rows)
    assert got.keys() == want.keys()
    for conv, turns in want.items():
        assert [tuple(turn) for turn in got[conv].turns] == turns
        assert got[conv].learned == "".join(text for role, text in turns if role == "assistant")
        blocks = 1 + sum(a[0] != b[0] for a, b in zip(turns, turns[1:], strict=False))
        assert len([line for line in got[conv].formatted.split("\n") if line == "</turn>"]) == blocks


def test_conversation_digests_describe_turns_and_learned_text(spark):
    rows = [(7, 1, "assistant", "Hi", "x", 0), (7, 0, "user", "</turn>", "x", 0)]
    got = conversation_digests(spark.createDataFrame(rows, SCHEMA)).first()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    formatted = "<turn>user\n<text>\\</turn>\n</turn>\n<turn>assistant\n<text>Hi\n</turn>\n"
    assert tuple(got) == (7, 2, digest("user\n</turn>\nassistant\nHi\n"), 2, digest("Hi"), len(formatted))


def trie(convs):
    """All nodes, worked out from every prefix of every conversation."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in convs:
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, nodes = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[child] for child in below) or 1
        saved[path] = sum(saved[child] for child in below) + ((len(members[path]) - 1) * len(path[-1][1]) if path else 0)
        ids = ",".join(map(str, sorted(ends[path])))
        nodes.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
                      leaves[path], saved[path], hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(nodes, key=str)


def test_prefix_nodes_equal_brute_force_in_one_shard_and_in_many(spark, rows):
    want = conversations([row for row in rows if row[0] is not None])
    # A conversation without turns, and a text that very many share, dealt to several shards.
    turns = conversation_turns(spark.createDataFrame(rows, SCHEMA).where("conv_id is not null"))
    one = turns.where("conv_id = 70").select("turns")
    bare = spark.range(200, 203).crossJoin(one.select(F.slice("turns", 1, 0)))
    many = spark.range(1000, 1301).crossJoin(one)
    convs = [*want.items(), *((conv, []) for conv in range(200, 203)), *((conv, want[70]) for conv in range(1000, 1301))]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        for coalesce in ("true", "false"):
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
            got = prefix_nodes(turns.union(bare).union(many))
            assert sorted(map(tuple, got.collect()), key=str) == trie(convs)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_no_conversations_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_digests(empty).collect() == []
    assert prefix_nodes(conversation_turns(empty)).collect() == []
