"""The trie against a plain one built in memory, on made-up conversations."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tabml.llm import conversations, queries

TURNS = "conv_id long, turn long, role string, text string, place string"
NONE = hashlib.sha256(b"").hexdigest()


def plain_trie(convs):
    """Nodes of {id: [(role, text), ...]} by walking all of it."""
    members, follow = defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                follow[tuple(turns[: d - 1])].add(tuple(turns[:d]))

    def below(node):
        yield node
        for child in follow.get(node, ()):
            yield from below(child)

    rows = set()
    for node, who in members.items():
        under = list(below(node))
        ends = ",".join(str(c) for c in sorted(who) if len(convs[c]) == len(node))
        rows.add((
            min(who), len(node), min(members[node[:-1]]) if node else None, len(who), len(follow.get(node, ())),
            sum(n not in follow for n in under), sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def trie(spark, rows):
    turns = spark.createDataFrame([(*row, "x") for row in rows], TURNS)
    ids = turns.where("conv_id is not null").select("conv_id").distinct()
    return {tuple(r) for r in conversations.prefix_trie(conversations.turn_marks(turns), ids).collect()}


def test_random_conversations_equal_a_plain_trie(spark):
    rng = random.Random(5)
    convs = {c: [("user", rng.choice(["", "hi", "你好", "why?"])) for _ in range(rng.randint(1, 5))] for c in range(-40, 2500, 17)}
    convs[3] = [("user", "hi")] * 300  # one much longer than the others
    rows = [(c, n, *turn) for c, turns in convs.items() for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    assert trie(spark, rows) == plain_trie(convs)


def test_nulls_repeated_rows_and_missing_ids(spark):
    rows = [(1, None, None, None), (1, 4, "user", "b"), (1, 4, "user", "b"), (2, 0, "", ""), (None, 0, "user", "a")]
    assert trie(spark, rows) == plain_trie({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")]})


def test_no_conversations(spark):
    assert trie(spark, []) == set()


def test_shared_openings(spark):
    texts = {100: "abcd", 101: "xyz", 250: "pq", 7: "r"}
    turns = spark.createDataFrame([(c, n, "", t, "x") for c, text in texts.items() for n, t in enumerate(text)], TURNS)
    ids = turns.select("conv_id").distinct()
    conv = F.col("conv_id")
    length = F.when(conv == 7, 1).when(conv == 250, 1).otherwise(2)
    marks = conversations.with_shared_openings(conversations.turn_marks(turns), ids, conv - conv % 100, length, 5)
    found = {tuple(r) for r in conversations.prefix_trie(marks, ids).collect()}
    # 250 and 7 lose a turn, since no conversation 200 or 0 exists; 7 is then empty.
    kept = {100: "abcd", 101: "abz", 250: "q", 7: ""}
    assert found == plain_trie({c: [("", t) for t in text] for c, text in kept.items()})


def test_job_over_a_stored_table(spark, small_dir):
    """The columns of the job, against the stored table rebuilt in plain Python."""
    import zlib

    turns = defaultdict(list)
    for r in spark.read.parquet(f"{small_dir}/conversations.parquet").orderBy("conv_id", "turn").collect():
        turns[r.conv_id].append((r.role, r.text))
    convs = {}
    for c, own in turns.items():
        shared = zlib.crc32(str(c).encode()) % 6
        convs[c] = turns.get(c - c % 100, [])[:shared] + own[shared:]
    found = queries.shared_conversation_openings(spark, small_dir)
    assert found.columns == [
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    ]
    assert {tuple(r) for r in found.collect()} == plain_trie(convs)
