"""The prefix trie against a plain one, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from cellforge.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long"


def made_up_conversations() -> dict[int, list[tuple[str | None, str | None]]]:
    rng = random.Random(5)
    talks: dict[int, list] = {}
    for i in range(300):
        start = rng.choice(list(talks.values()))[: rng.randrange(9)] if talks else []
        talks[i * 7 - 50] = [*start, *((rng.choice(["user", "assistant", None]), rng.choice(["hi", "", None, "ünï", "ab"])) for _ in range(rng.randrange(6)))]
    talks[5000] = talks[5001] = talks[-900] = [("user", "x")] * 700
    return talks


def plain_trie(talks: dict) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in talks.items():
        said = tuple((r or "", t or "") for r, t in turns)
        for d in range(len(said) + 1):
            members.setdefault(said[:d], []).append(conv)
    children: dict[tuple, int] = {}
    leaves, saved, nodes = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves.get(node, 0) or 1
        saved[node] = saved.get(node, 0) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        nodes[node] = nodes.get(node, 0) + 1
        if node:
            up = node[:-1]
            children[up] = children.get(up, 0) + 1
            for total in (leaves, saved, nodes):
                total[up] = total.get(up, 0) + total[node]
    own_end = lambda node: sorted(c for c in members[node] if len(talks[c]) == len(node))
    return {
        (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), children.get(node, 0), leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, own_end(node))).encode()).hexdigest(), nodes[node])
        for node in members
    }


def frames(spark, talks):
    rows = [(c, i or None, r, t, 3) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame([(c,) for c in talks], "conv_id long")


@pytest.mark.parametrize("chunk", [1 << 20, 50])
def test_trie_equals_a_plain_one(spark, chunk):
    talks = made_up_conversations()
    found = trie.conversation_trie(*frames(spark, talks), chunk=chunk).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain_trie(talks)


def test_long_conversation_over_many_partitions(spark):
    talks = {1: [("user", str(i % 7)) for i in range(5000)], 2: [("user", str(i % 7)) for i in range(4000)]}
    prefixes = {(r["conv"], r["depth"]): (r["h1"], r["h2"]) for r in trie.prefixes(
        frames(spark, talks)[0].selectExpr("conv_id conv", "turn", "xxhash64(text) t1", "xxhash64(1, text) t2", "1L size")).collect()}
    assert len(prefixes) == 9000 and len(set(prefixes.values())) == 5000
    assert all(prefixes[1, d] == prefixes[2, d] for d in range(1, 4001))


def test_no_conversations_and_null_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie.conversation_trie(none).count() == 0
    rows = spark.createDataFrame([(None, 1, "user", "x", 1), (4, None, None, None, 1)], SCHEMA)
    assert [(r["conv_id"], r["depth"], r["n_convs"]) for r in trie.conversation_trie(rows).orderBy("depth").collect()] == [(4, 0, 1), (4, 1, 1)]
