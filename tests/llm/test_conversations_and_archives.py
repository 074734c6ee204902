"""Prefix tries, web archives and token alignment against plain definitions.

All conversations, pages and texts here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from tidewater.llm.bpe import vocabulary_path
from tidewater.llm.prefix_trie import KEY, NodeTable, prefix_trie
from tidewater.llm.token_alignment import TokenizerPair, link_scores, token_groups
from tidewater.llm.warc import field, read_captures, read_records, write_captures

TURN_SCHEMA = "conv_id long, turn int, role string, text string, depth int, a long"


def plain_trie(turns, also=()):
    """Nodes by their definition, from rows of (conv_id, turn, role, text)."""
    said = defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        said[conv].append((role or "", text or ""))
    paths = {conv: tuple(said[conv]) for conv in {*said, *also}}
    members, children = defaultdict(list), defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[n] for n in below) if below else 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * size + sum(saved[n] for n in below)
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("limits", [{}, {"segment": 3, "table_rows": 20}])
def test_trie_of_branching_conversations(spark, limits):
    rng = random.Random(5)
    turns = []
    for conv in [*range(40), 50_000, 123_456]:  # ids in several ranges
        turns += [
            (conv, None if i == 0 else i, rng.choice(["user", None]), rng.choice(["yes", "né", None, ""]))
            for i in range(rng.choice([0, 1, 2, 5, 9]))
        ]
    turns += [(7, i, "user", "a long talk") for i in range(20, 60)]
    rows = [(*t, 1, 1) for t in turns] + [(None, 1, "user", "of no conversation", 1, 1)]
    everyone = spark.createDataFrame([(c,) for c in [*range(40), None]], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, TURN_SCHEMA), everyone, **limits).collect()
    assert sorted(map(tuple, found), key=str) == plain_trie(turns, range(40))


def test_trie_without_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURN_SCHEMA)).count() == 0


def test_node_table_is_minimal_and_perfect():
    keys = np.zeros(5000, KEY)
    keys["a"], keys["b"] = np.arange(5000) // 2, np.arange(5000) % 2
    table = NodeTable(keys)
    assert sorted(table.slots(keys)) == list(range(5000))
    unknown = np.array([(9999, 9)], KEY)
    assert table.slots(unknown).tolist() == [-1]


LONG = b"x" * 1200
#: A payload that holds what looks like the next record.
TRAP = LONG + b"\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 9999\r\n\r\nend"
PAGES = [
    (1, "http://a.example/b?c#d", TRAP),
    (2, None, b"\xff\xfe\r\n\r\n"),
    (3, "http://a.example\r\nForged: line", TRAP),
    (4, "http://a.example", None),
    (5, "no url", b""),
    (6, "http://b.example/", LONG),
    (7, "http://c.example/", LONG),
    (8, "http://d.example/", LONG),
    (9, "http://e.example/", b"short"),
    (10, "http://f.example/", b"short"),
    (None, "http://g.example/", b"without key"),
]
PAGE_SCHEMA = "page_id long, url string, html binary"


def test_captures_come_back_from_the_archive(spark, scratch):
    write_captures(spark.createDataFrame(PAGES, PAGE_SCHEMA), f"{scratch}/warc")
    captures = read_captures(spark, f"{scratch}/warc")
    rows = {r.key: r for r in captures.withColumn("key", field("metadata", "key").cast("long")).collect()}
    assert len(rows) == len(PAGES)
    kept = {TRAP: 3, LONG: 8}
    for key, url, payload in PAGES:
        row, payload = rows[key], payload or b""
        original = kept.get(payload, key)
        assert row.record_type == ("response" if original == key else "revisit")
        assert row.payload == (payload if original == key else None)
        assert row.refers_to == (None if original == key else rows[original].record_id)
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == "sha1:" + hashlib.sha1(payload).hexdigest()
        assert "Forged" not in row.request.split("\r\n")[1:] and (url is None) == (row.url is None)


def test_archives_of_others(spark, scratch):
    """Records compressed one by one, headers in other spellings, links in either direction."""

    def record(kind, own_id, block, *more):
        head = ["WARC/1.0", f"warc-type: {kind}", f"WARC-Record-ID:<{own_id}>", *more, f"Content-length: {len(block)}"]
        return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    os.mkdir(f"{scratch}/others")
    with open(f"{scratch}/others/x.warc.gz", "wb") as file:
        file.write(record("warcinfo", "w", b"software: none"))
        file.write(record("request", "q", b"GET / HTTP/1.1\r\n\r\n"))
        file.write(record("response", "r", b"HTTP/1.1 200 OK\r\n\r\nbody", "WARC-Concurrent-To: <q>"))
        file.write(record("metadata", "m", b"note: yes", "WARC-Concurrent-To: <r>", "WARC-Concurrent-To: <q>"))
        file.write(record("response", "alone", b"HTTP/1.1 404 Not Found\r\n\r\n"))
    assert read_records(spark, f"{scratch}/others").count() == 5
    rows = {r.record_id: r for r in read_captures(spark, f"{scratch}/others").collect()}
    assert set(rows) == {"<r>", "<alone>"}
    assert (rows["<r>"].payload, rows["<r>"].request, rows["<r>"].metadata) == (b"body", "GET / HTTP/1.1\r\n\r\n", "note: yes")
    assert (rows["<alone>"].payload, rows["<alone>"].request) == (b"", None)


def test_an_empty_archive(spark, scratch):
    write_captures(spark.createDataFrame([], PAGE_SCHEMA), f"{scratch}/none")
    assert read_captures(spark, f"{scratch}/none").count() == 0


PATHS = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
BITS = ["a", " the", " ", "  ", "\n", " \n", "é", "中", "🤖", "▁", "\t", "\x00", "<s>", "<0x41>", "'s", "12", "...", "ﬁ", "\xa0"]


def plain_alignment(pair, text):
    """Groups by their definition, from the byte lengths of whole-text encodings."""
    raw = (" " + (text or "")).encode()
    ids_a = pair.a.encode(" " + (text or ""), add_special_tokens=False).ids
    ids_b = pair.b.encode(text or "", return_type=int, num_threads=1)
    spelt = [[pair.bytes_a[i] for i in ids_a], [pair.bytes_b[i] for i in ids_b]]
    if not text or any(b"".join(s) != raw for s in spelt):
        return []
    ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelt]
    groups, done = [], 0
    for cut in sorted({*ends[0]} & {*ends[1]}):
        groups.append(tuple([i for i, e in zip(ids, side) if done < e <= cut] for ids, side in zip((ids_a, ids_b), ends)))
        done = cut
    return groups


def test_alignment_and_link_counts(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(BITS) for _ in range(rng.randint(0, 14))) for _ in range(400)]
    texts += [None, "", "same words", "same words", "na" * 3000, "one two " * 2000]
    pair = TokenizerPair(*PATHS)
    groups = [plain_alignment(pair, t) for t in texts]
    holders = defaultdict(set)
    for doc, own in enumerate(groups):
        for side_a, side_b in own:
            for a in side_a:
                for b in side_b:
                    holders[a, b].add(doc)
    best = defaultdict(int)
    for (a, _), docs in holders.items():
        best[a] = max(best[a], len(docs))
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string, block int")
    found = {r.doc_id: r for r in link_scores(token_groups(docs, *PATHS)).collect()}
    assert len(found) == len(texts)
    for doc, own in enumerate(groups):
        counts = [(len(holders[a, b]), best[a]) for side_a, side_b in own for a in side_a for b in side_b]
        spelt = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
        row = found[doc]
        assert (row.n_a, row.n_b) == tuple(sum(len(g[k]) for g in own) for k in (0, 1))
        assert (row.n_groups, row.n_links, row.groups) == (len(own), len(counts), spelt)
        assert (row.n_best, row.count_sum) == (sum(c == b for c, b in counts), sum(c for c, _ in counts))


def test_alignment_of_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert link_scores(token_groups(empty, *PATHS)).count() == 0
