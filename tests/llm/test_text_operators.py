"""Text operators against plain definitions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm.bpe import decode, encode, vocabulary_path
from tidewater.llm.chat_format import format_chats, parse_transcript
from tidewater.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tidewater.llm.license_scan import scan_licenses
from tidewater.llm.mixing import mix_sources, poisson_count
from tidewater.llm.near_dedup import HUBS, near_duplicates, rare_pairs, star_pairs
from tidewater.llm.quality_rules import quality_rules
from tidewater.llm.suffix_dedup import packed, remove_repeated_strings
from tidewater.llm.toxicity import ToxicityModel, fit_toxicity, match_counts, toxicity_score
from tidewater.llm.window_dedup import frozen, remove_repeated_windows, thawed

PROSE = " ".join(f"word{i % 97}x{i}" for i in range(120))
TEXTS = [
    PROSE,
    PROSE,
    PROSE.upper(),
    PROSE + " and one more",
    "other text " + PROSE[300:900],
    None,
    "",
    " \n\t ",
    "one two",
    "é" * 500,
    "ab" * 400,
    "x" + "ab" * 400,
    "a b c a b c a b c",
    "Released under the MIT License.\nReleased under the MIT License.",
]
SCHEMA = "doc_id long, text string, source string, text_key string, digest string, copies int"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with columns whose names the operators use themselves."""
    rows = [(i, t, None if i == 3 else "s", "k", "d", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_groups(docs, empty):
    members = {}
    for i, t in enumerate(TEXTS):
        members.setdefault(lower(t), []).append(i)
    for row in exact_duplicates(docs).collect():
        group = members[lower(TEXTS[row.doc_id])]
        digest = hashlib.sha256(lower(TEXTS[row.doc_id]).encode()).hexdigest()
        assert row[1:] == (max(group), len(group), row.doc_id == max(group), digest)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(members)
    assert exact_duplicates(empty).count() == 0


def test_a_shared_digest_never_merges_different_texts(docs):
    found = exact_duplicates(docs, digest=F.lit("same"))
    assert {r.doc_id: r.keep_id for r in found.collect()} == {r.doc_id: r.keep_id for r in exact_duplicates(docs).collect()}


def test_near_groups_match_all_pairs(docs, empty):
    sets = {}
    for i, t in enumerate(TEXTS):
        w = lower(t).encode().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    smallest = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    smallest[a] = min(smallest[a], smallest[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words_each=4).collect()}
    assert found == {i: (len(s), smallest[i], smallest[i] == i) for i, s in sets.items()}
    assert near_duplicates(empty).count() == 0


def test_rare_shingles_find_all_similar_pairs_and_skip_shared_passages(spark):
    shared = [f"common{i}" for i in range(100)]
    texts = {}
    for i in range(60):
        own = [f"own{i}x{k}" for k in range(60)]
        texts[2 * i] = own + shared
        texts[2 * i + 1] = own[: 60 - i % 20] + shared  # similar to the one before, up to a point
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {tuple(r) for r in rare_pairs(rows.selectExpr("doc_id", "doc_id as component"), rows, 4, 80).collect()}

    sets = {i: {tuple(t[k : k + 4]) for k in range(len(t) - 3)} for i, t in texts.items()}
    similar = {(a, b) for a in sets for b in sets if a > b and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])}
    assert len(similar) == 60
    assert similar <= found
    assert len(found) < 2 * len(similar)


def test_repeated_windows(docs, empty):
    seen, wanted = set(), {}
    for i, t in enumerate(TEXTS):
        w = (t or "").encode().split()
        keep = [True] * len(w)
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            if window in seen:
                keep[k : k + 20] = [False] * 20
            seen.add(window)
        wanted[i] = (len(w), keep.count(False), b" ".join(x for x, y in zip(w, keep) if y).decode())
    assert {r[0]: tuple(r[1:]) for r in remove_repeated_windows(docs).collect()} == wanted
    assert remove_repeated_windows(empty).count() == 0


def test_repeated_strings(docs, empty):
    data = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    starts = Counter(b[k : k + 400] for b in data.values() for k in range(len(b) - 399))
    for row in remove_repeated_strings(docs).collect():
        b = data[row.doc_id]
        gone = {j for k in range(len(b) - 399) if starts[b[k : k + 400]] > 1 for j in range(k, k + 400)}
        runs = sum(j - 1 not in gone for j in gone)
        left = bytes(c for j, c in enumerate(b) if j not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(b), len(gone), runs, left)
    assert remove_repeated_strings(empty).count() == 0


def test_text_that_repeats_at_short_steps_is_packed_once(spark):
    texts = ["-" * 1_000_000, "ab" * 100_000 + "end", "-" * 400, "xyz" * 133 + "x", "xyz" * 140 + "?" + "xyz" * 140]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes = packed(rows.withColumn("text_key", F.xxhash64("text")), 400, 8).agg(F.sum(F.length("payload"))).first()
    assert sizes[0] < 20_000
    found = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(rows).collect()}
    assert found == {0: (1_000_000, 1, b""), 1: (200_000, 1, b"end"), 2: (400, 1, b""), 3: (400, 1, b""), 4: (840, 2, b"?")}


def test_payload_of_one_string_takes_little_more_than_the_string():
    string = hashlib.shake_128(b"x").digest(400)
    columns = [pa.array([string], pa.binary()), *[pa.array([i]) for i in range(6)]]
    rows = pa.record_batch(columns, names=["string", "doc_id", "text_key", "start", "anchor", "gram", "end"])
    payload = frozen(rows)
    assert len(payload) < 1000
    back = thawed(payload)
    assert back.column(0).to_pylist() == [string] and back.columns[1:] == rows.columns[1:]


def test_base_measures_match_a_plain_count(docs):
    for row in quality_rules(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(k, k + 3)}
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        wanted = len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == wanted
        assert row.base_failed == (len(words) < 50 or 2 * len(again) > len(words))


def test_quality_measures(docs, empty):
    rows = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert len(rows) == len(TEXTS)
    assert (rows[12].n_words, rows[12].n_repeat_words, rows[12].base_failed) == (9, 9, True)
    assert rows[13].n_dup_lines == 1 and rows[0].kept and not rows[5].kept
    assert quality_rules(empty).count() == 0


def test_shared_lines_deplete_documents(spark):
    line = " ".join(f"menu{i}" for i in range(60))
    rows = spark.createDataFrame([(i, f"{line}\nown{i}", "host") for i in range(5)], "doc_id long, text string, source string")
    assert not any(r.kept for r in quality_rules(rows, max_docs_per_line=4).collect())
    assert all(r.kept for r in quality_rules(rows, max_docs_per_line=5).collect())


def test_shared_lines_leave_the_text(spark):
    rows = [(i, f"Home  {i}\n\nown {chr(97 + i)}\nhome", "host") for i in range(5)] + [(5, "home\nalone", "other"), (6, None, "host")]
    found = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_docs_per_line=4)
    texts = {r.doc_id: r.kept_text for r in found.collect()}
    assert texts == {**{i: f"\nown {chr(97 + i)}" for i in range(5)}, 5: "home\nalone", 6: ""}


def test_line_limit_follows_the_size_of_the_host(spark):
    """The same share of texts holds the line in both hosts; a third holds it in a few texts only."""
    sizes = {"small": (400, 20), "large": (4000, 200), "rare": (4000, 30)}
    texts = [(f"shared menu\nown {chr(97 + i % 26)} {i}" if i < k else f"own{i}", h) for h, (n, k) in sizes.items() for i in range(n)]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    removed = quality_rules(rows).join(rows, "doc_id").filter("text like 'shared%'").groupBy("source").agg(F.collect_set("n_removed"))
    assert {r[0]: r[1] for r in removed.collect()} == {"small": [2], "large": [2], "rare": [0]}


def test_licenses(docs, empty):
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert rows[13][1:] == (10, 2, 1, 6, "mit", "mit", 1.0)
    assert rows[5][1:] == (0, 0, None, None, "", "", 0.0)
    assert scan_licenses(empty).count() == 0


def test_licence_notices_with_words_added_or_left_out(spark):
    texts = {
        "lgpl": "under the terms of the GNU Lesser General Public License version 2.1 as published by the Free Software Foundation",
        "isc": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
        "": "The terms of the GNU project. " + "Much other text stands here. " * 3 + "A lesser general public license is free software.",
    }
    rows = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    found = scan_licenses(rows.union(rows)).orderBy("doc_id").collect()
    assert [r.labels for r in found] == [label for label in texts for _ in range(2)]


def test_poisson_counts_and_mix(spark, docs, empty):
    for mean in (0.4, 3.0, 40.0):
        got = spark.range(20000).select(poisson_count(F.lit(mean), F.col("id")).alias("k")).agg(F.avg("k"), F.variance("k")).first()
        assert got[0] == pytest.approx(mean, rel=0.05) and got[1] == pytest.approx(mean, rel=0.1)
    mixed = mix_sources(docs, {"s": 1.0, "": 3.0}, total=2000)
    shares = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert shares[None] == pytest.approx(1500, rel=0.15) and shares["s"] == pytest.approx(500, rel=0.25)
    assert mix_sources(empty).count() == 0


def test_bpe_matches_the_library(docs, empty):
    from tokenizers import Tokenizer

    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no vocabularies")
    path = vocabulary_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = [(100, "Don't <|endoftext|> ΑΣ x²½ ①\x1c\x85 é 漢字 😀!!! _a_ " + "ab!" * 300, "s", "", "", 0)]
    # Unassigned characters, and some that only newer Unicode tables hold.
    odd.append((101, "H\u0331\u208f " + " ".join(f"a{chr(c)}b!{chr(c)}" for c in (0x558, 0x58B, 0x208F, 0x1C89, 0xA7CB, 0xA7CE, 0x10D50, 0x16EA0)), "s", "", "", 0))
    rows = docs.union(docs.sparkSession.createDataFrame(odd, SCHEMA)).withColumn("ids", encode(F.col("text"), path))
    for row in rows.withColumn("back", decode(F.col("ids"), path)).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.back == library.decode(ids, skip_special_tokens=False)
    assert empty.select(encode(F.col("text"), path)).count() == 0


def test_clause_grammar():
    assert match_counts("You are an idiot.") == [0, 1, 0, 0, 0]
    assert match_counts("You are not an idiot.") == [0, 0, 0, 1, 0]
    assert match_counts("She said he is an idiot") == [0, 0, 0, 0, 1]
    assert match_counts("I will kill you") == [0, 0, 1, 0, 0]
    assert match_counts("A quiet day.") == [0] * 5
    assert match_counts("You idiot, idiot, idiot moron clown.") == [2, 1, 0, 0, 0]


def test_the_clause_decides_and_not_the_word(spark):
    """Made-up texts that all hold the same insult: aimed at someone in toxic ones, denied or reported in clean ones."""
    toxic, clean = ["you are an idiot", "they are idiots here"], ["you are not an idiot", "she said he is an idiot", "a fine day"]
    texts = [(i, f"text {i}. {(toxic if i % 2 else clean)[i // 2 % (3 - i % 2)]}.", i % 2) for i in range(300)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    insult, aimed, threat, denied, reported = model.weights
    assert 0 <= denied <= insult <= aimed <= threat and 0 <= reported <= insult
    held = spark.createDataFrame([("So he is an idiot.",), ("He is never an idiot.",), ("They wrote that he is an idiot.",)], "text string")
    assert [r[0] >= 0.5 for r in held.select(toxicity_score(F.col("text"), model)).collect()] == [True, False, False]


def test_toxicity_learns_from_labels(spark, empty):
    """Made-up stems stand for insults of another language."""
    texts = [(i, f"calm words here {i} " + (f"zzorg{'abcdefghijklmnopqrst'[i // 4 % 20]}q" if i % 4 == 0 else "fine"), int(i % 4 == 0)) for i in range(400)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    held = spark.createDataFrame([("some zzorgnew words",), ("some calm words",), (None,)], "text string")
    assert [r[0] >= 0.5 for r in held.select(toxicity_score(F.col("text"), model)).collect()] == [True, False, False]
    assert fit_toxicity(empty, empty.select("doc_id", F.lit(1).alias("toxic"))) == ToxicityModel()


def test_toxicity_learns_whole_words(spark):
    """Made-up words stand for the few insults of another language, which share no stem."""
    insults = ["zzorg", "blemk", "quvash"]
    texts = [(i, f"calm words here {i} {insults[i // 8 % 3] if i % 8 == 0 else 'fine'}", int(i % 8 == 0)) for i in range(400)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    held = spark.createDataFrame([("some Blemk words",), ("some calm words",)], "text string")
    assert [r[0] >= 0.5 for r in held.select(toxicity_score(F.col("text"), model)).collect()] == [True, False]


def test_chat_turns(spark):
    """A made-up transcript whose second answer has no marker."""
    turns = parse_transcript("User: How are you?\nAssistant: Fine.\nReally.\n### Human: And now?\n")
    assert [(t["role"], t["text"]) for t in turns] == [("user", "How are you?"), ("assistant", "Fine.\nReally."), ("user", "And now?")]
    rows = spark.createDataFrame([("[user] hi",), (None,), (" ",)], "transcript string")
    assert [r.chat for r in format_chats(rows).collect()] == ["<|user|>\nhi\n<|end|>", "", ""]


def test_buckets_propose_pairs_with_several_hubs(spark):
    # Made-up members: two buckets hold the same 50 documents.
    members = spark.range(100).selectExpr("id % 50 as doc_id", "100L as n_shingles", "id div 50 as bucket")
    pairs = [(row.a, row.b) for row in star_pairs(members, 80).collect()]
    number = {i: sum(i in pair for pair in pairs) for i in range(50)}
    assert sorted(number.values())[-HUBS:] == [49] * HUBS and HUBS > 1
    assert all(a > b for a, b in pairs) and len(pairs) == len(set(pairs)) <= HUBS * 49
