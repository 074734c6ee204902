"""Alignment of the tokens that two tokenizers cut from the same text.

Tokens are laid over the UTF-8 bytes of a space and the text.  Offsets of the
``tokenizers`` library (in characters) and spans of ``sentencepiece`` give
coarse cuts; tokens that share a character with their neighbour, such as parts
of a multibyte character and byte-fallback pieces, are placed by the bytes they
decode to.  Where tokens of both sides end, a group ends.  Tokens are linked if
they share a group.

No token of either side crosses from a word into the space that follows, so a
block of documents encodes each of its distinct words once.  How many documents
hold a link is counted per block first, and each block then looks up the links
that it holds: no task needs the table of all links.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.bpe import byte_letters
from tidewater.llm.rows import whole_text
from tidewater.llm.worker_state import kept_in_worker
from tidewater.session import new_scratch_folder

#: Characters of the documents that share a block, and of words encoded in one call.
BLOCK_CHARS = 8_000_000
CALL_CHARS = 20_000
#: Blocks after which a word is forgotten that none of them held.
REMEMBERED_BLOCKS = 2
#: A space between another character than a space and a visible one starts a word.
WORD_START = re.compile(r"(?<=[^ ]) (?=\S)")
#: How sentencepiece writes a space.
SPACE_SIGN = "▁"
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")

GROUPS_SCHEMA = (
    "doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<int>, times array<int>, block_links array<struct<link:int,a:int,b:int,docs:int>>"
)


def local_file(path: str) -> str:
    """``path`` itself, or the copy that ``SparkContext.addFile`` sent to this machine."""
    return path if os.path.exists(path) else SparkFiles.get(os.path.basename(path))


def flat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...`` with ``sizes[0]`` numbers, then the same for the next start."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def refined_ends(coarse: np.ndarray, sure: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Byte ends of tokens: ``coarse`` where ``sure``, else counted on from the last sure end."""
    at = np.arange(len(sizes))
    last = np.concatenate([[-1], np.maximum.accumulate(np.where(sure, at, -1))[:-1]])
    total = np.cumsum(sizes)
    from_last = np.where(last >= 0, coarse[last] - total[last], 0) + total
    return np.where(sure, coarse, from_last)


@dataclass
class Aligned:
    """Alignments of several words, one after another; ``*_of`` arrays hold one number per word."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    kinds: np.ndarray  # distinct links of each word: id of A times the size of vocabulary B, plus id of B
    times: np.ndarray
    kinds_of: np.ndarray
    spelt: list[bytes]  # groups as text, each with a closing semicolon

    @classmethod
    def joined(cls, parts: list[Aligned]) -> Aligned:
        arrays = [np.concatenate([getattr(p, name) for p in parts]) for name in list(cls.__annotations__)[:-1]]
        return cls(*arrays, [s for p in parts for s in p.spelt])

    def take(self, words: np.ndarray) -> Aligned:
        sizes = self.kinds_of[words]
        entry = flat_ranges((np.cumsum(self.kinds_of) - self.kinds_of)[words], sizes)
        own = [x[words] for x in (self.n_a, self.n_b, self.n_groups, self.n_links)]
        return Aligned(*own, self.kinds[entry], self.times[entry], sizes, [self.spelt[i] for i in words.tolist()])


NO_NUMBERS = np.zeros(0, np.int64)
NO_WORDS = Aligned(*[NO_NUMBERS] * 7, [])


class TokenizerPair:
    """Tokenizer A (byte-level BPE, ``tokenizers``) and tokenizer B (``sentencepiece``)."""

    def __init__(self, path_a: str, path_b: str):
        self.a = Tokenizer.from_file(local_file(path_a))
        self.a.encode_special_tokens = True
        self.a.no_padding()
        self.a.no_truncation()
        self.b = sentencepiece.SentencePieceProcessor(model_file=local_file(path_b))
        letter = {c: b for b, c in enumerate(byte_letters())}
        size_a = max(self.a.get_vocab().values()) + 1
        self.bytes_a = [b""] * size_a
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(letter[c] for c in token) if all(c in letter for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(SPACE_SIGN in piece.lstrip(SPACE_SIGN) for piece in pieces):
            raise ValueError(f"{path_b} has pieces that cross from a word into the next")
        self.size_b = len(pieces)
        self.bytes_b = [
            bytes([int(m[1], 16)]) if (m := BYTE_PIECE.fullmatch(piece)) else piece.replace(SPACE_SIGN, " ").encode()
            for piece in pieces
        ]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in x], np.int64) for x in (self.bytes_a, self.bytes_b))
        # Decimal ids by (id, is last of its side and group): the spelling of groups.
        self.spelling = [b"%d%s" % (i, end) for i in range(size_a) for end in (b",", b"|")]
        self.spelling_b = len(self.spelling)
        self.spelling += [b"%d%s" % (i, end) for i in range(self.size_b) for end in (b",", b";")]
        # Words of the last blocks: the next one needs many of them again.
        self.known: dict[str, int] = {}
        self.aligned = NO_WORDS
        self.last_used = NO_NUMBERS
        self.turn = 0

    def tokens_a(self, text: str, raw: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids and byte ends over ``text``, whose UTF-8 form is ``raw``; None if the tokens spell something else."""
        found = self.a.encode(text, add_special_tokens=False)
        ids = np.array(found.ids, np.int64)
        if b"".join([self.bytes_a[i] for i in found.ids]) != raw:
            return None
        offsets = np.array(found.offsets, np.int64).reshape(-1, 2)
        coarse = offsets[:, 1]
        if len(raw) != len(text):
            code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            width = 1 + (code > 0x7F).astype(np.int64) + (code > 0x7FF) + (code > 0xFFFF)
            coarse = np.append(0, np.cumsum(width))[coarse]
        sure = np.append(offsets[1:, 0] >= offsets[:-1, 1], True)
        return ids, refined_ends(coarse, sure, self.sizes_a[ids])

    def tokens_b(self, text: str, raw: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """The same for B, which puts a space before ``text``; ``raw`` has that space."""
        found = self.b.encode(text, return_type="offset_mapping", return_bytes=True, num_threads=1)
        if b"".join([self.bytes_b[i] for i in found["ids"]]) != raw:
            return None
        ids = np.array(found["ids"], np.int64)
        span = np.array(found["offsets"], np.int64).reshape(-1, 2)
        return ids, refined_ends(span[:, 1] + 1, span[:, 1] > span[:, 0], self.sizes_b[ids])

    def align(self, words: list[str]) -> Aligned | None:
        """Align words that a text may hold in this order; None if the tokens don't spell the text."""
        text = " ".join(words)
        raw = b" " + text.encode()
        a, b = self.tokens_a(" " + text, raw), self.tokens_b(text, raw)
        if a is None or b is None:
            return None
        (ids_a, ends_a), (ids_b, ends_b) = a, b
        cuts = np.intersect1d(ends_a, ends_b)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        sizes = np.fromiter(map(len, words) if len(raw) == len(text) + 1 else (len(w.encode()) for w in words), np.int64)
        word = np.searchsorted(np.cumsum(sizes + 1), cuts)  # the word of each group

        def per_word(values: np.ndarray) -> np.ndarray:
            return np.bincount(word, values, len(words)).astype(np.int64)

        # Repeats of an id inside a group are counted before pairs are formed.
        kind_a, times_a = np.unique(group_a * len(self.bytes_a) + ids_a, return_counts=True)
        kind_b, times_b = np.unique(group_b * self.size_b + ids_b, return_counts=True)
        group, id_a = np.divmod(kind_a, len(self.bytes_a))
        kinds_b = np.bincount(kind_b // self.size_b, minlength=len(cuts))
        partner = flat_ranges((np.cumsum(kinds_b) - kinds_b)[group], kinds_b[group])
        left = np.repeat(np.arange(len(group)), kinds_b[group])
        links = id_a[left] * self.size_b + kind_b[partner] % self.size_b

        last_a = np.append(group_a[1:] != group_a[:-1], True)
        last_b = np.append(group_b[1:] != group_b[:-1], True)
        code = np.concatenate([2 * ids_a + last_a, self.spelling_b + 2 * ids_b + last_b])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        parts = [self.spelling[i] for i in code[order].tolist()]
        ends = np.cumsum(per_word(in_a + in_b)).tolist()
        spelt = [b"".join(parts[i:j]) for i, j in zip([0, *ends], ends)]
        return Aligned(
            per_word(in_a), per_word(in_b), per_word(np.ones(len(cuts))), per_word(in_a * in_b),
            links, times_a[left] * times_b[partner], np.bincount(word[group[left]], minlength=len(words)), spelt,
        )

    def block_words(self, words: list[str]) -> np.ndarray:
        """The place in ``aligned`` of each distinct word of a block; encodes those not remembered."""
        self.turn += 1
        at = np.fromiter((self.known.get(w, -1) for w in words), np.int64, len(words))
        unknown = np.flatnonzero(at < 0)
        new = [words[i] for i in unknown.tolist()]
        at[unknown] = len(self.known) + np.arange(len(new))
        last_used = np.append(self.last_used, np.zeros(len(new), np.int64))
        last_used[at] = self.turn
        kept = last_used > self.turn - REMEMBERED_BLOCKS
        old = kept[: len(self.known)]
        remembered = [w for w, stays in zip(self.known, old.tolist()) if stays]
        self.aligned = self.aligned.take(np.flatnonzero(old))
        self.aligned = Aligned.joined([self.aligned, self.align_words(new)])
        self.known = {w: i for i, w in enumerate(remembered + new)}
        self.last_used = last_used[kept]
        return (np.cumsum(kept) - 1)[at]

    def align_words(self, words: list[str]) -> Aligned:
        """Align each word by itself; one whose tokens don't spell it gets no tokens."""
        none = np.zeros(1, np.int64)
        nothing = Aligned(none, none, none, none, NO_NUMBERS, NO_NUMBERS, none, [b""])
        found, run, size = [NO_WORDS], [], 0

        def close() -> None:
            if run:
                together = self.align(run)
                found.extend([together] if together else [self.align([w]) or nothing for w in run])
            run.clear()

        for word in words:
            # Words with white space at either end would meet their neighbours.
            if not word or word[0].isspace() or word[-1].isspace():
                close()
                run, size = [word], CALL_CHARS
            else:
                run.append(word)
                size += len(word)
            if size >= CALL_CHARS:
                close()
                size = 0
        close()
        return Aligned.joined(found)


def tokenizer_pair(path_a: str, path_b: str) -> TokenizerPair:
    """The tokenizers of this Python worker."""
    return kept_in_worker(("alignment", path_a, path_b), lambda: TokenizerPair(path_a, path_b))


def align_block(pair: TokenizerPair, doc_ids: list, texts: list[str], block: int) -> Iterator[pa.RecordBatch]:
    """Rows of GROUPS_SCHEMA for documents that share a block."""
    number: dict[str, int] = defaultdict()
    number.default_factory = number.__len__
    held = [np.fromiter(map(number.__getitem__, WORD_START.split(t) if t else ()), np.int32) for t in texts]
    place = pair.block_words(list(number))
    del number
    words = pair.aligned
    per_word = np.stack([words.n_a, words.n_b, words.n_groups, words.n_links])
    first = np.cumsum(words.kinds_of) - words.kinds_of
    kinds, kind = np.unique(words.kinds, return_inverse=True)
    stats, groups, links, times = [], [], [], []
    docs = np.zeros(len(kinds), np.int64)
    for own in (place[numbers] for numbers in held):
        if not len(own) or not words.n_a[own].all():
            stats.append([0, 0, 0, 0])
            groups.append("")
            links.append(NO_NUMBERS.astype(np.int32))
            times.append(NO_NUMBERS.astype(np.int32))
            continue
        stats.append(per_word[:, own].sum(axis=1).tolist())
        groups.append(b"".join([words.spelt[i] for i in own.tolist()])[:-1].decode())
        distinct, repeats = np.unique(own, return_counts=True)
        sizes = words.kinds_of[distinct]
        entry = flat_ranges(first[distinct], sizes)
        link, at = np.unique(kind[entry], return_inverse=True)
        docs[link] += 1
        links.append(link.astype(np.int32))
        times.append(np.bincount(at, words.times[entry] * np.repeat(repeats, sizes)).astype(np.int32))
    id_a, id_b = np.divmod(kinds, pair.size_b)
    used = docs > 0
    columns = [np.arange(len(kinds)), id_a, id_b, docs]
    table = pa.StructArray.from_arrays(
        [pa.array(c[used].astype(np.int32)) for c in columns], ["link", "a", "b", "docs"]
    )

    def lists(arrays: list[np.ndarray]) -> pa.Array:
        ends = np.append(0, np.cumsum([len(x) for x in arrays])).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays)))

    for i in range(0, len(texts), 500):  # rows handed on at a time
        j = min(i + 500, len(texts))
        ends = [0, *([0 if i else len(table)] * (j - i))]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(doc_ids[i:j], pa.int64()),
                pa.array([block] * (j - i), pa.int64()),
                *[pa.array([s[k] for s in stats[i:j]], pa.int64()) for k in range(4)],
                pa.array(groups[i:j], pa.string()),
                lists(links[i:j]),
                lists(times[i:j]),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), table[:0] if i else table),
            ],
            [f.split()[0] for f in re.split(r", (?=\w+ )", GROUPS_SCHEMA)],
        )


def token_groups(
    docs: DataFrame, path_a: str, path_b: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The aligned tokens of every document.

    ``groups`` lists the groups as ``a1,a2|b1;a3|b2,b3`` (ids of A, then of B).
    ``links`` numbers the distinct linked id pairs of a document and ``times``
    says how often each stands in it; ``block_links``, filled in one row of
    each ``block``, says which ids a number stands for and how many documents
    of the block hold that pair.  ``link_scores`` adds these up.

    Null and empty texts, and texts that a tokenizer doesn't spell out again
    byte by byte, have no tokens: zeros, empty strings and empty lists.
    Repeated rows and null ids stay as they are; other columns are left out.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(path_a, path_b)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= BLOCK_CHARS:
                    yield from align_block(pair, ids, texts, block)
                    ids, texts, size, block = [], [], 0, block + 1
            if ids:
                yield from align_block(pair, ids, texts, block)
                block += 1

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).alias("text"))
    return rows.mapInArrow(align, GROUPS_SCHEMA)


SCORES = ("n_best", "count_sum")


def link_scores(groups: DataFrame) -> DataFrame:
    """Rows of ``token_groups`` with how common their links are in the whole corpus.

    A link's count is the number of documents that hold its pair of ids.
    ``count_sum`` adds the counts of a document's links; ``n_best`` is the
    number of links whose count no other partner of the same id of A exceeds.
    ``groups`` may have further columns, or lack its text column; all but the
    working columns are kept.  The rows are written to the session's shared
    folder first, so that texts are encoded once.
    """
    spark = groups.sparkSession
    folder = new_scratch_folder(spark, "token-groups")
    groups.write.option("compression", "zstd").parquet(folder)
    groups = spark.read.parquet(folder)

    held = groups.select("block", F.inline("block_links"))
    counts = held.groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    best = Window.partitionBy("a")  # no larger than vocabulary B
    counts = counts.withColumn("best", F.col("docs") == F.max("docs").over(best))
    looked_up = held.select("block", "link", "a", "b").join(counts, ["a", "b"])
    looked_up = looked_up.select(F.col("block").alias("of_block"), "link", "docs", "best")

    kept = [f for f in groups.schema.fields if f.name not in ("block", "links", "times", "block_links")]
    names = [f.name for f in kept]

    def score(docs: pa.Table, found: pa.Table) -> pa.Table:
        link = found["link"].to_numpy()
        value = np.zeros((2, int(link.max(initial=-1)) + 1), np.int64)
        value[0, link], value[1, link] = found["best"].to_numpy(), found["docs"].to_numpy()
        links, times = docs["links"].combine_chunks(), docs["times"].combine_chunks()
        sizes = np.diff(links.offsets.to_numpy())
        row = np.repeat(np.arange(len(sizes)), sizes)
        result = docs.select(names)
        for name, own in zip(SCORES, value):
            sums = np.zeros(len(sizes), np.int64)
            np.add.at(sums, row, own[links.flatten().to_numpy()] * times.flatten().to_numpy())
            result = result.append_column(name, pa.array(sums))
        return result

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{name} long" for name in SCORES])
    rows = groups.drop("block_links").groupBy("block")
    return rows.cogroup(looked_up.groupBy("of_block")).applyInArrow(score, schema)
