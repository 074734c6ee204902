"""Byte-pair encoding and decoding by speculation and verification.

A sequence of tokens is the exact encoding of a word if each token is the
encoding of its own text and no merge would ever cross the border of two
neighbours.  Words are therefore cut greedily into the longest tokens first,
all borders of a batch are tested at once with numpy, and only the words that
fail are merged pair by pair.

The vocabulary is a ``tokenizers`` JSON file of a BPE model with word ends,
lower case and byte-level letters.  It is read once per Python worker, so its
path must be readable on every executor.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import Split

from tidewater.llm.worker_state import kept_in_worker

#: Characters encoded at a time, and pieces of text remembered, per Python worker.
CHUNK_CHARS = 1_000_000
REMEMBERED = 250_000
#: Words of more letters are merged from a queue.
LONG_WORD = 200
LONGEST = np.iinfo(np.int64).max
WORD_END = "</w>"
#: White space as Unicode defines it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
#: The same for characters that are newer than Python's Unicode tables, by those of ``tokenizers``.
NEWER_CASES = Lowercase()
NEWER_WORDS = Split(Regex(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"), "removed", invert=True)
WHITE_SPACE = regex.compile(rf"[{SPACE}]+")
SEPARATORS = regex.compile("[\\x1c-\\x1f]")


def words_of(piece: str) -> list[str]:
    """The words of a piece of lower-case text without white space."""
    if piece.isascii() or "Cn" not in map(unicodedata.category, piece):
        return WORDS.findall(piece)
    return [word for word, _ in NEWER_WORDS.pre_tokenize_str(NEWER_CASES.normalize_str(piece))]


def byte_letters() -> list[str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and the three encoding steps."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"{path} is not a BPE vocabulary with word ends")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_id = model["vocab"]
        self.size = 1 + max([*self.token_id.values(), *self.special.values()])
        self.texts = [""] * self.size
        for text, i in [*self.token_id.items(), *self.special.items()]:
            self.texts[i] = text
        self.letters = byte_letters()
        self.splitter = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

        # How each token is made: its two parts and the rank of that merge.
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        self.rank = np.full(self.size, -1, dtype=np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            left, right, made = self.token_id[a], self.token_id[b], self.token_id[a + b]
            self.merges.setdefault((left, right), (rank, made))
            self.left[made], self.right[made], self.rank[made] = left, right, rank
        keys = np.array([a * self.size + b for a, b in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], LONGEST)
        self.pair_ranks = np.append(np.array([r for r, _ in self.merges.values()], dtype=np.int64)[order], LONGEST)

        # Tokens by length for the longest match; only those that encode to themselves.
        self.longest = max(len(t.removesuffix(WORD_END)) for t in self.token_id)
        self.inner: dict[str, int] = {}
        self.final: dict[str, int] = {}
        for text, i in self.token_id.items():
            ends = text.endswith(WORD_END) and text != WORD_END
            letters = text.removesuffix(WORD_END) if ends else text
            if self.merge(letters, ends) == [i]:
                (self.final if ends else self.inner)[letters] = i
        # Length of the longest inner token for each beginning of three letters.
        self.reach: dict[str, int] = {}
        for letters in self.inner:
            self.reach[letters[:3]] = max(len(letters), self.reach.get(letters[:3], 0))

    def merge(self, letters: str, ends: bool = True) -> list[int]:
        """Exact encoding: merge the pair of lowest rank, leftmost first, until none is left."""
        ids = [self.token_id[c] for c in letters[: len(letters) - ends]]
        if ends:
            ids.append(self.token_id[letters[-1] + WORD_END])
        if len(ids) > LONG_WORD:
            return self.merge_long(ids)
        get, no = self.merges.get, (LONGEST, -1)
        found = [get(pair, no) for pair in zip(ids, ids[1:])]
        while found and (best := min(found)) != no:
            i = found.index(best)
            ids[i : i + 2] = [best[1]]
            del found[i]
            if i:
                found[i - 1] = get((ids[i - 1], ids[i]), no)
            if i < len(found):
                found[i] = get((ids[i], ids[i + 1]), no)
        return ids

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same merges from a queue, whose work grows little faster than the word."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merges = self.merges
        queue = [(merges[pair][0], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(queue)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = merges[a, b][1], -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids) and (pair := (ids[k], ids[after[k]])) in merges:
                    heapq.heappush(queue, (merges[pair][0], k, *pair))
        return [i for i in ids if i >= 0]

    def propose(self, letters: str) -> list[int]:
        """Longest tokens from the left."""
        found, start, end = [], 0, len(letters)
        inner, final, longest, reach = self.inner, self.final, self.longest, self.reach
        while start < end:
            if end - start <= longest and (token := final.get(letters[start:])) is not None:
                found.append(token)
                break
            for stop in range(min(end - 1, start + reach.get(letters[start : start + 3], 2)), start, -1):
                if (token := inner.get(letters[start:stop])) is not None:
                    found.append(token)
                    start = stop
                    break
        return found

    def borders_hold(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of neighbours, whether no merge crosses their border.

        Takes both tokens apart in the reverse order of their making.  Each
        pair of parts that ever met at the border must have had to wait for a
        merge that took one of them away.
        """
        good = np.ones(len(a), dtype=bool)
        at = np.arange(len(a))
        a_gone, b_gone = np.full(len(a), LONGEST), np.full(len(a), LONGEST)
        while len(at):
            key = a * self.size + b
            place = np.searchsorted(self.pair_keys, key)
            rank = np.where(self.pair_keys[place] == key, self.pair_ranks[place], LONGEST)
            crossed = (rank < a_gone) & (rank <= b_gone) & (rank < LONGEST)
            good[at[crossed]] = False
            a_rank, b_rank = self.rank[a], self.rank[b]
            open_ = ~crossed & ((a_rank >= 0) | (b_rank >= 0))
            undo_a = a_rank > b_rank
            a_gone, b_gone = np.where(undo_a, a_rank, a_gone), np.where(undo_a, b_gone, b_rank)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            at, a, b, a_gone, b_gone = at[open_], a[open_], b[open_], a_gone[open_], b_gone[open_]
        return good

    def encode_words(self, words: list[str]) -> list[list[int]]:
        letters = self.letters
        spelt = [w if w.isascii() and w.isalnum() else "".join([letters[b] for b in w.encode()]) for w in words]
        found = [self.propose(s) for s in spelt]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((t for ids in found for t in ids), np.int64, int(sizes.sum()))
        word = np.repeat(np.arange(len(found)), sizes)
        inside = np.flatnonzero(word[1:] == word[:-1])
        for i in np.unique(word[inside[~self.borders_hold(flat[inside], flat[inside + 1])]]):
            found[i] = self.merge(spelt[i])
        return found


class Encoder:
    """Encodes texts in chunks and remembers the pieces between white space it has met.

    No word crosses white space, so a piece is encoded alike wherever it stands.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.used = np.zeros(0, bool)
        self.add(list(self.vocabulary.special), [[i] for i in self.vocabulary.special.values()])

    def forget_unused(self) -> None:
        """Keep the pieces met since the last time, or the newest of them if they are too many."""
        kept = np.flatnonzero(self.used)[-REMEMBERED * 2 // 3 :]
        names, flat, sizes, starts = list(self.known), self.ids, self.sizes[kept], self.starts[kept]
        ends = np.cumsum(sizes)
        found = flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(int(sizes.sum()))]
        special = self.vocabulary.special
        stays = np.array([names[i] not in special for i in kept.tolist()], dtype=bool)
        self.forget()
        self.known.update(zip([names[i] for i in kept[stays].tolist()], range(len(self.known), REMEMBERED * 2)))
        self.ids = np.append(self.ids, found[np.repeat(stays, sizes)])
        self.sizes = np.append(self.sizes, sizes[stays])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.used = np.zeros(len(self.sizes), bool)

    def add(self, pieces: list[str], encoded: list[list[int]]) -> None:
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.sizes = np.append(self.sizes, np.fromiter(map(len, encoded), np.int64, len(encoded)))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(encoded), np.int32))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.used = np.append(self.used, np.zeros(len(pieces), bool))

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces by way of their distinct words."""
        split = [words_of(piece) for piece in pieces]
        words = list(set(chain.from_iterable(split)))
        encoded = dict(zip(words, self.vocabulary.encode_words(words)))
        self.add(pieces, [[i for word in own for i in encoded[word]] for own in split])

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text after normalisation, with special tokens as they stand."""
        special = self.vocabulary.splitter
        if special is None or "<" not in text or not special.search(text):
            # Capital sigma has one lower-case form here, wherever it stands.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            # str.split() also cuts at four separators that are symbols here.
            return WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()
        found, start = [], 0
        for match in special.finditer(text):
            found += [*self.pieces(text[start : match.start()]), match[0]]
            start = match.end()
        return found + self.pieces(text[start:])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the number of ids of each."""
        split = [self.pieces(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.forget_unused()
        if new := list(set(chain.from_iterable(split)).difference(self.known)):
            self.learn(new)
        counts = np.fromiter(map(len, split), np.int64, len(split))
        piece = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        self.used[piece] = True
        sizes = self.sizes[piece]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.starts[piece] - (ends - sizes), sizes) + np.arange(total)]
        return ids, np.diff(np.append(0, ends)[np.append(0, np.cumsum(counts))])


def vocabulary_path(name: str | None, folder: str | None = None) -> str:
    """Path of a vocabulary file; a bare name lies in ``folder`` or in TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR", "")
    return os.path.join(folder, name or "word_bpe_49k.json")


def encoder(path: str) -> Encoder:
    """The encoder of this Python worker."""

    def make() -> Encoder:
        return Encoder(Vocabulary(path if os.path.exists(path) else SparkFiles.get(os.path.basename(path))))

    return kept_in_worker(("bpe", path), make)


def chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in lists of about CHUNK_CHARS characters; a longer text is a list by itself."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py() or "")
        size += len(chunk[-1])
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def encoded(texts: pa.Array, path: str) -> pa.ListArray:
    """The token ids of each text."""
    parts = [encoder(path).encode(chunk) for chunk in chunks(texts)]
    ids = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, np.int32)
    sizes = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, np.int64)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))


def decoded(ids: pa.ListArray, path: str) -> pa.Array:
    """The text of each list of token ids."""
    spelt = pa.array(encoder(path).vocabulary.texts, pa.string())
    offsets = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)))
    out = []
    step = 500  # rows joined at a time
    flat = ids.flatten()
    for i in range(0, len(ids), step):
        border = offsets[i : i + step + 1]
        tokens = spelt.take(flat[border[0] : border[-1]])
        lists = pa.ListArray.from_arrays(pa.array((border - border[0]).astype(np.int32)), tokens)
        out.append(pc.binary_join(lists, " "))
    return pa.chunked_array(out, pa.string()).combine_chunks() if out else pa.array([], pa.string())


def encode(text: Column, path: str) -> Column:
    """``array<int>``: the token ids of ``text``; null and empty texts give an empty array.

    Special tokens that stand in a text are encoded as such, and none is added.
    """
    return F.arrow_udf(lambda texts: encoded(texts, path), "array<int>")(text)


def decode(token_ids: Column, path: str) -> Column:
    """The text of an array of token ids: the tokens as the vocabulary spells them, with spaces between.

    Null and empty arrays give the empty text.  An id outside the vocabulary
    ends the job with an error.
    """
    return F.arrow_udf(lambda ids: decoded(ids, path), "string")(token_ids)


def round_trip(text: Column, path: str) -> Column:
    """``struct<token_ids, decoded_text>``: what ``encode`` gives, and ``decode`` of that.

    One Python worker does both, so ids don't go to Spark and back between them.
    """

    def both(texts: pa.Array) -> pa.Array:
        ids = encoded(texts, path)
        return pa.StructArray.from_arrays([ids, decoded(ids, path)], ["token_ids", "decoded_text"])

    return F.arrow_udf(both, "token_ids array<int>, decoded_text string")(text)
