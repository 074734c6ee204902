"""Near-duplicate texts by one-permutation MinHash.

One hash of each shingle serves the whole signature: its high bits choose one
of the bins, and the smallest hash in a bin is the bin's value.  Empty bins
borrow from a filled bin picked at random in an order of their own (optimal
densification).  Bands of bins put similar texts into common buckets.  A
bucket proposes a few stars: links from its members to a hub, not all pairs.
Members that no star connects are compared where they share a rare shingle.
The full shingle sets decide every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.fingerprints import U64, Words, batches, mix, powers
from tidewater.llm.rows import whole_text

#: Links of similarity 0.8 share no bucket with a probability below 1e-5.
BANDS, ROWS = 40, 6
BINS = BANDS * ROWS
#: Hubs of a bucket. In a large group of variants some are too far from one hub, but few from all.
HUBS = 3
BATCH_BYTES = 1_500_000
#: Slots that document ids share when the texts to compare are looked up, 64 to a row.
ID_SLOTS = 1 << 24
#: Size of the table of shingle frequencies, in which shingles may share a slot.
SLOTS = 1 << 20
SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>"


def shingle_sets(texts: pa.Array, words_each: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, in lower-case A-Z words.

    A text with fewer words than a shingle has its whole sequence as the only one.
    """
    words = Words(texts, lower=True)
    n = len(words.hashes)
    odd = powers(0x2545F4914F6CDD1D, words_each + 1)
    whole = np.zeros(max(0, n - words_each + 1), dtype=U64)
    for i in range(words_each):
        whole += words.hashes[i : i + len(whole)] * odd[i]
    whole = mix(whole)
    sets = []
    for a, b in zip(words.borders, words.borders[1:]):
        if b - a >= words_each:
            sets.append(np.unique(whole[a : b - words_each + 1]))
        elif b > a:
            part = (words.hashes[a:b] * odd[: b - a]).sum(dtype=U64) + U64(b - a)
            sets.append(mix(np.array([part], dtype=U64)))
        else:
            sets.append(np.zeros(0, dtype=U64))
    return sets


@lru_cache(maxsize=1)
def borrowing_orders(bins: int = BINS) -> np.ndarray:
    """Row t holds the t-th bin that each empty bin asks."""
    random = np.random.default_rng(7)
    return np.array([random.permutation(bins) for _ in range(bins)]).T


def signatures(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """The densified signature of each set, one row each; all sets hold something."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    flat = np.concatenate(sets)
    cell = np.repeat(np.arange(len(sets)) * bins, sizes) + (((flat >> U64(32)) * U64(bins)) >> U64(32)).astype(np.int64)
    smallest = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))  # sets are sorted
    values = np.zeros(len(sets) * bins, dtype=U64)
    filled = np.zeros(len(sets) * bins, dtype=bool)
    values[cell[smallest]], filled[cell[smallest]] = flat[smallest], True
    empty = np.flatnonzero(~filled)
    for asked in borrowing_orders(bins):
        if not len(empty):
            break
        lender = empty - empty % bins + asked[empty % bins]
        found = filled[lender]
        values[empty[found]] = values[lender[found]]
        empty = empty[~found]
    return values.reshape(-1, bins)


def bucket_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    odd = powers(0x9FB21C651E98DF25, ROWS)
    bands = (signature.reshape(-1, BANDS, ROWS) * odd).sum(axis=2, dtype=U64)
    return mix(bands + np.arange(1, BANDS + 1, dtype=U64) * U64(0xA0761D6478BD642F))


def sketches(docs: DataFrame, words_each: int) -> DataFrame:
    """The columns of SKETCH for ``doc_id`` and ``text``; equal sets have equal ``set_a`` and ``set_b``."""

    def sketch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, start = part.column(0), 0
            for texts in batches(part.column(1), BATCH_BYTES):
                sets = shingle_sets(texts, words_each)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys = np.zeros((len(sets), BANDS), dtype=U64)
                if full:
                    keys[full] = bucket_keys(signatures([sets[i] for i in full]))
                borders = np.where(np.fromiter(map(len, sets), np.int64, len(sets)) > 0, BANDS, 0)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(borders)).astype(np.int32)),
                    pa.array(keys[full].reshape(-1).view(np.int64)),
                )
                yield pa.record_batch(
                    [
                        ids.slice(start, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([s.sum(dtype=U64) for s in sets], dtype=U64).view(np.int64)),
                        pa.array(np.array([mix(s ^ U64(BINS)).sum(dtype=U64) for s in sets], dtype=U64).view(np.int64)),
                        lists,
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "buckets"],
                )
                start += len(sets)

    return docs.select("doc_id", "text").mapInArrow(sketch, SKETCH)


def likely_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and a few others.

    Ids are looked up in a bitmap of ``ID_SLOTS`` bits, so texts are not
    shuffled and what is broadcast does not grow with the input.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS))
    row, bit = F.shiftright(slot, 6).alias("row"), F.pmod(slot, F.lit(64)).cast("int").alias("bit")
    bitmap = ids.select(row, bit).groupBy("row").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    placed = docs.select("*", row, bit).join(F.broadcast(bitmap), "row")
    return placed.filter(F.getbit("bits", F.col("bit")) == 1).select(*docs.columns)


def confirmed(pairs: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """The ``pairs`` a, b whose full shingle sets have a similarity of at least ``percent`` in a hundred."""

    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        sets = [s for part in batches(texts, BATCH_BYTES) for s in shingle_sets(part, words_each)]
        borders = np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int32)
        flat = np.concatenate(sets) if sets else np.zeros(0, dtype=U64)
        return pa.ListArray.from_arrays(pa.array(borders), pa.array(flat.view(np.int64)))

    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
    sets = likely_rows(docs, wanted).select("doc_id", shingles(F.col("text")).alias("set"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("set").alias("set_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("set").alias("set_b")), "b")
        .filter(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common))
        .select("a", "b")
    )


def slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> U64(44)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, words_each: int) -> np.ndarray:
    """The binary logarithm of the number of sets that hold a shingle, for each of ``SLOTS`` slots.

    The table has this size whatever the input holds.
    """

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for part in parts:
            for texts in batches(part.column(0), BATCH_BYTES):
                total += np.bincount(slots(np.concatenate(shingle_sets(texts, words_each))), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["slot", "n"])

    counts = docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(SLOTS, dtype=np.uint8)
    table[counts["slot"].to_numpy()] = np.log2(counts["n"].to_numpy()).astype(np.uint8) + 1
    return table


def rare_shingles(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """The rarest shingles of each set, with their ``place`` in an order by frequency that all sets share.

    They are so many that two sets of a similarity of ``percent`` in a hundred
    have at least one in common.
    """
    frequencies = shingle_frequencies(docs, words_each)

    def rarest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids, start = part.column(0).to_numpy(), 0
            for texts in batches(part.column(1), BATCH_BYTES):
                sets = shingle_sets(texts, words_each)
                sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                taken = np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)
                first = [s[np.argsort(frequencies[slots(s)], kind="stable")[:n]] for s, n in zip(sets, taken)]
                yield pa.record_batch(
                    [
                        pa.array(np.repeat(ids[start : start + len(sets)], taken)),
                        pa.array(np.repeat(sizes, taken)),
                        pa.array(np.concatenate([np.arange(n) for n in taken])),
                        pa.array(np.concatenate(first).view(np.int64)),
                    ],
                    names=["doc_id", "n_shingles", "place", "shingle"],
                )
                start += len(sets)

    return docs.select("doc_id", "text").mapInArrow(rarest, "doc_id long, n_shingles long, place long, shingle long")


def rare_pairs(open_sets: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Pairs of ``open_sets`` (``doc_id``, ``component``) of different components that may be similar enough.

    Passages that many documents share are no rare shingles of theirs, so such
    documents do not meet.  A pair is dropped if its sets could not have enough
    in common even if they agreed in all that follows the shared shingle.
    """
    rare = rare_shingles(likely_rows(docs, open_sets), words_each, percent).join(open_sets, "doc_id").checkpoint()
    split = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rare = rare.join(split.filter("low < high").select("shingle"), "shingle")
    rest = F.least(F.col("x.n_shingles") - F.col("x.place"), F.col("y.n_shingles") - F.col("y.place"))
    return (
        rare.alias("x")
        .join(rare.alias("y"), "shingle")
        .filter(
            (F.col("x.doc_id") > F.col("y.doc_id"))
            & (F.col("x.component") != F.col("y.component"))
            & ((100 + percent) * rest >= percent * (F.col("x.n_shingles") + F.col("y.n_shingles")))
        )
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .distinct()
    )


def star_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs a > b of each member of a bucket and the bucket's hubs: never more than ``HUBS`` for each member.

    The hubs are the first ids in orders that all buckets share, so buckets with
    the same members propose the same pairs.
    """
    orders = [F.lit(0).cast("long"), *[F.xxhash64("doc_id", F.lit(turn)) for turn in range(1, HUBS)]]
    first = [F.min(F.struct(order.alias("place"), "doc_id", "n_shingles")) for order in orders]
    found = members.groupBy("bucket").agg(F.array(*first).alias("hubs"))
    hubs = found.select("bucket", F.explode(F.array_distinct(F.transform("hubs", lambda hub: hub.dropFields("place")))).alias("hub"))
    return (
        members.join(hubs, "bucket")
        .filter(
            (F.col("doc_id") != F.col("hub.doc_id"))
            & (100 * F.least("n_shingles", "hub.n_shingles") >= percent * F.greatest("n_shingles", "hub.n_shingles"))
        )
        .select(F.greatest("doc_id", "hub.doc_id").alias("a"), F.least("doc_id", "hub.doc_id").alias("b"))
        .distinct()
    )


def similar_sets(sets: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of all linked documents among ``sets``, one document per distinct set.

    First the members of each bucket are tested against its hubs.  Buckets whose
    members are then not all connected are left open: their members are tested
    in pairs of different components that share a rare shingle, so no link is
    lost.  A pair is tested once.
    """
    members = sets.select("doc_id", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    members = members.join(shared, "bucket").checkpoint()
    tested = star_pairs(members, percent).checkpoint()
    links = confirmed(tested, docs, words_each, percent).checkpoint()
    labels = connected_components(links)

    placed = members.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = placed.join(split.filter("low < high").select("bucket"), "bucket")
    open_sets = placed.select("doc_id", "component").distinct().checkpoint()
    pairs = rare_pairs(open_sets, docs, words_each, percent).join(tested, ["a", "b"], "left_anti").checkpoint()
    more = confirmed(pairs, docs, words_each, percent).checkpoint()
    return labels if more.isEmpty() else connected_components(links.union(more))


def near_duplicates(
    docs: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
    words_each: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Words are runs of characters other than white space, with A-Z in lower
    case.  Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept``
    (whether it is the row's own).  Other input columns are not read.

    Texts without words, null ones too, are linked with nothing.  Rows with a
    null id are linked with nothing either, and kept.  Repeated rows are equal
    texts like any others; rows that share an id share the verdict.  An empty
    table gives an empty result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).alias("text"))
    sketched = sketches(rows, words_each).checkpoint()
    linked = sketched.filter("n_shingles > 0 and doc_id is not null")
    same = ["set_a", "set_b", "n_shingles"]
    classes = linked.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    sets = linked.join(classes.select(*same, F.col("first_id").alias("doc_id")), [*same, "doc_id"]).dropDuplicates(
        ["doc_id"]
    )
    labels = similar_sets(sets, rows, words_each, percent)
    placed = classes.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id")
    )
    single = sketched.filter("n_shingles = 0 or doc_id is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    return (
        linked.join(placed, same)
        .select("doc_id", "n_shingles", "component_id")
        .union(single)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that have a near-duplicate of smaller id; columns stay as they are."""
    found = near_duplicates(docs, text_column, id_column).filter("not kept").select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(found, docs[id_column].cast("long") == found["_dropped_id"], "left_anti")
