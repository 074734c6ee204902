"""Remove byte strings that repeat anywhere, by column-wise suffix sorting.

Every window of ``width`` bytes is filed under its minimiser, the first of the
smallest hashes among the short byte grams in it.  Neighbouring windows with
one minimiser travel as one string to the bucket that the minimiser names, so
all copies of a window meet in one bucket, with the minimiser at the same
offset.

A bucket lays its strings over each other by that offset and sorts all their
suffixes column by column, from the right.  Each round puts one symbol in
front of the suffix of every string.  The symbols in suffix order are the next
piece of the Burrows-Wheeler transform of the collection; sorting them stably
gives the new order, and the common prefixes of neighbours follow from the old
ones.  Neighbours that share ``width`` symbols mark a repeated window.

In text that repeats within itself at short steps, such as a long row of dashes,
every window is a run by itself.  Equal strings that overlap travel as one.

Strings reach the buckets through Spark's shuffle files, which are written and
read in sequence; a round holds one column in memory besides the strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.fingerprints import BYTE_VALUES, U64, batches, mix, running_sums, stretch_hashes, text_bytes
from tidewater.llm.rows import whole_text
from tidewater.llm.window_dedup import NO_ID, SPAN, frozen, sliding_min, thawed

GRAM = 32
BATCH_BYTES = 3_000_000
BUCKETS_PER_PARTITION = 8
#: A symbol in front of all bytes, for columns that a string doesn't reach.
NOTHING = 0


def packed_runs(data: np.ndarray, borders: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, place and hash of the minimiser of each run of windows."""
    gram = min(GRAM, width)
    none = np.zeros(0, np.int64)
    if len(data) < width:
        return none, none, none, np.zeros(0, U64)
    at = np.arange(len(data) - gram + 1)
    hashes = stretch_hashes(running_sums(BYTE_VALUES[data]), at, at + gram)
    # High half: hash; low half: place, so that the first of equal hashes is the smallest.
    chosen = sliding_min((hashes >> U64(32) << U64(32)) | at.astype(U64), width - gram + 1)
    place = (chosen & U64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    long_enough = np.diff(borders) >= width
    np.add.at(inside, borders[:-1][long_enough], 1)
    np.add.at(inside, borders[1:][long_enough] - width + 1, -1)
    window = np.flatnonzero(np.cumsum(inside[: len(place)], dtype=np.int8))
    if not len(window):
        return none, none, none, np.zeros(0, U64)
    place = place[window]
    first = np.flatnonzero(np.append(True, (np.diff(window) != 1) | (np.diff(place) != 0)))
    return window[first], np.diff(np.append(first, len(window))), place[first], hashes[place[first]]


def chained(data: np.ndarray, borders: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which strings to send, and where the copies that overlap or touch each one end.

    String i holds ``size[i]`` bytes from ``first[i]``.  Equal ones of a text that follow each other without a gap are a
    chain, and only its first is sent.
    """
    stop = first + size
    hashes = stretch_hashes(running_sums(BYTE_VALUES[data]), first, stop)
    text = np.searchsorted(borders, first, side="right")
    order = np.lexsort((first, hashes, size, text))
    a, b = order[:-1], order[1:]
    linked = (hashes[a] == hashes[b]) & (size[a] == size[b]) & (text[a] == text[b]) & (first[b] <= stop[a])
    raw = data.tobytes()
    for i in np.flatnonzero(linked).tolist():
        linked[i] = raw[first[a[i]] : stop[a[i]]] == raw[first[b[i]] : stop[b[i]]]
    heads = np.flatnonzero(np.append(True, ~linked)) if len(order) else np.zeros(0, np.int64)
    ends = stop[order[np.append(heads[1:], len(order)) - 1]] if len(order) else stop
    back = np.argsort(order[heads])
    return order[heads][back], ends[back]


def packed(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """``bucket`` and ``payload``: the strings of a batch of texts for one bucket, each string once."""

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            at = 0
            for texts in batches(part.column("text"), BATCH_BYTES):
                ids, keys = (part.column(c).slice(at, len(texts)).to_numpy() for c in ("doc_id", "text_key"))
                at += len(texts)
                data, borders = text_bytes(texts)
                first, count, place, gram = packed_runs(data, borders, width)
                sent, end = chained(data, borders, first, count + width - 1)
                first, count, place, gram = (x[sent] for x in (first, count, place, gram))
                bucket = (mix(gram) % U64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                first, count, place, gram, bucket, end = (x[order] for x in (first, count, place, gram, bucket, end))
                text = np.searchsorted(borders, first, side="right") - 1
                raw = data.tobytes()
                strings = [raw[a:b] for a, b in zip(first.tolist(), (first + count + width - 1).tolist())]
                rows = pa.record_batch(
                    [
                        pa.array(strings, pa.binary()),
                        pa.array(ids[text]),
                        pa.array(keys[text]),
                        pa.array((first - borders[text]).astype(np.int32)),
                        pa.array((place - first).astype(np.int32)),
                        pa.array(gram.view(np.int64)),
                        pa.array((end - borders[text]).astype(np.int32)),
                    ],
                    names=["string", "doc_id", "text_key", "start", "anchor", "gram", "end"],
                )
                cuts = np.flatnonzero(np.append(True, np.diff(bucket) != 0)) if len(bucket) else np.zeros(0, np.int64)
                payloads = [frozen(rows.slice(a, b - a)) for a, b in zip(cuts, np.append(cuts[1:], len(bucket)))]
                yield pa.record_batch(
                    [pa.array(bucket[cuts], pa.int64()), pa.array(payloads, pa.binary())], names=["bucket", "payload"]
                )

    return docs.mapInArrow(pack, "bucket long, payload binary")


def repeated_windows(strings: list[bytes], anchors: np.ndarray, width: int) -> np.ndarray:
    """For each column and string, whether the window that starts there starts in another string too.

    Column c holds the byte of each string at c - max(anchors) from its anchor.
    """
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    lead = int(anchors.max()) - anchors
    columns = np.full((int((lead + sizes).max()), len(strings)), NOTHING, dtype=np.uint16)
    row = np.repeat(np.arange(len(strings)), sizes)
    within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    columns[within + lead[row], row] = np.frombuffer(b"".join(strings), np.uint8).astype(np.uint16) + 1
    found = np.zeros(columns.shape, dtype=bool)
    order = np.arange(len(strings))
    common = np.zeros(len(strings) + 1, dtype=np.int32)  # shared with the suffix before; one more as a stop
    for c in range(len(columns) - 1, -1, -1):
        symbols = columns[c][order]
        step = np.argsort(symbols, kind="stable")
        symbols = symbols[step]
        shared = np.zeros(len(step) + 1, dtype=np.int32)
        alike = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != NOTHING)) + 1
        if len(alike):
            # The suffixes behind two equal symbols share the least that any neighbours between them share.
            ranges = np.column_stack([step[alike - 1] + 1, step[alike] + 1]).reshape(-1)
            shared[alike] = np.minimum.reduceat(common, ranges)[::2] + 1
        order, common = order[step], shared
        long_ = common >= width
        found[c, order[long_[:-1] | long_[1:]]] = True
    return found


def repeated_spans(payloads: list[bytes], width: int) -> pa.Table:
    """Spans of bytes, as in SPAN, covered by windows of one bucket that start more than once."""
    parts = [thawed(p) for p in payloads]
    doc, key, start, anchor, gram, end = (np.concatenate([p.column(c).to_numpy() for p in parts]) for c in range(1, 7))
    string = pa.chunked_array([p.column(0).cast(pa.binary()) for p in parts])
    size = pc.binary_length(string).to_numpy()
    # Rows that agree in all name one place of one document.
    place = np.lexsort((start, key, doc))
    new = np.append(True, (np.diff(start[place]) != 0) | (np.diff(key[place]) != 0) | (np.diff(doc[place]) != 0))
    rows = np.sort(place[new])
    # A minimiser that stands once heads no repeated window, unless a chain of equal strings was sent as one.
    _, value, times = np.unique(gram[rows], return_inverse=True, return_counts=True)
    rows = rows[(times[value] > 1) | (end[rows] - start[rows] > size[rows])]
    out = {name: [] for name in ("doc_id", "text_key", "start", "stop")}
    if len(rows):
        doc, key, start, anchor, end, size = (x[rows] for x in (doc, key, start, anchor, end, size))
        codes = string.take(pa.array(rows)).combine_chunks().dictionary_encode()
        codes = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
        which, texts = codes.indices.to_numpy(), codes.dictionary.to_pylist()
        copies = np.bincount(which, 1 + (end - start > size), minlength=len(texts))
        anchors = np.zeros(len(texts), np.int64)
        anchors[which] = anchor
        found = repeated_windows(texts, anchors, width)
        lead = int(anchors.max()) - anchors
        for i, text in enumerate(texts):
            if copies[i] > 1:
                spans = [(0, len(text))]
            else:
                at = np.flatnonzero(found[:, i]) - lead[i]
                cut = np.flatnonzero(np.diff(at) != 1)
                spans = list(zip(at[np.append(0, cut + 1)].tolist(), (at[np.append(cut, len(at) - 1)] + width).tolist())) if len(at) else []
            texts[i] = spans
        for d, k, s, e, w in zip(doc.tolist(), key.tolist(), start.tolist(), end.tolist(), which.tolist()):
            for a, b in texts[w]:
                out["doc_id"].append(d)
                out["text_key"].append(k)
                out["start"].append(s + a)
                out["stop"].append(e if copies[w] > 1 else s + b)
    types = {"doc_id": pa.int64(), "text_key": pa.int64(), "start": pa.int32(), "stop": pa.int32()}
    return pa.table({name: pa.array(values, types[name]) for name, values in out.items()})


def remove_repeated_strings(
    docs: DataFrame, text_column: str = "text", id_column: str = "doc_id", width: int = 400
) -> DataFrame:
    """Remove each byte inside a string of ``width`` bytes that also starts anywhere else.

    Anywhere includes the same document, and strings may overlap; they are
    judged on the input, not on what is left.  Texts are read as UTF-8.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (unbroken runs removed) and ``kept`` (the other bytes, binary,
    as a cut may fall inside a character).

    A null text is an empty one.  Rows that agree in id and text, null ids
    included, count as one document.  An empty table gives an empty result.
    """
    rows = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc_id"), whole_text(text_column).alias("text")
    ).withColumn("text_key", F.xxhash64("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def spans_of(group: pa.Table) -> pa.Table:
        return repeated_spans(group.column("payload").to_pylist(), width)

    spans = (
        packed(rows, width, partitions * BUCKETS_PER_PARTITION)
        .groupBy("bucket")
        .applyInArrow(spans_of, SPAN)
        .groupBy(F.col("doc_id").alias("d"), F.col("text_key").alias("t"))
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )

    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans):
            data = text.as_py().encode()
            left, runs = data, 0
            if found.is_valid:
                gone = np.zeros(len(data) + 1, dtype=bool)
                for span in found.as_py():
                    gone[span["start"] + 1 : span["stop"] + 1] = True
                runs = int((gone[1:] & ~gone[:-1]).sum())
                left = np.frombuffer(data, np.uint8)[~gone[1:]].tobytes()
            out.append((len(data), len(data) - len(left), runs, left))
        columns = zip(*out) if out else [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.StructArray.from_arrays(
            [pa.array(list(c), kind) for c, kind in zip(columns, kinds)], names=["n_bytes", "n_removed", "n_spans", "kept"]
        )

    joined = rows.join(spans, (F.col("doc_id") == F.col("d")) & (F.col("text_key") == F.col("t")), "left")
    return joined.select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), without("text", "spans").alias("result")
    ).select("doc_id", "result.*")
