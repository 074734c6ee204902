"""Remove passages that repeat earlier ones, by super-k-mer partitioning.

A window is a run of consecutive words.  Its minimiser is the smallest hash
among the short word grams inside it.  Neighbouring windows mostly share their
minimiser, and travel together as one packed string to the bucket that the
minimiser names.  Equal windows have equal minimisers, so each bucket can sort
its windows and find the first place of each without the other buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.fingerprints import U64, Words, batches, mix, powers, running_sums, stretch_hashes
from tidewater.llm.rows import whole_text

GRAM = 5
BATCH_BYTES = 6_000_000
#: Buckets for each shuffle partition; a task holds one bucket in memory at a time.
BUCKETS_PER_PARTITION = 8
#: Packed strings make up most of the shuffle, so they are worth a higher zstd level.
PACKING = pa.Codec("zstd", compression_level=6)
SIZE_BYTES = 8
#: The id that stands for null: such rows come before all others.
NO_ID = -(2**63)
SPAN = "doc_id long, text_key long, start int, stop int"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def packed_runs(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser of each run of windows that share one."""
    n = len(words.hashes)
    if n < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, U64)
    gram = min(GRAM, width)
    odd = powers(0xE7037ED1A0B428DB, gram)
    grams = np.zeros(n - gram + 1, dtype=U64)
    for i in range(gram):
        grams += words.hashes[i : i + len(grams)] * odd[i]
    smallest = sliding_min(mix(grams), width - gram + 1)
    text = np.repeat(np.arange(len(words.borders) - 1), np.diff(words.borders))
    window = np.flatnonzero(text[: n - width + 1] == text[width - 1 :])
    if not len(window):
        return window, window, np.zeros(0, U64)
    smallest = smallest[window]
    first = np.flatnonzero(np.append(True, (np.diff(window) != 1) | (smallest[1:] != smallest[:-1])))
    return window[first], np.diff(np.append(first, len(window))), smallest[first]


def packed(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """``bucket`` and ``payload``: the packed strings of a batch of texts for one bucket, each string once."""

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            at = 0
            for texts in batches(part.column("text"), BATCH_BYTES):
                ids, keys = (part.column(c).slice(at, len(texts)).to_numpy() for c in ("doc_id", "text_key"))
                at += len(texts)
                words = Words(texts)
                first, count, minimiser = packed_runs(words, width)
                bucket = (mix(minimiser) % U64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                first, count, bucket = first[order], count[order], bucket[order]
                text = np.searchsorted(words.borders, first, side="right") - 1
                data = words.data.tobytes()
                begins, ends = words.starts[first].tolist(), words.ends[first + count + width - 2].tolist()
                strings = pa.array([data[a:b] for a, b in zip(begins, ends)], pa.binary())
                rows = pa.record_batch(
                    [strings, pa.array(ids[text]), pa.array(keys[text]), pa.array((first - words.borders[text]).astype(np.int32))],
                    names=["string", "doc_id", "text_key", "start"],
                )
                cuts = np.append(np.flatnonzero(np.append(True, np.diff(bucket) != 0)), len(bucket)) if len(bucket) else [0]
                payloads = [frozen(rows.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])]
                yield pa.record_batch(
                    [pa.array(bucket[cuts[:-1]] if payloads else [], pa.int64()), pa.array(payloads, pa.binary())],
                    names=["bucket", "payload"],
                )

    return docs.mapInArrow(pack, "bucket long, payload binary")


def frozen(rows: pa.RecordBatch) -> bytes:
    """Rows compressed in one piece behind their size, equal strings held once.

    A payload holds few rows, so compressing each column by itself would take
    longer, and leave what names the columns as it is.
    """
    rows = rows.set_column(0, "string", rows.column(0).dictionary_encode())
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    plain = sink.getvalue()
    return plain.size.to_bytes(SIZE_BYTES, "little") + PACKING.compress(plain, asbytes=True)


def thawed(payload: bytes) -> pa.RecordBatch:
    """The rows that ``frozen`` compressed."""
    size = int.from_bytes(payload[:SIZE_BYTES], "little")
    return pa.ipc.open_stream(PACKING.decompress(payload[SIZE_BYTES:], size)).read_next_batch()


def repeated_spans(payloads: list[bytes], width: int) -> pa.Table:
    """Spans of words, as in SPAN, covered by windows of one bucket that also start earlier."""
    parts = [thawed(p) for p in payloads]
    strings = pa.concat_arrays([p.column(0).dictionary for p in parts])
    shift = np.cumsum([0, *(len(p.column(0).dictionary) for p in parts)])
    string = np.concatenate([p.column(0).indices.to_numpy() + s for p, s in zip(parts, shift)])
    doc, key, start = (np.concatenate([p.column(c).to_numpy() for p in parts]) for c in (1, 2, 3))

    # The first place of each string stands for the string; its other places repeat as a whole.
    order = np.lexsort((start, key, doc, string))
    lead = order[np.append(True, np.diff(string[order]) != 0)]
    doc_first, key_first, start_first = doc[lead], key[lead], start[lead]
    n_words, flagged = np.zeros(len(strings), np.int64), []

    words = Words(strings.cast(pa.large_binary()).cast(pa.large_string()))
    n_words = np.diff(words.borders)
    sizes = n_words - width + 1
    owner = np.repeat(np.arange(len(strings)), sizes)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    begin = words.borders[owner] + offset
    checks = [stretch_hashes(running_sums(h), begin, begin + width) for h in (words.hashes, mix(words.hashes))]
    place = start_first[owner] + offset
    by_window = np.lexsort((place, key_first[owner], doc_first[owner], checks[1], checks[0]))
    new = np.append(True, (np.diff(checks[0][by_window]) != 0) | (np.diff(checks[1][by_window]) != 0))
    # A string may hold a window twice, and two strings may lie over each other: a place is no copy of itself.
    head = by_window[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    same = (doc_first[owner[by_window]] == doc_first[owner[head]]) & (key_first[owner[by_window]] == key_first[owner[head]])
    flagged = np.sort(by_window[~(same & (place[by_window] == place[head]))])

    run = np.flatnonzero(np.append(True, (np.diff(flagged) != 1) | (np.diff(owner[flagged]) != 0))) if len(flagged) else flagged
    last = np.append(run[1:], len(flagged)) - 1 if len(flagged) else flagged
    a, b = flagged[run], flagged[last]
    again = np.setdiff1d(order, lead)
    other = (doc[again] != doc_first[string[again]]) | (key[again] != key_first[string[again]]) | (start[again] != start_first[string[again]])
    again = again[other]
    return pa.table(
        {
            "doc_id": np.concatenate([doc_first[owner[a]], doc[again]]),
            "text_key": np.concatenate([key_first[owner[a]], key[again]]),
            "start": np.concatenate([place[a], start[again]]).astype(np.int32),
            "stop": np.concatenate([place[b] + width, start[again] + n_words[string[again]]]).astype(np.int32),
        }
    )


def remove_repeated_windows(
    docs: DataFrame, text_column: str = "text", id_column: str = "doc_id", width: int = 20
) -> DataFrame:
    """Remove each word inside a window of ``width`` words that also starts earlier.

    Earlier means in a document of smaller id, or further up in the same one.
    Windows are judged on the input, not on what is left.  Words are runs of
    characters other than white space.  Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the other words
    joined by one space.

    A null text has no words.  A null id comes before all others.  Rows that
    agree in id and text count as one document, so each is kept like the
    other.  An empty table gives an empty result.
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

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept_text: string>")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        total, removed, kept = [], [], []
        for text, found in zip(texts, spans):
            words = text.as_py().encode().split()
            left = words
            if found.is_valid:
                keep = np.ones(len(words), dtype=bool)
                for span in found.as_py():
                    keep[span["start"] : span["stop"]] = False
                left = [words[i] for i in np.flatnonzero(keep).tolist()]
            total.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
        return pa.StructArray.from_arrays(
            [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["n_words", "n_removed", "kept_text"],
        )

    joined = rows.join(spans, (F.col("doc_id") == F.col("d")) & (F.col("text_key") == F.col("t")), "left")
    return joined.select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), without("text", "spans").alias("result")
    ).select("doc_id", "result.*")
