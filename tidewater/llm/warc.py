"""Web archives: writing pages as WARC files and putting their captures together again.

A WARC file is a text file to Spark: the blank lines after a record separate
rows, and payloads pass through as the bytes they are.  So archives lie on any
storage that Spark reaches, large files are read in parts, and committing and
retrying tasks is Spark's work.  A payload may hold the separator itself; such
records are recognised by their declared length and joined again.

A capture is a response, or a revisit that stands for an equal earlier one,
with the request and metadata records that name it in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"
BLANK = "\r\n\r\n"
VERSION = "WARC/1."
#: What separates records for the reader.  Spark may miss a separator that begins like its own middle, as
#: the blank lines do, so it starts with their last character.
RECORD_START = "\n" + VERSION
#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
#: Repeated payloads whose digests (about 150 bytes each) are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 100_000


# ---------------------------------------------------------------- writing


def record_id(kind: str, *parts: Column) -> Column:
    """A URN that names a record by its content, so that a repeated task writes it alike."""
    digest = F.md5(F.concat_ws("|", F.lit(kind), *[F.coalesce(p.cast("string"), F.lit("-")) for p in parts]))
    cuts = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def fields(*named: tuple[str, Column | str]) -> Column:
    """Header lines; those whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(v) if isinstance(v, str) else v.cast("string")) for name, v in named]
    return F.concat_ws(BREAK, *lines)


def record(kind: Column | str, own_id: Column, block: Column, *named: tuple[str, Column | str]) -> Column:
    """A whole record, without the blank lines after it."""
    head = fields(("WARC-Type", kind), ("WARC-Record-ID", own_id), *named, ("Content-Length", F.octet_length(block)))
    return F.concat(F.lit(f"{VERSION}1{BREAK}"), head, F.lit(BLANK), block)


def one_line(text: Column) -> Column:
    """``text`` with characters that would end a header line percent-encoded."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_captures(
    pages: DataFrame,
    path: str,
    key_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    least_revisit_bytes: int = LEAST_REVISIT_BYTES,
) -> None:
    """Write each page as a capture: a response or revisit, its request, and metadata with the page's key.

    Of equal payloads of at least ``least_revisit_bytes`` bytes, the page with
    the largest key is a response.  The others are revisits: they refer to it,
    hold the HTTP header alone, and have its key in their metadata.  A null
    payload is an empty one, a null URL is left out, and a null key comes back
    null.  Rows that are equal in key and URL and payload are equal captures,
    and each is written.  Other columns are not stored.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    key = F.col(key_column)
    pages = pages.select(
        one_line(key.cast("string")).alias("key"), key.alias("rank"), one_line(F.col(url_column)).alias("url"), payload.alias("payload")
    )
    pages = pages.withColumns({"digest": F.sha1("payload"), "n_bytes": F.octet_length("payload")})
    pages = pages.withColumn("id", record_id("capture", F.col("key"), F.col("url"), F.col("digest")))
    originals = (
        pages.filter(F.col("n_bytes") >= least_revisit_bytes)
        .groupBy(F.col("digest").alias("same_digest"), F.col("n_bytes").alias("same_bytes"))
        .agg(F.max(F.struct("rank", "id")).alias("original"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
        .select(
            "same_digest",
            "same_bytes",
            F.col("original.id").alias("original"),
            one_line(F.col("original.rank").cast("string")).alias("original_key"),
        )
        .checkpoint()
    )
    if originals.count() <= BROADCAST_ROWS:  # then payloads needn't be shuffled
        originals = F.broadcast(originals)
    same = (F.col("digest") == F.col("same_digest")) & (F.col("n_bytes") == F.col("same_bytes"))
    pages = pages.join(originals, same, "left")
    revisit = F.col("original") != F.col("id")

    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    about = [("WARC-Target-URI", F.col("url")), ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))]
    concurrent = ("WARC-Concurrent-To", F.col("id"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}"),
        fields(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("n_bytes"))),
        F.lit(BLANK),
    )
    # Bytes keep their values in a string column, whatever they encode.
    response = record(
        F.when(revisit, "revisit").otherwise("response"),
        F.col("id"),
        F.when(revisit, http).otherwise(F.concat(http, F.col("payload").cast("string"))),
        *about,
        ("WARC-Payload-Digest", digest),
        ("WARC-Refers-To", F.when(revisit, F.col("original"))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", "application/http; msgtype=response"),
    )
    parts = F.regexp_extract("url", r"^[a-z]+://([^/?#]*)([^#]*)", 1), F.regexp_extract("url", r"^[a-z]+://([^/?#]*)([^#]*)", 2)
    target = F.when(F.startswith(parts[1], F.lit("/")), parts[1]).otherwise(F.concat(F.lit("/"), parts[1]))
    asked = F.concat(F.lit("GET "), F.coalesce(target, F.lit("/")), F.lit(f" HTTP/1.1{BREAK}"), fields(("Host", parts[0])), F.lit(BLANK))
    request = record(
        "request", record_id("request", F.col("id")), asked, *about, concurrent, ("Content-Type", "application/http; msgtype=request")
    )
    known = fields(("key", F.col("key")), ("original-key", F.when(revisit, F.col("original_key"))))
    metadata = record(
        "metadata", record_id("metadata", F.col("id")), known, *about, concurrent, ("Content-Type", "application/warc-fields")
    )
    records = pages.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.option("lineSep", BLANK).text(path)


# ---------------------------------------------------------------- reading


def field(head: Column | str, name: str) -> Column:
    """The value of a header line, or null; names match in any case."""
    value = F.regexp_extract(F.concat(F.lit("\n"), head if isinstance(head, Column) else F.col(head)), rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", F.rtrim(value))


def missing_bytes(value: Column) -> Column:
    """How many bytes a record lacks of its declared length; negative for the blank lines after the last one."""
    head = F.substring_index(value, BLANK, 1)
    return field(head, "Content-Length").cast("long") - (F.octet_length(value) - F.octet_length(head) - len(BLANK))


def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records from the pieces of whole files in order (``file``, ``value``, ``missing``)."""
    separator = RECORD_START.encode()
    held, missing, file = [], 0, None
    for batch in batches:
        done = []
        for path, value, lacks in zip(*[batch[c].to_pylist() for c in ("file", "value", "missing")]):
            if missing > 0 and path == file:
                held += [separator, value]
                missing -= len(separator) + len(value)
                continue
            if held:
                done.append(b"".join(held))
            held, missing, file = [value], lacks or 0, path
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], ["value"])
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["value"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in ``path``: header fields and ``block``, the record's bytes.

    Files may be compressed record by record or as a whole.  A record that
    contains the start of another is cut there by the reader; only files with
    such records are read in order, one task a file.  Without files there are
    no rows; a record without a length has an empty block.
    """
    lines = spark.read.option("lineSep", RECORD_START).text(path)
    pieces = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    pieces = pieces.withColumn("missing", missing_bytes(F.col("value")))
    # No more names than the reader has listed already.
    cut = [row["file"] for row in pieces.filter("missing > 0").select("file").distinct().collect()]
    whole = lines
    if cut:
        in_order = (
            pieces.filter(F.col("file").isin(cut))
            .withColumns({"place": F.monotonically_increasing_id(), "value": F.col("value").cast("binary")})
            .repartition("file")
            .sortWithinPartitions("file", "start", "place")
            .select("file", "value", "missing")
        )
        joined = in_order.mapInArrow(join_pieces, "value binary").select(F.col("value").cast("string").alias("value"))
        whole = pieces.filter(~F.col("file").isin(cut)).select("value").unionByName(joined)
    head = F.substring_index("value", BLANK, 1)
    size = F.coalesce(field("head", "Content-Length").cast("int"), F.lit(0))
    return (
        whole.withColumn("head", head)
        .filter(field("head", "WARC-Type").isNotNull())
        .select(
            field("head", "WARC-Type").alias("type"),
            field("head", "WARC-Record-ID").alias("record_id"),
            F.regexp_extract_all("head", F.lit(r"(?i)\nWARC-Concurrent-To:[ \t]*([^\r\n]*)"), 1).alias("concurrent_to"),
            field("head", "WARC-Refers-To").alias("refers_to"),
            field("head", "WARC-Target-URI").alias("url"),
            field("head", "WARC-Date").alias("date"),
            field("head", "WARC-Payload-Digest").alias("payload_digest"),
            F.substring(F.col("value").cast("binary"), F.octet_length("head") + len(BLANK) + 1, size).alias("block"),
        )
    )


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit, with its request and metadata.

    Columns: ``record_id``, ``record_type``, ``url``, ``date``, ``refers_to``
    (record id, for revisits), ``payload_digest`` as declared,
    ``payload_bytes`` (of the full payload, also for revisits), ``payload`` and
    ``payload_sha1`` (of the bytes stored; null for revisits), ``http_header``, ``request`` and ``metadata`` (texts
    of those records, null if there are none; of several, the least).

    ``WARC-Concurrent-To`` may stand on either side of a link.  Records that
    belong to no response are left out.
    """
    records = read_records(spark, path)
    captured = F.col("type").isin("response", "revisit")
    responses, others = records.filter(captured), records.filter(F.col("type").isin("request", "metadata"))
    others = others.select("type", "record_id", "concurrent_to", F.col("block").cast("string").alias("text"))
    named_there = responses.select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("capture"))
    named_here = others.select("type", "text", F.explode("concurrent_to").alias("capture"))
    links = named_here.unionByName(others.join(named_there, "record_id").select("type", "text", "capture"))
    sides = links.groupBy("capture").agg(
        *[F.min(F.when(F.col("type") == t, F.col("text"))).alias(t) for t in ("request", "metadata")]
    )
    http = F.substring_index(F.col("block").cast("string"), BLANK, 1)
    stored = F.expr("IF(type = 'response', substring(block, octet_length(http_header) + 5), NULL)")
    declared = field("http_header", "Content-Length").cast("long")
    # What is derived from a payload comes before the join, which then can do without the payload.
    responses = (
        responses.withColumn("http_header", http)
        .withColumn("payload", stored)
        .withColumns(
            {
                "payload_sha1": F.sha1("payload"),
                "payload_bytes": F.coalesce(F.octet_length("payload").cast("long"), declared),
            }
        )
    )
    columns = ["url", "date", "refers_to", "payload_digest", "payload_bytes", "payload", "payload_sha1", "http_header"]
    return responses.join(sides, F.col("record_id") == F.col("capture"), "left").select(
        "record_id", F.col("type").alias("record_type"), *columns, "request", "metadata"
    )
