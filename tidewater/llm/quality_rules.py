"""Quality rules over single texts and over the lines that documents of a host share.

Built from Spark SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import LOWER, UPPER, ascii_lower, whole_text
from tidewater.session import new_scratch_folder

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: A line is boilerplate if more than this share of a host's different texts hold it, and more than so many.
MAX_LINE_SHARE, MIN_LINE_DOCS = 0.01, 10
#: A document is depleted if boilerplate makes up more than this share of its words.
MAX_REMOVED_SHARE = 0.7
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than white space, in order."""
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Number of words inside windows of ``width`` words that stand twice or more in ``words``."""

    def covered(windows: Column) -> Column:
        # Windows by hash and place; a window repeats if a neighbour in that order has its hash.
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(o: Column) -> Column:
            def repeats(x: Column, k: Column) -> Column:
                before, after = F.get(o, k - 1)["h"], F.get(o, k + 1)["h"]
                return F.when((before == x["h"]) | (after == x["h"]), x["i"])

            return F.array_sort(F.array_compact(F.transform(o, repeats)))

        def total(p: Column) -> Column:
            steps = F.transform(p, lambda i, k: F.least(F.lit(width), F.coalesce(F.get(p, k + 1) - i, F.lit(width))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return let(let(ordered, places), total)

    def windows(w: Column) -> Column:
        return F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (width - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]),
        )

    def count(h: Column) -> Column:
        return F.when(F.size(h) == F.size(F.array_distinct(h)), 0).otherwise(covered(h))

    return let(let(words, windows), count)


def line_key(line: Column) -> Column:
    """Equal for lines that differ only in the case of A-Z, white space and digits."""
    return F.xxhash64(F.translate(ascii_lower(line), SPACES + "0123456789", ""))


def without_lines(text: Column, keys: Column) -> Column:
    """``text`` without the lines that have words and one of the ``keys``; null keys leave it whole."""
    left = F.filter(
        F.split(text, "\n"), lambda line: (F.translate(line, SPACES, "") == "") | ~F.array_contains(keys, line_key(line))
    )
    return F.when(keys.isNull(), text).otherwise(F.array_join(left, "\n"))


def base_measures(docs: DataFrame) -> DataFrame:
    """Measures of each ``text`` by itself, which stays; ``docs`` holds ``doc_id``, ``text`` and ``host``."""
    text = F.col("text")
    blank = F.translate(text, SPACES, "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    return docs.select(
        "doc_id",
        "text",
        "host",
        let(words_of(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_window_words(w).cast("long").alias("r"))).alias("w"),
        F.char_length(blank).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select(
        "doc_id",
        "text",
        "host",
        F.col("w.n").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.col("w.r").alias("n_repeat_words"),
    )


def line_keys(text: Column) -> Column:
    """The :func:`line_key` of each line of ``text`` that has words."""
    # Translated as a whole: capitals have a partner, white space within lines has none and goes.
    lines = F.split(F.translate(text, UPPER + SPACES.replace("\n", ""), LOWER), "\n")
    return F.transform(F.array_remove(lines, ""), lambda line: F.xxhash64(F.translate(line, "0123456789", "")))


def shared_lines(docs: DataFrame, max_docs: int | None) -> DataFrame:
    """``h`` and ``host_keys``: keys of a host's lines above ``max_docs``, or above the limit that suits its size.

    A host's documents are counted by different texts, so copies of one text do not make its lines boilerplate.
    """
    # Written once, since both the lines and the texts of a host are counted: one small row for each line.
    per_text = (
        docs.select("host", F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct(line_keys(F.col("text")))).alias("line_key"))
        .distinct()
        .checkpoint()
    )
    counts = (
        per_text.groupBy(F.col("host").alias("h"), F.col("line_key").alias("l"))
        .count()
        .filter(F.col("count") > (MIN_LINE_DOCS if max_docs is None else max_docs))
    )
    if max_docs is None:
        # Smaller hosts have the least limit, so only large ones are looked up.
        large = (
            per_text.select("host", "text_key")
            .distinct()
            .groupBy("host")
            .agg((MAX_LINE_SHARE * F.count("*")).alias("limit"))
            .filter(F.col("limit") > MIN_LINE_DOCS)
        )
        counts = counts.join(large, F.col("h").eqNullSafe(F.col("host")), "left").filter(
            F.col("limit").isNull() | (F.col("count") > F.col("limit"))
        )
    return counts.groupBy("h").agg(F.collect_set("l").alias("host_keys"))


def quality_rules(
    docs: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
    host_column: str = "source",
    max_docs_per_line: int | None = None,
    max_removed_share: float = MAX_REMOVED_SHARE,
) -> DataFrame:
    """Measure every document and decide which to keep.

    Returns one row per input row with the measures of :func:`base_measures`,
    ``n_removed`` (words in lines that too many documents of the host share),
    ``kept_text`` (the text without those lines),
    ``base_failed`` (too few words, or mostly repeated ones) and ``kept``: not
    failed, and not depleted by the removal of those lines.  Without
    ``max_docs_per_line``, the limit is a share of the host's different texts.

    A null text is an empty one and fails; a null host is a host of its own.
    Rows that agree in id and text get equal verdicts, also with null ids.  An
    empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        whole_text(text_column).alias("text"),
        F.col(host_column).cast("string").alias("host"),
    )
    # Read back from files, so that Spark knows the size and broadcasts the table only if it is small.
    folder = new_scratch_folder(docs.sparkSession, "shared_lines")
    shared_lines(rows, max_docs_per_line).write.parquet(folder)
    shared = docs.sparkSession.read.parquet(folder)
    own = F.array_intersect(line_keys(F.col("text")), F.col("host_keys"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        base_measures(rows)
        .join(shared, F.col("host").eqNullSafe(F.col("h")), "left")
        .withColumn("line_keys", F.when(F.col("host_keys").isNotNull(), own))
        .withColumn("line_keys", F.when(F.size("line_keys") > 0, F.col("line_keys")))
        .withColumn("kept_text", without_lines(F.col("text"), F.col("line_keys")))
        .withColumn(
            "n_removed",
            F.when(F.col("line_keys").isNull(), 0).otherwise(F.col("n_words") - F.size(words_of(F.col("kept_text")))).cast("long"),
        )
        .drop("h", "host", "host_keys", "text", "line_keys")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("n_removed") <= max_removed_share * F.col("n_words")))
    )
