"""Quality rules: measures of a document's own text, and lines that too many documents of a host share.

Boilerplate (menus, licence notes, cookie banners) shows as lines that recur in a large share of a
host's documents.  Such lines are removed, and a document that mostly consisted of them is rejected.

Everything is a DataFrame expression.  The only shuffles carry line hashes: distinct documents are
counted in two steps, so one line that a third of all documents share is spread over many tasks.  At most
``lines per document / max_share`` lines of a host can pass the limit, so the list of a
host's frequent lines stays short whatever its size, and documents are joined with one row per host where they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstatus.llm.tables import store
from feedstatus.llm.text import let, lines, trimmed, words

SYMBOLS = "[#*$%&|<>]"


def repeated_window_words(word_list: Column, width: int = 3) -> Column:
    """How many words lie in windows of ``width`` words that occur twice or more in the list.

    Windows are sorted by their whole hash and their position, so equal ones are neighbours.  The cost stays
    near-linear for very long texts.
    """

    def count(w: Column) -> Column:
        return let(F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(w) - width),
            lambda i: F.struct(F.xxhash64(*[F.get(w, i + k) for k in range(width)]).alias("hash"), i.alias("at")))), repeated)

    def repeated(keys: Column) -> Column:
        twice = F.filter(keys, lambda x, i: (
            x["hash"] == F.get(keys, i + 1)["hash"]) | (x["hash"] == F.get(keys, i - 1)["hash"]))
        return let(F.sort_array(F.transform(twice, lambda x: x["at"])), covered)

    def covered(starts: Column) -> Column:
        own = F.transform(
            starts, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - at, F.lit(width))))
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)

    return let(word_list, lambda w: F.when(F.size(w) > width, count(w)).otherwise(0)).cast("long")


def line_keys(text: Column) -> Column:
    """Hashes of a text's lines, in order, without regard to case and outer white space; blank lines are null."""
    blank = F.xxhash64(F.lit(""))
    return F.transform(lines(F.lower(text)), lambda x: F.nullif(F.xxhash64(trimmed(x)), blank))


def frequent_lines(docs: DataFrame, host: str, min_documents: int, max_share: float) -> DataFrame:
    """Per host, the lines found in more than the allowed number of its distinct documents.

    Exact copies of a document count once.  ``first`` is the smallest id of a document with the line.
    """
    keyed = docs.select(
        F.col(host).alias("host"), F.col("doc_id").alias("doc"), F.xxhash64("text").alias("copy"),
        F.array_compact(F.array_distinct(line_keys(F.col("text")))).alias("keys"))
    found = keyed.select("host", "doc", "copy", F.explode("keys").alias("line"))
    per_copy = found.groupBy("host", "line", "copy").agg(F.min("doc").alias("doc"))
    per_line = per_copy.groupBy("host", "line").agg(F.count("*").alias("documents"), F.min("doc").alias("first"))
    sizes = keyed.groupBy("host", "copy").agg(F.lit(1)).groupBy("host").agg(F.count("*").alias("size"))
    over = per_line.filter(F.col("documents") > min_documents).alias("l").join(
        sizes.alias("s"), F.expr("l.host <=> s.host")).filter(F.col("documents") > max_share * F.col("size"))
    return over.groupBy("l.host").agg(F.collect_list(F.struct("line", "first")).alias("frequent"))


def assess_documents(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    min_documents: int = 20,
    max_share: float = 0.05,
    min_left: float = 0.5,
) -> DataFrame:
    """One row per document with its measures, its text without frequent lines, and the verdict.

    Columns: ``document`` (the input row as a struct, so its column names cannot clash), ``clean_text``,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``removed_words``,
    ``base_failed`` and ``kept``.

    A line is removed where more than ``min_documents`` documents and more than ``max_share`` of the
    host's documents hold it; the document with the smallest id keeps it, so text that is copied many
    times is never lost altogether.  A document is rejected if it has under ``min_words`` words, if over
    ``max_repeat_share`` of its words lie in repeated three-word windows, or if under ``min_left`` of its
    words are left.  A null or empty text has no words and is rejected; documents without a host form one
    host; an empty table gives an empty result.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    text = F.col("document.text")
    # Stored first, so that its size is known when the join is planned: texts are only shuffled if the list is too large to broadcast.
    frequent = store(frequent_lines(docs, host, min_documents, max_share), "frequent-lines")
    joined = rows.join(frequent, rows["document"][host].eqNullSafe(frequent["host"]), "left").drop("host")

    def left(lines_and_keys: Column) -> Column:
        others = F.transform(
            F.filter("frequent", lambda f: ~f["first"].eqNullSafe(F.col("document.doc_id"))), lambda f: f.line)
        return let(others, lambda hot: F.transform(
            F.filter(lines_and_keys, lambda x: F.coalesce(~F.array_contains(hot, x["key"]), F.lit(True))),
            lambda x: x.line))

    cleaned = F.array_join(left(F.arrays_zip(
        lines(text).alias("line"), line_keys(text).alias("key"))), "\n")
    measured = joined.select(
        "document", words(text).alias("words"),
        F.when(F.col("frequent").isNull() | text.isNull(), text).otherwise(cleaned).alias("clean_text"),
    ).select(
        "document", "clean_text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
        let(F.filter(lines(text), lambda x: trimmed(x) != ""),
            lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"))
    judged = measured.withColumn(
        "removed_words",
        F.when(F.length("clean_text") < F.length(text), F.col("n_words") - F.size(words(F.col("clean_text"))))
        .otherwise(0).cast("long"),
    ).withColumn(
        "base_failed",
        (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words")))
    return judged.select(
        "document", "clean_text",
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "removed_words", "base_failed",
        (~F.col("base_failed") & (F.col("n_words") - F.col("removed_words") >= min_left * F.col("n_words")))
        .alias("kept"))


def keep_good_documents(docs: DataFrame, **rules) -> DataFrame:
    """The documents that pass :func:`assess_documents`, in their own columns, without frequent lines."""
    assessed = assess_documents(docs, **rules)
    # A plain filter would be pushed below the measures and compute them a second time.
    kept = assessed.select(F.explode(F.when(F.col("kept"), F.array(F.struct("document", "clean_text")))).alias("row"))
    return kept.select(*[
        F.col("row.clean_text").alias(c) if c == "text" else F.col("row.document")[c].alias(c) for c in docs.columns])
