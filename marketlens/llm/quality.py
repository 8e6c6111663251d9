"""Quality of documents: repetition, symbols and lines shared across a host.

Statistics of each text come from its words and lines alone. Lines that
recur in many documents of one host (menus, notices, templates) count as
boilerplate: they are taken out of the text, and a document that is little
else is rejected. Everything runs as built-in functions on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.runtime import run_folder

SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MARK_CHARS = 20  # at either end of a line
ALL = 1 << 30  # more than an array holds


def words_of(text: Column) -> Column:
    """Words between ASCII white space; none for null texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def _without(text: Column, chars: str) -> Column:
    return F.length(F.translate(text, chars, ""))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words (all replaced where they exist; zeros for null texts).

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` the words in any run of eight that the text has twice.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumn("__words", words_of(F.col(text))).withColumn("__lines", lines)
    n = F.size("__words")
    out = out.withColumns({
        "n_words": n.cast("long"),
        "word_chars": _without(whole, SPACE_CHARS).cast("long"),
        "n_symbols": (F.length(whole) - _without(whole, SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__runs": F.when(
            n >= WINDOW,
            F.transform(
                F.sequence(F.lit(1), n - WINDOW + 1),
                lambda i: F.xxhash64(F.slice(F.col("__words"), i, F.lit(WINDOW))),
            ),
        ),
    })
    # Only texts that repeat a run need the positions of equal runs.
    repeats = F.size(F.array_distinct("__runs")) < F.size("__runs")
    out = out.withColumn(
        "__sorted",
        F.when(repeats, F.sort_array(F.transform("__runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    equal = F.filter(
        F.zip_with(
            "__sorted", F.slice("__sorted", 2, ALL),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
        ),
        lambda pair: pair.isNotNull(),
    )
    out = out.withColumn("__starts", F.sort_array(F.array_distinct(F.flatten(equal))))
    covered = F.aggregate(
        F.zip_with(
            "__starts", F.slice("__starts", 2, ALL),
            lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)),
        ),
        F.lit(0), lambda total, words: total + words,
    )
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "__words", "__lines", "__runs", "__sorted", "__starts"
    )


def _plain(line: Column) -> Column:
    return F.lower(F.trim(line))


def _stored(df: DataFrame, job: str) -> DataFrame:
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def recurring_lines(
    docs: DataFrame,
    key: str,
    host: str,
    text: str = "text",
    least_documents: int = 5,
    least_share: float = 0.1,
) -> DataFrame:
    """``key``, ``host`` and ``shared_lines`` (hashes) of the documents with
    lines that recur on their host.

    A line recurs when more than ``least_documents`` distinct documents of its
    host have it, in any case and spacing at its ends. Copies are no distinct
    documents. So a document counts for a line only by another line of its own:
    one that at most half as many documents have, in whole or edited at one end.
    Documents whose own lines begin or end alike count once, and those that count
    must be ``least_share`` of all that have the line, as a few copies are edited
    at both ends. A null host is a host of its own, "".
    """
    lines = (
        docs.select(F.col(key).alias("key"), F.coalesce(F.col(host), F.lit("")).alias("host"), F.explode(F.split(text, "\n")).alias("line"))
        .select("key", "host", _plain(F.col("line")).alias("line"))
        .where(F.translate("line", SPACE_CHARS, "") != "")
    )
    lines = _stored(
        lines.select(
            "key", "host", F.xxhash64("line").alias("line"), F.length("line").alias("size"),
            F.xxhash64(F.left("line", F.lit(MARK_CHARS))).alias("head"),
            F.xxhash64(F.right("line", F.lit(MARK_CHARS)), F.lit(1)).alias("tail"),
        ),
        "lines",
    )
    often = _stored(
        lines.groupBy("host", "line").agg(F.count("*").alias("having"), F.first("head").alias("head"), F.first("tail").alias("tail"))
        .where(F.col("having") > least_documents),
        "often_lines",
    )
    alike = often.select("host", "having", F.explode(F.array("head", "tail")).alias("end")).groupBy("host", "end").agg(F.max("having").alias("alike"))
    own = (
        lines.join(alike.withColumnsRenamed({"end": "head", "alike": "heads"}), ["host", "head"], "left")
        .join(alike.withColumnsRenamed({"end": "tail", "alike": "tails"}), ["host", "tail"], "left")
        .select("key", "host", "size", "head", "tail", F.coalesce(F.greatest("heads", "tails"), F.lit(1)).alias("alike"))
        .groupBy("key", "host").agg(F.max(F.struct((-F.col("alike")).alias("rarity"), "size", "head", "tail")).alias("own"))
        .select("key", "host", (-F.col("own.rarity")).alias("alike"), "own.head", "own.tail")
    )
    having = _stored(lines.select("key", "host", "line").join(often.select("host", "line", "having"), ["host", "line"]), "having_lines")
    recurring = (
        having.join(own, ["key", "host"]).where(2 * F.col("alike") <= F.col("having"))
        .groupBy("host", "line", "having").agg(
            F.count_distinct("head").alias("heads"), F.count_distinct("tail").alias("tails")
        )
        .where(F.least("heads", "tails") > F.greatest(F.lit(least_documents), least_share * F.col("having")))
        .select("host", "line")
    )
    return having.join(recurring, ["host", "line"]).groupBy(F.col("key").alias(key), F.col("host").alias(host)).agg(
        F.collect_set("line").alias("shared_lines")
    )


def judge_quality(
    docs: DataFrame,
    key: str = "doc_id",
    host: str = "source",
    text: str = "text",
    least_words: int = 20,
    most_repeated: float = 0.3,
    least_own: float = 0.2,
) -> DataFrame:
    """``docs`` with the statistics of ``text_statistics``, ``own_text``,
    ``base_failed`` and ``kept``.

    ``own_text``: the text without the lines that recur on its host.
    ``base_failed``: under ``least_words`` words, or more than
    ``most_repeated`` of them repeated. ``kept`` also needs ``least_words``
    words, and ``least_own`` of all words, in the own text.
    """
    shared = recurring_lines(docs, key, host, text).select(
        F.col(key).alias("__key"), F.col(host).alias("__host"), F.col("shared_lines").alias("__shared")
    )
    # Has a row for most documents of a host with notices, so it grows with them: never broadcast.
    shared = _stored(shared, "shared_lines").hint("merge")
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > round(100 * most_repeated) * F.col("n_words")
    )
    own_lines = F.filter(
        F.split(text, "\n"), lambda line: ~F.array_contains("__shared", F.xxhash64(_plain(line)))
    )
    own = F.size(words_of(F.col("own_text")))
    return (
        text_statistics(docs, text)
        .join(shared, (F.col(key) == F.col("__key")) & (F.coalesce(F.col(host), F.lit("")) == F.col("__host")), "left")
        .withColumn("own_text", F.when(F.col("__shared").isNull(), F.col(text)).otherwise(F.array_join(own_lines, "\n")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (own >= least_words) & (own >= least_own * F.col("n_words")))
        .drop("__key", "__host", "__shared")
    )
