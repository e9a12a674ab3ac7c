"""Text rules per document, and verdicts on the hosts that documents come from.

Each text is measured by built-in expressions.  Rule failures are then
counted per host.  A host's failure rate is drawn towards the rate of all
hosts by a beta prior that is fitted to them, so that a host with three
documents is not condemned by two of them; documents of a host that still
fails go with it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.llm.common import read
from rowkeeper.session import cut

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.5
#: A host whose shrunken failure rate is above this is rejected.
MAX_HOST_FAILURES = 0.6


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text."""
    def windows(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0)))
        return F.sort_array(F.transform(starts, lambda x, i: F.struct(
            F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)).alias("window"), i.alias("at"))))

    def repeated(w: Column) -> Column:
        twice = F.filter(w, lambda x, i: F.coalesce(x["window"] == F.get(w, i - 1)["window"], F.lit(False))
                         | F.coalesce(x["window"] == F.get(w, i + 1)["window"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))),
                           F.lit(0).cast("long"), lambda total, x: total + x)

    hashes = F.transform(words, lambda x: F.xxhash64(x))
    return _let(_let(_let(hashes, windows), repeated), covered)


def text_measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id, host`` and the measures of each text; a NULL text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", F.coalesce(F.col(host), F.lit("")).alias("host"), text.alias("text"),
                        F.filter(F.split(text, SPACES), lambda w: w != "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    return split.select(
        "doc_id", "host", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"))


def host_verdicts(measures: DataFrame) -> DataFrame:
    """``host, host_failures, host_rejected`` from documents with a flag ``failed``.

    The prior's mean and weight follow from the mean and variance of the
    hosts' failure rates.
    """
    hosts = (measures.groupBy("host", F.hash("host").alias("_key_hash"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("bad")).drop("_key_hash"))
    mean, var = F.col("mean"), F.col("var")
    prior = (hosts.agg((F.sum("bad") / F.sum("n")).alias("mean"),
                       F.coalesce(F.var_samp(F.col("bad") / F.col("n")), F.lit(0.0)).alias("var"))
             .select("mean", F.greatest(F.lit(1.0), F.least(F.lit(1000.0), F.coalesce(
                 F.try_divide(mean * (1 - mean), var) - 1, F.lit(1000.0)))).alias("weight")))
    rate = (F.col("bad") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return (hosts.crossJoin(F.broadcast(prior))  # the prior is one row
            .select("host", rate.alias("host_failures"), (rate > MAX_HOST_FAILURES).alias("host_rejected")))


def judge_quality(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures, rule outcome and final verdict of every document.

    A document is dropped if it has fewer than 50 words, if more than half of
    its words lie in repeated 3-word windows, or if its host is rejected.
    Documents with a NULL host form one host.
    """
    words = F.col("n_words")
    base = (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * words)
    measures = cut(text_measures(docs, host).withColumn("base_failed", base)
                   .withColumn("failed", base | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * words)))
    return (measures.join(host_verdicts(measures), "host", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False))).alias("kept"),
                    "host_failures"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether it and its source pass."""
    return judge_quality(read(spark, root, "documents"))
