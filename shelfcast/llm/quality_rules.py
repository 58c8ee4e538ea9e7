"""Quality rules on documents, and verdicts on the hosts that they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import lookup, whole_text, words
from shelfcast.session import cut_lineage

#: Words in a window that is looked for again in the same text.
WINDOW = 5

#: A document breaks a rule where the expression is true.
RULES = {
    "too_short": "n_words < 10",
    "repeats_itself": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeats_lines": "100 * n_dup_lines > 30 * n_lines",
}

#: The rules that reject a document by themselves.
BASE_RULES = ("too_short", "repeats_itself")

#: A host is rejected if, after shrinking, more than this share of its documents breaks one rule.
HOST_LIMIT = 0.5

#: Bounds of the prior's weight, in documents.
PRIOR_WEIGHT = (2.0, 1_000.0)


def _repeated_places() -> Column:
    """Places of the windows that occur twice or more, in order.  In ``ranked``, which is
    sorted by hash, equal windows stand side by side."""
    def repeated(x: Column, i: Column) -> Column:
        return (F.get("ranked", i - 1)["gram"].eqNullSafe(x["gram"])
                | F.get("ranked", i + 1)["gram"].eqNullSafe(x["gram"]))

    return F.array_sort(F.transform(F.filter("ranked", repeated), lambda x: x["at"]))


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts over each whole text: ``doc_id, source, n_words, word_chars, n_symbols, n_lines,
    n_dup_lines, n_repeat_words``, one row per input row; a null text has none of anything.

    Everything is counted inside the row, without a shuffle.  Windows of words are compared
    by 64-bit hash.  A repeated window covers the words before the next one, or all its own.
    """
    text = whole_text()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    gram = F.transform(F.sequence(F.lit(0), F.col("n_words") - WINDOW),
                       lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))
    ranked = F.sort_array(F.transform("grams", lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
    covered = F.aggregate(
        F.transform("places", lambda p, i: F.least(F.coalesce(F.get("places", i + 1) - p, F.lit(WINDOW)),
                                                   F.lit(WINDOW))),
        F.lit(0), lambda total, n: total + n)
    return (docs
            .select("doc_id", "source", words(text).alias("words"), lines.alias("lines"),
                    F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"))
            .select("doc_id", "source", "n_symbols", "words", F.size("words").alias("n_words"),
                    F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
            .withColumn("grams", F.when(F.col("n_words") >= WINDOW, gram)).drop("words")
            .withColumn("ranked", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), ranked))
            .drop("grams")
            .withColumn("places", _repeated_places()).drop("ranked")
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("places")
            .withColumn("n_words", F.col("n_words").cast("long")))


def _prior_weight(mean: float, variance: float, chance: float) -> float:
    """The weight, in documents, of the beta prior under which hosts' rates vary like this.

    ``chance`` is the mean of one over a host's documents.  Of the greatest possible variance,
    ``mean * (1 - mean)``, chance alone makes up that share; true differences make up
    ``1 / (weight + 1)`` of the rest.
    """
    most = mean * (1 - mean)
    true_share = (variance / most - chance) / (1 - chance) if most > 0 and chance < 1 else 0.0
    return min(max(1 / true_share - 1, PRIOR_WEIGHT[0]), PRIOR_WEIGHT[1]) if true_share > 0 else PRIOR_WEIGHT[1]


def host_verdicts(counts: DataFrame) -> DataFrame:
    """``source, host_kept`` for each host, from counted documents; a null host is one of its own.

    Each rule's failure rate per host is shrunk towards all hosts' mean with a beta prior, so that
    a host with few documents needs more evidence.  The prior's weight follows from how much
    the hosts differ beyond the chance variation of their few documents.  Only its two
    numbers per rule pass the driver.
    """
    hosts = cut_lineage(counts.groupBy("source").agg(
        F.count("*").alias("docs"),
        *[F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()]))
    moments = hosts.agg(
        F.avg(1 / F.col("docs")).alias("chance"),
        *[F.avg(F.col(name) / F.col("docs")).alias(f"{name}_mean") for name in RULES],
        *[F.var_pop(F.col(name) / F.col("docs")).alias(f"{name}_var") for name in RULES]).first()
    kept = F.lit(True)
    for name in RULES:
        mean = moments[f"{name}_mean"] or 0.0
        weight = _prior_weight(mean, moments[f"{name}_var"] or 0.0, moments["chance"] or 1.0)
        kept &= (F.col(name) + weight * mean) / (F.col("docs") + weight) <= HOST_LIMIT
    return hosts.select("source", kept.alias("host_kept"))


def apply_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdict of each document: the columns of ``text_counts``, ``base_failed``,
    ``host_kept`` and ``kept``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, the host; its other columns are left
    out.  A document stays if it breaks no base rule and its host stays.
    """
    counts = cut_lineage(text_counts(docs))
    base_failed = F.expr(" or ".join(f"({RULES[name]})" for name in BASE_RULES))
    return (lookup(counts, cut_lineage(host_verdicts(counts)), "source")
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("host_kept")))
