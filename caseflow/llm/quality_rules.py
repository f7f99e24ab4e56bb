"""Quality rules judged per document and per web host, in built-in functions only.

A document fails by itself if it is very short or mostly repeats itself. A host
fails if its documents do so often. A host with few documents says little, so
its failure rate is drawn towards that of all hosts: by a beta prior whose
strength comes from how much the hosts' rates differ beyond chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.session import checkpoint_root, materialize
from caseflow.sources.tables import read_table

BLANK = r"[ \t-\r]"
RULES = {
    "short": "n_words < 20",
    "repeated": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 30 * word_chars",
}

STRONGEST = 1e6  # documents that the overall rate counts for where hosts differ by chance alone


def _with(value: Column, use) -> Column:
    """Apply ``use`` to a value that is computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, size: int = 8) -> Column:
    """How many words lie in a run of ``size`` words that the array holds at least twice."""
    def starts(runs: Column) -> Column:
        order = F.sort_array(F.transform(runs, lambda run, k: F.struct(run.alias("run"), k.alias("at"))))
        return _with(order, lambda seen: F.sort_array(F.transform(F.filter(seen, lambda x, k: (
            F.coalesce(F.get(seen, k - 1)["run"] == x["run"], F.lit(False))
            | F.coalesce(F.get(seen, k + 1)["run"] == x["run"], F.lit(False)))), lambda x: x["at"])))

    def covered(found: Column) -> Column:
        steps = F.transform(found, lambda at, k: F.least(F.lit(size), F.coalesce(F.get(found, k + 1) - at, F.lit(size))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def count(hashes: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(hashes) - size + 1),
                           lambda k: F.xxhash64(F.slice(hashes, k, size)))
        return _with(runs, lambda held: F.when(F.size(F.array_distinct(held)) == F.size(held), F.lit(0).cast("long"))
                     .otherwise(_with(starts(held), covered)))

    return _with(F.transform(words, lambda word: F.xxhash64(word)),
                 lambda hashes: F.when(F.size(hashes) <= size, F.lit(0).cast("long")).otherwise(count(hashes)))


def text_measures(docs: DataFrame, host: str) -> DataFrame:
    """``doc_id``, host and the counts that the rules read, from whole texts; a null text is empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, f"{BLANK}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    measured = docs.select(
        "doc_id", F.col(host).alias("host"), (F.length(text) - F.regexp_count(text, F.lit(BLANK))).alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        _with(lines, lambda held: F.size(held) - F.size(F.array_distinct(held))).alias("n_dup_lines"),
        _with(words, lambda held: F.struct(F.size(held).alias("n"), repeated_words(held).alias("repeated"))).alias("words"))
    return measured.select("doc_id", "host", F.col("words.n").cast("long").alias("n_words"),
                           *[F.col(c).cast("long").alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines")],
                           F.col("words.repeated").alias("n_repeat_words"))


def prior_strength(hosts: int, documents: int, squares: float, fails: int, spread: float) -> float:
    """How many documents the overall failure rate counts for beside a host's own.

    ``squares`` sums the hosts' squared numbers of documents, ``spread`` their
    squared numbers of failures divided by their documents. What chance alone
    spreads the hosts' rates by is taken off first, so hosts of one document
    each, which cannot show a rate of their own, are all judged by the overall one.
    """
    if not 0 < fails < documents:
        return STRONGEST
    rate = fails / documents
    surplus = (spread - rate * fails) / (rate * (1 - rate)) - (hosts - 1)
    room = documents - squares / documents - (hosts - 1)
    if surplus <= 0 or room <= 1e-9 * documents:
        return STRONGEST
    return min(STRONGEST, max(1.0, room / surplus - 1))


def host_verdicts(measured: DataFrame, most: float) -> DataFrame:
    """Each host's shrunken failure rate per rule, and whether one exceeds ``most``."""
    fails = {name: F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()}
    hosts = measured.groupBy("host").agg(F.count(F.lit(1)).alias("documents"), *fails.values())
    size = F.col("documents").cast("double")
    spreads = [column for name in RULES for column in (F.sum(name), F.sum(F.col(name) * F.col(name) / size))]
    count, documents, squares, *found = hosts.agg(F.count(F.lit(1)), F.sum("documents"), F.sum(size * size), *spreads).first()
    for name, failed, spread in zip(RULES, found[::2], found[1::2]):
        strength = prior_strength(count, documents or 0, squares or 0.0, failed or 0, spread or 0.0)
        rate = failed / documents if documents else 0.0
        hosts = hosts.withColumn(f"{name}_rate", (F.col(name) + rate * strength) / (F.col("documents") + strength))
    return hosts.select("host", F.greatest(*[f"{name}_rate" for name in RULES]).alias("host_rate")).withColumn(
        "host_failed", F.col("host_rate") > most)


def quality_verdicts(docs: DataFrame, host: str = "source", most: float = 0.5) -> DataFrame:
    """Whether each row of ``docs`` is kept, with the counts and the host's rate behind it.

    A document is dropped if it fails alone (too short or repetitive) or if its
    host fails, that is, if over ``most`` of the host's documents are expected
    to break one rule. Rows without a host share one.
    """
    checkpoint_root(docs.sparkSession)
    measured = materialize(text_measures(docs, host))
    hosts = host_verdicts(measured, most).withColumnRenamed("host", "judged")
    alone = F.expr(f"{RULES['short']} or {RULES['repeated']}")
    return (measured.join(hosts, F.col("host").eqNullSafe(F.col("judged")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    alone.alias("base_failed"), (~alone & ~F.col("host_failed")).alias("kept"), "host", "host_rate"))


def quality_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the whole ``documents`` table, with ``source`` as the host."""
    return quality_verdicts(read_table(spark, folder, "documents"))
