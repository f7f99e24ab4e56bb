"""Mix documents to target shares of several marginals, in built-in functions only.

Raking (iterative proportional fitting) scales the tokens to keep of the cells
source x language x topic to each marginal's targets in turn until all hold.
Each document is then drawn with its cell's probability.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.session import checkpoint_root, materialize
from caseflow.sources.tables import read_table

MARGINALS = ("source", "lang", "topic")
BROADCAST_CELLS = 100_000


def text_topic(text: Column) -> Column:
    """A coarse topic for texts that carry none: what they are mostly about or made of."""
    return (F.when(text.contains("License") | text.contains("rights reserved"), "licences")
            .when(text.contains(" | "), "tables")
            .when(F.regexp_like(text, F.lit("[0-9]{4}")), "records")
            .otherwise("prose"))


def with_cells(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``cell`` (a struct of the marginals) and ``tokens`` (white-space words)."""
    text = F.coalesce("text", F.lit(""))
    cell = F.struct("source", "lang", text_topic(text).alias("topic"))
    return docs.withColumns({"cell": cell, "tokens": F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long")})


def with_targets(cells: DataFrame, name: str, keep: float, power: float) -> DataFrame:
    """Add ``<name>_target``: how many tokens to keep of each value of a marginal.

    Targets are proportional to the value's tokens raised to ``power`` (below 1
    this lifts small values), but no value gives more than it has: what one lacks
    is shared by the others, so that all targets sum to ``keep`` of all tokens.
    """
    held = cells.groupBy(name).agg(F.sum("tokens").cast("double").alias("held"))
    part = F.pow("held", F.lit(power))
    # values in order of the factor that would use them up; those before the right factor are kept whole
    order = held.groupBy((F.col("held") / part).alias("full")).agg(F.sum("held").alias("held"), F.sum(part).alias("part"))
    before = Window.orderBy("full").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.coalesce(F.sum("held").over(before), F.lit(0.0))
    rest = F.sum("part").over(Window.orderBy(F.desc("full")).rowsBetween(Window.unboundedPreceding, 0))
    total = held.agg(F.sum("held")).first()[0] or 0.0
    factor = (order.select("full", ((F.lit(keep * total) - whole) / rest).alias("factor")).where("factor <= full")
              .agg(F.min_by("factor", "full")).first()[0])
    within = F.sum("tokens").over(Window.partitionBy(name)).cast("double")
    target = within if factor is None else F.least(within, F.pow(within, F.lit(power)) * factor)
    return cells.withColumn(f"{name}_target", target)


def rake(cells: DataFrame, keep: float, power: float, rounds: int = 50, tolerance: float = 2e-3) -> tuple[DataFrame, float]:
    """Add ``kept``, the expected tokens kept of each cell, so that every marginal meets its targets.

    No cell keeps more than its ``tokens``: this bound is part of each step.
    Stops when all marginals are within ``tolerance`` of their targets, or after
    ``rounds`` where the filled cells allow no solution. The second result is the
    widest gap left, relative to its target.
    """
    for name in MARGINALS:
        cells = with_targets(cells, name, keep, power).withColumn(f"{name}_held", F.sum("tokens").over(Window.partitionBy(name)))
    # where a marginal needs all of a value's tokens, its cells are kept whole and only the others are scaled
    whole = F.greatest(*[F.col(f"{name}_target") / F.col(f"{name}_held") for name in MARGINALS]) > 1 - 1e-9
    cells = materialize(cells.withColumn("whole", whole).withColumn("factor", F.lit(float(keep))))
    scaled = F.when(F.col("whole"), 0.0).otherwise(F.least(F.lit(1.0), F.col("factor")) * F.col("tokens"))
    fixed, gap = F.when(F.col("whole"), F.col("tokens")).otherwise(0), 0.0
    for _ in range(0, rounds, 5):
        for _ in range(5):
            for name in MARGINALS:
                value = Window.partitionBy(name)
                share = F.try_divide(F.col(f"{name}_target") - F.sum(fixed).over(value), F.sum(scaled).over(value))
                # small steps keep a target that is out of reach from emptying its cells for good
                step = F.greatest(F.lit(0.1), F.least(F.lit(10.0), F.coalesce(share, F.lit(1.0))))
                cells = cells.withColumn("factor", F.least(F.lit(1.0), F.col("factor")) * step)
        cells = materialize(cells)
        gaps = [F.abs(F.sum(scaled + fixed).over(Window.partitionBy(n)) / F.col(f"{n}_target") - 1) for n in MARGINALS]
        gap = cells.select(F.greatest(*gaps).alias("gap")).agg(F.max("gap")).first()[0] or 0.0
        if gap < tolerance:
            break
    return cells.withColumn("kept", scaled + fixed), gap


def sampling_cells(measured: DataFrame, keep: float, power: float) -> DataFrame:
    """Each cell's sampling probability, so that ``keep`` of all tokens remain in their target shares.

    Warns if the filled cells cannot meet the targets within 1 %.
    """
    cells = materialize(measured.where("tokens > 0").groupBy("cell").agg(F.sum("tokens").alias("tokens"))
                        .select("cell", "cell.*", "tokens"))
    cells, gap = rake(cells, keep, power)
    if gap > 0.01:
        warnings.warn(f"the documents cannot meet the target shares: one is off by {gap:.1%}", stacklevel=3)
    return cells.select(F.col("cell").alias("drawn"), (F.col("kept") / F.col("tokens")).alias("chance"))


def mix(docs: DataFrame, keep: float = 0.8, power: float = 0.7, seed: int = 7) -> DataFrame:
    """``docs`` with ``cell``, ``tokens``, ``probability`` and ``sampled``, which replace columns of these names.

    The draw depends on the row's id and text alone, so a repeated run or a
    lost task draws the same rows. Null marginals are values of their own. A
    text without words has probability 0.
    """
    checkpoint_root(docs.sparkSession)
    added = ["cell", "tokens", "probability", "sampled"]
    own = [c for c in docs.columns if c not in added]
    measured = with_cells(docs.select(own))
    cells = sampling_cells(measured.select("cell", "tokens"), keep, power)
    if cells.count() <= BROADCAST_CELLS:
        cells = F.broadcast(cells)
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    chance = F.when(measured["tokens"] > 0, cells["chance"]).otherwise(0.0)
    return measured.join(cells, measured["cell"] == cells["drawn"], "left").select(
        *[measured[c] for c in [*own, "cell", "tokens"]], chance.alias("probability"), (draw < chance).alias("sampled"))


def mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the table with its cell, its probability and whether it is drawn."""
    return mix(read_table(spark, folder, "documents")).select("doc_id", "cell.*", "tokens", "probability", "sampled")


def sample(docs: DataFrame) -> DataFrame:
    """The documents drawn, with their own columns, whatever their names."""
    row = docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("row"))
    return mix(row).where("sampled").select("row.*")
