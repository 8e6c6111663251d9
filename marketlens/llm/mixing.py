"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic. The cells' token
weights are raked: scaled to each set of target shares in turn until all hold
at once. A document's probability follows its cell's weight, and a hash of
its key decides, so a repeated task draws the same sample. Everything runs as
built-in functions on the JVM; only per-cell sums are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.runtime import run_folder

# The first topic whose words a text has; the others are general prose.
TOPIC_WORDS = {
    "legal": r"(?i)\b(?:licen[cs]e|copyright|warranty|liability)\b",
    "technical": r"(?i)\b(?:https?://|token|password|api[_-]?key|select|import)\b",
}
OTHER = "other"

LEAST_SHARE = 0.001  # of all tokens; a scarcer source, language or topic doesn't steer the mix
MOST_WEIGHT = 10.0  # so a sample has a tenth of the tokens at least, unless less is asked for

# Every source alike, half of all tokens English, little legal and technical text.
BALANCED = {"source": {}, "lang": {"en": 0.5}, "topic": {"legal": 0.03, "technical": 0.02}}


def topic_of(text: Column) -> Column:
    """``legal``, ``technical`` or ``general``, by the words of the whole text."""
    found = F.lit(None).cast("string")
    for topic, words in TOPIC_WORDS.items():
        found = F.coalesce(found, F.when(text.rlike(words), topic))
    return F.coalesce(found, F.lit("general"))


def estimated_tokens(text: Column) -> Column:
    """Four bytes to a token, at least one; none for null texts."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def rake(cells: DataFrame, targets: dict[str, dict[str, float]], rounds: int) -> DataFrame:
    """``cells`` with ``weight``: ``tokens`` scaled so that each column of
    ``targets`` has its target shares, as far as bounded weights allow.

    Values that a target doesn't name share what it leaves over, in
    proportion to their tokens; an empty target asks for equal shares of all
    values present. Targets for absent values are spread over the rest, and so
    are those for values with less than ``LEAST_SHARE`` of all tokens. No
    cell weighs more than ``MOST_WEIGHT`` times its tokens; the others make up
    for what that leaves open.
    """
    everything = Window.partitionBy(F.lit(0))
    natural = F.col("tokens") / F.sum("tokens").over(everything)
    cells = cells.withColumn("__natural", natural).withColumn("weight", F.col("__natural"))
    goals = []
    for column, shares in targets.items():
        own = Window.partitionBy(column)
        goal, part = f"__goal_{column}", f"__part_{column}"
        cells = cells.withColumn(part, F.sum("__natural").over(own)).withColumn(goal, 1 / F.count("*").over(own))
        steers = F.col(part) >= LEAST_SHARE
        if shares:
            named = F.create_map(*[F.lit(x) for item in shares.items() for x in item])
            left = max(0.0, 1.0 - sum(shares.values()))
            unnamed = F.sum(F.when(steers & ~F.col(column).isin(*shares), F.col("__natural"))).over(everything)
            share = F.coalesce(named[F.col(column)], left * F.col(part) / unnamed)
        else:
            share = 1 / F.sum(F.when(steers, F.col(goal))).over(everything)
        scarce = F.coalesce(F.sum(F.when(~steers, F.col("__natural"))).over(everything), F.lit(0.0))
        cells = cells.withColumn(goal, F.when(steers, share * (1 - scarce))).drop(part)
        goals.append((column, goal, own))
    most = MOST_WEIGHT * F.col("__natural")
    for _ in range(rounds):
        for column, goal, own in goals:
            scaled = F.col("weight") * F.col(goal) / F.sum("weight").over(own)
            cells = cells.withColumn("weight", F.least(F.coalesce(scaled, F.col("weight")), most))
    total = F.sum("weight").over(everything)
    for _ in range(3):
        cells = cells.withColumn("weight", F.least(F.col("weight") / total, most))
    return cells.withColumn("weight", F.col("weight") / total).drop("__natural", *[g for _, g, _ in goals])


def mix(
    docs: DataFrame,
    targets: dict[str, dict[str, float]],
    keep: float = 0.5,
    key: str = "doc_id",
    text: str = "text",
    rounds: int = 12,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with n_tokens, weight, probability and sampled (replaced where
    they exist).

    ``targets`` maps columns of ``docs`` to target shares of tokens by value.
    ``weight`` is what a token of the document's cell counts in the mix.
    ``probability`` is proportional to it, at a rate that keeps about the
    share ``keep`` of all tokens, or less: the cell with the highest weight is kept
    whole at most, so that the sample has the same shares. ``reached_shares``
    tells them.
    Null values form a cell value of their own; documents without text have
    weight 1 and are never sampled.
    """
    names = list(targets)
    cell = [F.coalesce(F.col(c).cast("string"), F.lit(OTHER)).alias(c) for c in names]
    sized = docs.withColumn("n_tokens", estimated_tokens(F.col(text)))
    cells = sized.select(*cell, "n_tokens").groupBy(*names).agg(F.sum("n_tokens").alias("tokens"))
    raked = rake(cells.where("tokens > 0"), targets, rounds)
    path = run_folder(docs.sparkSession, "mixing_cells")
    every = F.sum("tokens").over(Window.partitionBy(F.lit(0)))
    raked = raked.withColumn("__weight", F.col("weight") * every / F.col("tokens"))
    rate = F.least(F.lit(keep), 1 / F.max("__weight").over(Window.partitionBy(F.lit(0))))
    raked.select(*[F.col(c).alias(f"__{c}") for c in names], "__weight", rate.alias("__rate")).write.parquet(path)
    raked = docs.sparkSession.read.parquet(path)
    same = [F.coalesce(F.col(c).cast("string"), F.lit(OTHER)) == F.col(f"__{c}") for c in names]
    drawn = F.xxhash64(F.col(key).cast("string"), F.lit(seed)) / F.lit(2.0**64) + 0.5
    return (
        sized.join(raked, same, "left")
        .withColumn("weight", F.coalesce("__weight", F.lit(1.0)))
        .withColumn("probability", F.when(F.col("n_tokens") > 0, F.least(F.lit(1.0), F.col("__rate") * F.col("weight"))).otherwise(0.0))
        .withColumn("sampled", drawn < F.col("probability"))
        .drop("__weight", "__rate", *[f"__{c}" for c in names])
    )


def reached_shares(mixed: DataFrame, targets: dict[str, dict[str, float]]) -> DataFrame:
    """column, value, share of all tokens and share of the sampled tokens, for
    every value of the columns of ``targets`` in a result of ``mix``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c).cast("string"), F.lit(OTHER)).alias("value")) for c in targets]))
    taken = F.when(F.col("sampled"), F.col("n_tokens")).otherwise(0)
    sums = mixed.select(pairs.alias("of"), "n_tokens", taken.alias("taken")).groupBy("of").agg(
        F.sum("n_tokens").alias("tokens"), F.sum("taken").alias("taken")
    )
    of_all = Window.partitionBy("of.column")
    return sums.select(
        "of.column", "of.value", (F.col("tokens") / F.sum("tokens").over(of_all)).alias("share"),
        F.try_divide("taken", F.sum("taken").over(of_all)).alias("sampled_share"),
    )
