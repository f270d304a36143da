"""Mix the sources of a corpus to target weights by Poisson replication.

Every source gets a repetition rate: its share of the target size over its own
size.  A document is repeated as often as a Poisson distribution with that rate
says, inverted at a number that is hashed from the document's id and a seed.
The same seed thus gives the same mixture, however Spark splits the work, and a
task that runs again after a lost executor makes the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.runtime import materialize, new_run_folder

MAX_RATE_AT_ONCE = 16.0
_CDF_STEPS = 80


def _uniform(*columns: Column) -> Column:
    """A number in (0, 1) hashed from the columns."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def _cdf(rate: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... of a Poisson distribution with at most MAX_RATE_AT_ONCE.

    Beyond the last step less than 1e-30 of the probability is left.
    """
    first = F.exp(-rate)
    steps = F.aggregate(
        F.sequence(F.lit(1), F.lit(_CDF_STEPS)),
        F.struct(first.alias("term"), F.array(first).alias("sums")),
        lambda s, k: F.struct(
            (s["term"] * rate / k).alias("term"),
            F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["term"] * rate / k)).alias("sums")))
    return steps["sums"]


def source_rates(docs: DataFrame, source_col: str = "source", weights: dict[str | None, float] | None = None,
                 temperature: float = 0.5, size: float = 1.0) -> DataFrame:
    """One row per source: ``mix_source``, ``rate`` and what the inversion needs.

    ``weights`` are target shares by source, and a source that is not named has
    weight 0.  Without them a source of n documents has weight n ** temperature,
    which lifts small sources.  The mixture has ``size`` times as many documents
    as the input, on average.
    """
    counts = docs.groupBy(F.col(source_col).alias("mix_source")).agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.pow(F.col("n").cast("double"), F.lit(temperature))
    else:
        weight = F.lit(0.0)
        for name, w in weights.items():
            weight = F.when(F.col("mix_source").eqNullSafe(F.lit(name)), F.lit(float(w))).otherwise(weight)
    weighed = counts.withColumn("w", weight)
    total = weighed.agg(F.sum("w").alias("all_w"), F.sum("n").alias("all_n"))
    rate = F.when(F.col("all_w") > 0, F.col("w") / F.col("all_w") * F.col("all_n") * size / F.col("n"))
    pieces = F.greatest(F.lit(1), F.ceil(F.col("rate") / MAX_RATE_AT_ONCE)).cast("int")
    return (weighed.join(F.broadcast(total)).select("mix_source", F.coalesce(rate, F.lit(0.0)).alias("rate"))
            .withColumn("pieces", pieces).withColumn("cdf", _cdf(F.col("rate") / F.col("pieces"))))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                weights: dict[str | None, float] | None = None, temperature: float = 0.5,
                size: float = 1.0, seed: int = 0) -> DataFrame:
    """The mixture: the columns of ``docs``, each row as often as it was drawn, in shuffled order.

    Rows without a source form a source of their own.  Repeated rows, and rows
    without an id, are drawn together within their source.  Rates above 16 are
    drawn as a sum of smaller ones, which has the same distribution.  An empty
    table gives an empty mixture.

    The rates are written first: Spark then knows their size and joins them
    without a shuffle of the texts unless there are very many sources.
    """
    spark = docs.sparkSession
    columns = [F.col(f"row.`{c}`") for c in docs.columns]
    rates = materialize(spark, source_rates(docs, source_col, weights, temperature, size),
                        new_run_folder(spark, "source-rates"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(id_col).alias("mix_id"), F.col(source_col).alias("row_source"))
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("pieces")), F.lit(0),
        lambda n, k: n + F.size(F.filter("cdf", lambda p: p < _uniform(F.lit(seed), F.col("mix_id"), k))))
    copies = (rows.join(rates, F.col("row_source").eqNullSafe(F.col("mix_source")))
              .withColumn("copies", drawn).where("copies > 0")
              .select("row", "mix_id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    return (copies.orderBy(F.xxhash64(F.lit(seed + 1), "mix_id", "copy"), "mix_id", "copy")
            .select(*columns))
