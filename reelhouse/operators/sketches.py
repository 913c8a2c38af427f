"""Bounded-memory estimates: distinct counts, popularity quantiles and heavy networks.

* Distinct counts use HyperLogLog sketches (Apache DataSketches, lgK = 14: about 0.8%
  relative standard error, 16 KB per group). Sketches merge map-side and are exact while
  a group holds few values; they depend only on the set of values, never on repeats or
  row order.
* Quantiles use Spark's Greenwald-Khanna summaries with accuracy 1000 (rank error at most
  0.1% of n); summaries of small groups keep every value, so their quantiles are exact.
  Where ties push a rank-based value out of the allowed band, a nearby candidate is used.
* Heavy networks are found from per-network counts that are combined on every executor
  before the shuffle, so memory per task is bounded by the number of networks, not rows;
  the grand total comes back to the driver as one number.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
QUANTILE_ACCURACY = 1000
QUANTILES = (0.5, 0.9, 0.99)
# Allowed rank error (share of n), shades below q tried on ties, exact group size.
BAND, SHADES, EXACT_UP_TO = 0.01, (0.005, 0.0099), 100


def approx_distinct(values: F.Column) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(values, HLL_LG_K)).cast("double")


def approx_distinct_ids_per_day(catalog: DataFrame) -> DataFrame:
    """Estimated distinct non-null ids and titles (compared exactly) per stored day."""
    return catalog.groupBy("snapshot_date").agg(
        approx_distinct(F.col("id")).alias("est_ids"),
        # Sketches leave out empty text, so every title gets a first character.
        approx_distinct(F.concat(F.lit("-"), "title")).alias("est_titles"),
    )


def approx_quantiles(values: DataFrame, group: tuple[str, ...], column: str) -> DataFrame:
    """Exact count and estimated 0.5, 0.9 and 0.99 quantiles of non-null values per group.

    The rank-based estimate can land on a long run of tied values whose count at or below
    it overshoots q*n by more than the allowed 1% of n. Each quantile therefore also gets
    candidates just below it (q - 0.005, q - 0.0099); a second pass counts, per group, the
    values at or below each candidate, and the first candidate within q*n +/- 0.01*n is kept. Groups
    of 100 values or fewer keep the exact rank-based value. The candidates are one row per
    group, joined back by broadcast.
    """
    present = values.where(F.col(column).isNotNull())
    probes = list(QUANTILES) + [q - shade for shade in SHADES for q in QUANTILES]
    estimated = present.groupBy(*group).agg(
        F.count("*").alias("n"), F.percentile_approx(column, probes, QUANTILE_ACCURACY).alias("c")
    )
    counted = (
        present.join(F.broadcast(estimated), list(group))
        .groupBy(*group, "n", "c")
        .agg(*[F.count_if(F.col(column) <= F.col("c")[i]).alias(f"k{i}") for i in range(len(probes))])
    )

    def pick(i: int, q: float) -> F.Column:
        n = F.col("n")

        def in_band(k: int) -> F.Column:
            return F.abs(F.col(f"k{k}") - F.lit(q) * n) <= F.lit(BAND) * n + F.lit(1e-9)

        chosen = F.when(n <= EXACT_UP_TO, F.col("c")[i])
        for k in [i] + [i + len(QUANTILES) * (s + 1) for s in range(len(SHADES))]:
            chosen = chosen.when(in_band(k), F.col("c")[k])
        return chosen.otherwise(F.col("c")[i])

    return counted.select(
        *group,
        "n",
        *[pick(i, q).alias(name) for i, (q, name) in enumerate(zip(QUANTILES, ("p50", "p90", "p99")))],
    )


def heavy_networks(entries: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Networks carrying at least `min_share` of all entries (rows without a network count in N)."""
    per_network = (
        entries.groupBy(F.col("show.network.id").alias("network_id"))
        .agg(F.count("*").alias("rows"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    n_total = per_network.agg(F.sum("rows")).first()[0] or 0
    return per_network.where(
        F.col("network_id").isNotNull() & (F.col("rows") >= F.lit(min_share * n_total))
    ).select("network_id", F.col("rows").cast("double").alias("est_rows"))
