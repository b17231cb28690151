"""Seeded, exact-size random samples per group, without ranking a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 16


def sample_per_group(df: DataFrame, group: list[str], ids: list[str], fraction: float,
                     seed: int) -> DataFrame:
    """Exactly ``max(1, ceil(fraction * m))`` distinct rows of every group of ``m`` rows.

    Each row gets a pseudo-random key from a hash of the seed and its ids, so the same seed and
    input give the same sample on any cluster layout; the rows with the smallest keys (read as
    unsigned 64-bit numbers) are kept.
    A histogram of the key's top bits per group finds the bucket in which the k-th smallest key
    lies: rows of lower buckets are taken whole, and only the rows of that one bucket (about
    ``m / 65536`` of the group) are ranked. ``df`` must hold distinct ``group + ids`` rows.
    """
    shift = 64 - HASH_BUCKET_BITS
    keyed = df.withColumn("_u", F.xxhash64(F.lit(seed), *[F.col(c) for c in group + ids]))
    keyed = keyed.withColumn("_b", F.shiftrightunsigned(F.col("_u"), shift))
    hist = keyed.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    per_group = Window.partitionBy(*group)
    upto = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding,
                                                               Window.currentRow)
    hist = hist.withColumns({
        "_m": F.sum("_nb").over(per_group),
        "_cum": F.sum("_nb").over(upto),
    }).withColumn("_k", F.greatest(F.lit(1), F.ceil(F.col("_m") * F.lit(fraction))).cast("long"))
    cut = hist.filter((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_nb") < F.col("_k")))
    cut = cut.select(*group, F.col("_b").alias("_cut"),
                     (F.col("_k") - (F.col("_cum") - F.col("_nb"))).alias("_need"))
    marked = keyed.join(cut, group)
    whole = marked.filter(F.col("_b") < F.col("_cut"))
    edge = marked.filter(F.col("_b") == F.col("_cut"))
    ranked = edge.withColumn("_rn", F.row_number().over(
        Window.partitionBy(*group, "_b").orderBy("_u", *ids)))
    edge = ranked.filter(F.col("_rn") <= F.col("_need")).drop("_rn")
    return whole.unionByName(edge).drop("_u", "_b", "_cut", "_need")
