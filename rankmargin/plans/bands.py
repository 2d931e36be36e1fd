"""Range bucketing of a numeric column without a shuffle."""

from __future__ import annotations

from math import inf, nextafter
from sys import float_info

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.plans.sizing import CountedTable

SAMPLES_PER_BUCKET = 20


def with_range_bucket(table: CountedTable, column: str, n_buckets: int) -> DataFrame:
    """Add ``band``, the index of each row's approximate quantile bucket on a double column.

    A value frequent enough to fill a bucket gets its own, as do null and NaN. The boundaries come
    from a sample, which affects only how balanced the buckets are.
    """
    # Adding 0 normalizes -0.0 to 0.0; otherwise a bucket boundary could separate them.
    df = table.rows.withColumn(column, F.col(column) + 0.0)
    sample = df.sample(
        min(1.0, SAMPLES_PER_BUCKET * n_buckets / max(table.size, 1)), seed=0
    )
    quantiles = sample.approxQuantile(
        column, [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )
    splits = sorted(
        {-inf, float_info.max, inf, *quantiles, *(nextafter(q, inf) for q in quantiles)}
    )
    bucketizer = Bucketizer(
        splits=splits, inputCol=column, outputCol="band", handleInvalid="keep"
    )
    return bucketizer.transform(df).withColumn(
        "band", F.expr("coalesce(int(band), -1)")
    )
