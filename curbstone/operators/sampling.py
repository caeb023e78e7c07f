"""Random samples of an exact size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.sources.scratch import materialize


def sample_exactly(
    df: DataFrame, sample_size: int, seed: int, margin: float = 6.0
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly without replacement, or return all rows if there are too few.

    Each row gets a random key and the rows with the smallest keys are selected. Only rows below a threshold
    are sorted: about ``sample_size`` plus ``margin`` standard deviations, regardless of table size. In the
    rare case that too few qualify, the threshold is doubled and the same keys are filtered again.
    """
    row_count = df.count()
    if row_count <= sample_size:
        return df
    keyed = df.withColumn("_lot", F.rand(seed))
    threshold = (sample_size + margin * math.sqrt(sample_size)) / row_count
    while (
        candidates := materialize(keyed.where(F.col("_lot") < threshold))
    ).count() < sample_size:
        threshold *= 2
    return candidates.orderBy("_lot").limit(sample_size).drop("_lot")
