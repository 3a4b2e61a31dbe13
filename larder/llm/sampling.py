"""Bounded-size sampling for model training."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

_HASH_RANGE = 1 << 53


def random_sample(df: DataFrame, size: int) -> DataFrame:
    """Return up to `size` rows with the lowest hashes. The input must be materialized and deduplicated.

    A plain top-k would make every task emit `size` rows, so rows whose hash is too high to plausibly be selected
    are filtered out first.
    """
    row_hash = pmod(xxhash64(*df.columns), _HASH_RANGE)
    fraction = (size + 10 * math.sqrt(size) + 50) / max(df.count(), 1)
    return df.filter(row_hash < fraction * _HASH_RANGE).orderBy(row_hash).limit(size)
