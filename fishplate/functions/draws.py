"""Deterministic pseudo-random numbers.

Each value is a hash of a seed and the row's key. Unlike ``rand``, it does not depend on partitioning or row
order, so a task retried after an executor failure produces the same numbers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def hash_uniform(*keys: Column | str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) determined by ``seed`` and the values of ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)
