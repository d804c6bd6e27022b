"""Deterministic pseudo-random values generated by hashing keys.

Unlike ``rand``, each value depends only on its seed and key, so it is stable across repartitioning and
task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) per key. Different salts give independent values."""
    key_hash = xxhash64(lit(f"{salt}/{seed}"), *keys)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def choice(
    n_options: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a pseudo-random integer from 0 to ``n_options - 1`` per key."""
    return floor(uniform(seed, salt, *keys) * n_options)
