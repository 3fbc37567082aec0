"""Deterministic pseudorandom values, computed by hashing a seed and a row's key columns.

Unlike ``rand()``, they give the same values when a task is retried or the data is partitioned
differently.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 1999


def random_bits(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Return 64 random bits. Values from different namespaces are independent."""
    return xxhash64(lit(seed).cast("long"), lit(namespace), *keys)


def random_int(
    low: int, high: int, seed: int, namespace: str, *keys: Column | str
) -> Column:
    """Return a random integer from ``low`` to ``high``, inclusive."""
    if high < low:
        raise ValueError(
            f"cannot draw {namespace} from the empty range {low} to {high}"
        )
    return low + pmod(random_bits(seed, namespace, *keys), lit(high - low + 1))


def random_fraction(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Return a random double in [0, 1)."""
    return shiftrightunsigned(random_bits(seed, namespace, *keys), 11) / float(2**53)
