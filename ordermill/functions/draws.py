"""Deterministic pseudo-random values derived by hashing a seed and a row key.

Unlike ``rand(seed)``, these values do not depend on partitioning, so a retried task reproduces them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    lpad,
    pmod,
    xxhash64,
)

from ordermill.functions.numbers import from_cents

_RESOLUTION = 2**53


@dataclass(frozen=True)
class RandomSampler:
    """Generates random values for rows identified by the ``key`` column. Different salts give independent values."""

    seed: int
    key: str = "ingest_seq"

    def bits(self, salt: str) -> Column:
        return xxhash64(lit(f"{self.seed}/{salt}"), col(self.key))

    def below(self, salt: str, bound: Column | int) -> Column:
        """Return a random integer from 0 to ``bound - 1``."""
        return pmod(self.bits(salt), lit(bound))

    def chance(self, salt: str, probability: float) -> Column:
        return self.below(salt, _RESOLUTION) < int(probability * _RESOLUTION)

    def choice(self, salt: str, values: Sequence[str | None]) -> Column:
        return get(array(*map(lit, values)), self.below(salt, len(values)).cast("int"))

    def amount(self, salt: str, low: int, high: int) -> Column:
        """Return a random amount with two decimal places from ``low`` to ``high`` inclusive."""
        return from_cents(self.below(salt, (high - low) * 100 + 1) + low * 100)

    def uuid(self, salt: str) -> Column:
        """Return a random string formatted as a version 4 UUID."""
        high, low = (
            lpad(F.hex(self.bits(f"{salt} {half}")), 16, "0")
            for half in ("high", "low")
        )
        version = concat(lit("4"), high.substr(14, 3))
        variant = concat(lit("A"), low.substr(2, 3))
        return lower(
            concat_ws(
                "-",
                high.substr(1, 8),
                high.substr(9, 4),
                version,
                variant,
                low.substr(5, 12),
            )
        )
