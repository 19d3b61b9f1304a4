"""Portable hashes: the same integer in Spark and in any SQL engine with md5 and hex parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MERSENNE_31 = 2147483647  # 2^31 - 1, the prime modulus of the universal hash family


def md5_int(value: Column) -> Column:
    """First 15 hex digits of the MD5 of the UTF-8 text, read as a non-negative 60-bit integer."""
    return F.conv(F.substring(F.md5(value), 1, 15), 16, 10).cast("long")


def md5_mod_prime(value: Column) -> Column:
    """``md5_int(value) mod (2^31 - 1)``: a shingle id small enough that ``a*x + b`` fits in 64 bits."""
    return F.pmod(md5_int(value), F.lit(MERSENNE_31))


def hash_coefficients(n: int) -> list[tuple[int, int]]:
    """The seeded coefficients ``a_i = 1 + (7919 i mod 999)``, ``b_i = 1 + (104729 i mod 999)``."""
    return [(1 + (7919 * i) % 999, 1 + (104729 * i) % 999) for i in range(n)]


def universal_hash(x: Column, a: int, b: int) -> Column:
    """``((a x + b) mod p) + 1`` with ``p = 2^31 - 1``."""
    return F.pmod(x * F.lit(a) + F.lit(b), F.lit(MERSENNE_31)) + F.lit(1)


def unit_interval(key: Column, seed: int) -> Column:
    """A deterministic value in [0, 1) from a key and a seed, stable under repartitioning."""
    h = F.xxhash64(key, F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
