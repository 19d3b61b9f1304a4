"""Tail probabilities for the statistical tests, from the Apache Commons Math library that Spark ships."""

from __future__ import annotations

import math

from pyspark import SparkContext


def _commons_math():
    """The library's root package in the JVM of the active session."""
    return SparkContext._active_spark_context._jvm.org.apache.commons.math3


def normal_cdf(x: float, mean: float = 0.0, sd: float = 1.0) -> float:
    return 0.5 * math.erfc(-(x - mean) / (sd * math.sqrt(2.0)))


def student_t_two_sided(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or math.isnan(t) or dof <= 0:
        return float("nan")
    return 2.0 * _commons_math().distribution.TDistribution(float(dof)).cumulativeProbability(-abs(float(t)))


def chi2_upper_tail(stat: float, dof: float) -> float:
    """P(X >= stat) for a chi-squared variable with ``dof`` degrees of freedom."""
    if dof <= 0:
        return float("nan")
    return _commons_math().special.Gamma.regularizedGammaQ(dof / 2.0, max(float(stat), 0.0) / 2.0)


def kolmogorov_upper_tail(z: float) -> float:
    """P(K > z) of the asymptotic Kolmogorov distribution, z = sqrt(n) D."""
    if z <= 0:
        return 1.0
    test = _commons_math().stat.inference.KolmogorovSmirnovTest()
    return 1.0 - test.ksSum(float(z), 1e-15, 100_000)
