"""The Student t distribution as a plain Spark expression, so p-values need no Python UDF."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# From this many degrees of freedom on the normal transformation below is exact to about
# 1e-12 relative; the finite series would need df/2 terms and lose small tails to rounding.
SERIES_DF_LIMIT = 1_000


def _normal_upper_tail(z: Column) -> Column:
    """P(Z > z) for z >= 0, accurate relative to the result.

    Below 3 the power series of the distribution function, from there on the continued
    fraction of the tail, evaluated from its end.
    """
    density = F.exp(-z * z / 2) / F.lit(math.sqrt(2 * math.pi))
    near = F.aggregate(F.sequence(F.lit(1), F.lit(40)), F.struct(z.alias("c"), z.alias("s")), lambda acc, j: F.struct(
        (acc["c"] * z * z / (2 * j + 1)).alias("c"), (acc["s"] + acc["c"] * z * z / (2 * j + 1)).alias("s")))["s"]
    far_z = F.greatest(z, F.lit(3.0))
    far = F.aggregate(F.sequence(F.lit(60), F.lit(1)), far_z, lambda acc, k: far_z + k / acc)
    return F.when(z < 3, F.lit(0.5) - density * near).otherwise(density / far)


def _normal_score(t: Column, nu: Column) -> Column:
    """The normal deviate whose tail equals that of |t| with nu degrees of freedom (Hill 1970)."""
    a = nu - 0.5
    b = 48 * a * a
    y = a * F.log1p(t * t / nu)
    inner = (((-0.4 * y - 3.3) * y - 24) * y - 85.5) / (0.8 * y * y + 100 + b)
    return ((inner + y + 3) / b + 1) * F.sqrt(y)


def _series(n_terms: Column, ratio) -> Column:
    """Sum of c_0..c_{n-1} where c_0 = 1 and c_j = c_{j-1} * ratio(j)."""
    idx = F.when(n_terms > 1, F.sequence(F.lit(1), (n_terms - 1).cast("int"))).otherwise(
        F.array().cast("array<int>"))
    init = F.struct(F.lit(1.0).alias("c"), F.lit(1.0).alias("s"))

    def step(acc, j):
        c = acc["c"] * ratio(j)
        return F.struct(c.alias("c"), (acc["s"] + c).alias("s"))

    return F.aggregate(idx, init, step)["s"]


def student_t_cdf(t: Column, df: Column) -> Column:
    """P(T <= t) for Student's t with `df` degrees of freedom (df >= 1).

    Exact finite series of Abramowitz and Stegun 26.7.3/26.7.4 up to
    SERIES_DF_LIMIT degrees of freedom, Hill's transformation to a normal
    deviate beyond, which agrees with it there.
    """
    t = t.cast("double")
    nu = df.cast("double")
    x = nu / (nu + t * t)  # cos^2 of theta = atan(t / sqrt(nu))
    even = F.lit(0.5) + F.lit(0.5) * (t / F.sqrt(nu + t * t)) * _series(
        F.floor(nu / 2), lambda j: (F.lit(2.0) * j - 1) / (F.lit(2.0) * j) * x)
    theta = F.atan(t / F.sqrt(nu))
    odd_sum = _series(F.floor((nu - 1) / 2), lambda j: (F.lit(2.0) * j) / (F.lit(2.0) * j + 1) * x)
    odd = F.lit(0.5) + (theta + F.when(nu > 1, t * F.sqrt(nu) / (nu + t * t) * odd_sum).otherwise(F.lit(0.0))) / F.lit(math.pi)
    tail = _normal_upper_tail(_normal_score(t, nu))
    cdf = (F.when(nu > SERIES_DF_LIMIT, F.when(t < 0, tail).otherwise(1 - tail))
           .when(F.pmod(df.cast("bigint"), F.lit(2)) == 0, even)
           .otherwise(odd))
    return F.least(F.greatest(cdf, F.lit(0.0)), F.lit(1.0))


def t_test_p_value(t: Column, df: Column, alternative: str = "less") -> Column:
    """One- or two-sided p-value of a t statistic."""
    lower = student_t_cdf(t, df)
    upper = student_t_cdf(-t, df)
    if alternative == "less":
        return lower
    if alternative == "greater":
        return upper
    if alternative == "two-sided":
        return F.least(F.lit(1.0), F.lit(2.0) * F.least(lower, upper))
    raise ValueError(f"alternative must be 'less', 'greater' or 'two-sided', not {alternative!r}")
