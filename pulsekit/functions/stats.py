"""Distribution functions for p-values, evaluated on the executors.

Spark SQL has no normal or Student CDF, but it ships Apache Commons Math 3; ``reflect`` calls its
static methods on the JVM side, one call per test row (never per data row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsekit.functions.expressions import ColumnLike, col


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("reflect", F.lit(cls), F.lit(method), *args).cast("double")


def normal_two_sided_p(z: ColumnLike) -> Column:
    """``2 * (1 - Phi(|z|))`` computed as ``erfc(|z| / sqrt 2)`` for accuracy in the tail."""
    zc = col(z).cast("double")
    return F.when(zc.isNotNull(), _reflect("org.apache.commons.math3.special.Erf", "erfc", F.abs(zc) / F.sqrt(F.lit(2.0))))


def student_two_sided_p(t: ColumnLike, df: ColumnLike) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom.

    ``P(|T| > t) = I_x(df / 2, 1 / 2)`` with ``x = df / (df + t^2)``, the regularised incomplete beta.
    """
    tc, dfc = col(t).cast("double"), col(df).cast("double")
    x = dfc / (dfc + tc * tc)
    return F.when(
        tc.isNotNull() & (dfc >= 1),
        _reflect("org.apache.commons.math3.special.Beta", "regularizedBeta", x, dfc / 2.0, F.lit(0.5)),
    )


def pooled_proportion_z(c1: ColumnLike, n1: ColumnLike, c2: ColumnLike, n2: ColumnLike) -> Column:
    """Pooled two-proportion z statistic; null when a denominator is zero."""
    c1c, n1c, c2c, n2c = (col(x).cast("double") for x in (c1, n1, c2, n2))
    p = F.try_divide(c1c + c2c, n1c + n2c)
    se = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1.0), n1c) + F.try_divide(F.lit(1.0), n2c)))
    diff = F.try_divide(c1c, n1c) - F.try_divide(c2c, n2c)
    return F.when(se > 0, diff / se)
