"""Equal-width binning by edge comparison.

Edges run evenly from a column's non-null minimum to its maximum, the last
edge pinned to the maximum, and a value's bin is the number of edges at or
below it.  With ``n`` edges, values below the maximum fall in bins 1..n-1 and
the maximum gets bin ``n`` of its own.  ``width_bucket`` is avoided on purpose:
its arithmetic puts values that sit on an edge one bin lower and it returns
null for a constant column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def edge_values(lo: float | None, hi: float | None, n_edges: int) -> list[float] | None:
    """The ``n_edges`` edges lo + i * step, step = (hi - lo)/(n_edges - 1), the last equal to hi."""
    if lo is None or hi is None:
        return None
    k = n_edges - 1
    step = (hi - lo) / k
    edges = [lo + i * step for i in range(k)]
    edges.append(hi)
    return edges


def fit_edges(df: DataFrame, cols: list[str], n_edges: int = 10) -> DataFrame:
    """One row per column: ``feature``, ``edges`` (ascending) and ``n_null``.

    A single aggregate computes every column's minimum, maximum and null count;
    the edges follow from those scalars, so the result has one row per column
    whatever the size of the input.  A column with no non-null value gets null
    edges.
    """
    spark = df.sparkSession
    schema = T.StructType(
        [
            T.StructField("feature", T.StringType(), False),
            T.StructField("edges", T.ArrayType(T.DoubleType(), False), True),
            T.StructField("n_null", T.LongType(), False),
        ]
    )
    if not cols:
        return spark.createDataFrame([], schema)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        aggs += [
            F.min(x).alias(f"lo_{c}"),
            F.max(x).alias(f"hi_{c}"),
            F.count_if(x.isNull()).alias(f"nn_{c}"),
        ]
    row = df.agg(*aggs).collect()[0]
    rows = [
        (c, edge_values(row[f"lo_{c}"], row[f"hi_{c}"], n_edges), int(row[f"nn_{c}"]))
        for c in cols
    ]
    return spark.createDataFrame(rows, schema)


def edges_by_feature(bins: DataFrame) -> dict[str, list[float] | None]:
    """Collect a bins table (bounded: one short row per feature) into a dict."""
    return {r["feature"]: r["edges"] for r in bins.collect()}


def bin_index(x: Column, edges: list[float] | None) -> Column:
    """Number of edges at or below ``x``; null for null or NaN ``x``.

    The comparisons are unrolled into plain arithmetic so the expression stays
    inside whole-stage code generation.
    """
    xd = x.cast("double")
    if edges is None:
        return F.lit(None).cast("int")
    total = None
    for e in edges:
        term = F.when(xd >= F.lit(float(e)), 1).otherwise(0)
        total = term if total is None else total + term
    return F.when(xd.isNull() | F.isnan(xd), F.lit(None).cast("int")).otherwise(total)


def apply_edges(
    df: DataFrame, edges: dict[str, list[float] | None], prefix: str = "", as_text: bool = False
) -> DataFrame:
    """Replace (or add, with ``prefix``) each binned column by its bin index."""
    out = {}
    for c, e in edges.items():
        b = bin_index(F.col(c), e)
        out[prefix + c] = b.cast("string") if as_text else b
    return df.withColumns(out)
