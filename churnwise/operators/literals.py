"""Small tables built from Python values as one SQL expression.

Sketch bounds, quantile results and similar driver-side results are a handful of
rows; building them with ``inline(array(named_struct(...)))`` costs one call into the
JVM instead of one per value, and keeps them out of Python-side serialisation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession


def sql_literal(value, sql_type: str) -> str:
    """A Spark SQL literal of ``sql_type`` for a Python value (None gives a typed NULL)."""
    if value is None:
        return f"CAST(NULL AS {sql_type})"
    if isinstance(value, bool):
        return f"CAST({'TRUE' if value else 'FALSE'} AS {sql_type})"
    if isinstance(value, float):
        if math.isnan(value):
            text = "CAST('NaN' AS DOUBLE)"
        elif math.isinf(value):
            text = f"CAST('{'Infinity' if value > 0 else '-Infinity'}' AS DOUBLE)"
        else:
            text = f"{value!r}D"
        return f"CAST({text} AS {sql_type})"
    if isinstance(value, int):
        return f"CAST({value} AS {sql_type})"
    text = str(value).encode("utf-8").hex()
    return f"CAST(CAST(X'{text}' AS STRING) AS {sql_type})"


def literal_frame(spark: SparkSession, rows, fields) -> DataFrame:
    """DataFrame of ``rows`` (sequences) with ``fields`` = [(name, sql_type), ...]."""
    if not rows:
        cols = ", ".join(f"CAST(NULL AS {t}) AS `{n}`" for n, t in fields)
        return spark.range(0).selectExpr(*[c.strip() for c in cols.split(", ")])
    structs = []
    for r in rows:
        parts = ", ".join(f"'{n}', {sql_literal(v, t)}" for v, (n, t) in zip(r, fields))
        structs.append(f"named_struct({parts})")
    return spark.range(1).selectExpr(f"inline(array({', '.join(structs)}))")
