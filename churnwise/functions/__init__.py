"""Column expressions: every function here returns a ``pyspark.sql.Column``.

All are built from JVM-side built-ins, so they stay inside whole-stage codegen and
behave the same with ANSI mode on or off.
"""

from churnwise.functions.expressions import (
    NUMBER_PATTERN,
    TENURE_EDGES,
    TENURE_LABELS,
    coerce_number,
    is_number,
    label_lenient,
    label_strict,
    lower_text,
    positive_ratio,
    tenure_band,
    tenure_band_ordinal,
    utc_date,
    utc_month,
)

__all__ = [
    "NUMBER_PATTERN",
    "TENURE_EDGES",
    "TENURE_LABELS",
    "coerce_number",
    "is_number",
    "label_lenient",
    "label_strict",
    "lower_text",
    "positive_ratio",
    "tenure_band",
    "tenure_band_ordinal",
    "utc_date",
    "utc_month",
]
