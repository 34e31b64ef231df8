"""The label four scores imply."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax_label(mixed: Column, negative: Column, neutral: Column, positive: Column) -> Column:
    """The category of the greatest value; ties go to NEUTRAL, MIXED, NEGATIVE, POSITIVE.

    NULL when any input is NULL.
    """
    top = F.greatest(mixed, negative, neutral, positive)
    anynull = mixed.isNull() | negative.isNull() | neutral.isNull() | positive.isNull()
    return (F.when(anynull, F.lit(None).cast("string"))
            .when(neutral == top, "NEUTRAL")
            .when(mixed == top, "MIXED")
            .when(negative == top, "NEGATIVE")
            .otherwise("POSITIVE"))
