"""The segment code: three band scores written one after another as an integer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def segment_code(recency_score: Column, frequency_score: Column, monetary_score: Column) -> Column:
    """Scores 5, 3, 3 give 533.

    The scores are joined as decimal text, recency first.  A NULL score adds
    nothing and all-NULL scores give 0, as text concatenation that treats NULL
    as empty and then reads empty text as zero would.
    """
    text = F.concat_ws(
        "",
        recency_score.cast("string"),
        frequency_score.cast("string"),
        monetary_score.cast("string"),
    )
    return F.when(text == "", F.lit(0)).otherwise(text.cast("int")).cast("int")
