"""The date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.periods import semester

DATE_SCHEMA = "dt date, year int, month int, day int, quarter int, semester int"

# Semester value for the row that represents all undated flights; its other columns are null.
UNDATED_SEMESTER = 2


def build_date_dimension(df: DataFrame) -> DataFrame:
    """Return one row per distinct ``dt``, including null, with its calendar attributes."""
    dt = F.col("dt")
    date_parts = {
        "year": F.year(dt),
        "month": F.month(dt),
        "day": F.day(dt),
        "quarter": F.quarter(dt),
        "semester": F.coalesce(semester(dt), F.lit(UNDATED_SEMESTER)),
    }
    return df.select(dt).distinct().withColumns(date_parts)
