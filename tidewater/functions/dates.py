"""Date texts of the form yyyy-MM-ddTHH:mm:ss.SSSZ."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def parse_instant(c: Column) -> Column:
    """The instant a well-formed text names, else NULL (also for 30 February)."""
    shaped = (F.length(c) == 24) & c.rlike(INSTANT_PATTERN)
    return F.when(shaped, F.try_to_timestamp(c, F.lit(INSTANT_FORMAT)))


def date_problem(c: Column) -> Column:
    """'null', 'empty', 'malformed' or NULL when the text is a valid instant."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == "", F.lit("empty"))
        .when(parse_instant(c).isNull(), F.lit("malformed"))
    )


def whole_years(start_text: Column, end_text: Column) -> Column:
    """Completed years from ``start_text`` to ``end_text`` (both valid texts):
    a year completes on the same month, day and time."""
    years = F.substring(end_text, 1, 4).cast("int") - F.substring(start_text, 1, 4).cast("int")
    not_yet = F.substring(end_text, 6, 18) < F.substring(start_text, 6, 18)
    return years - F.when(not_yet, 1).otherwise(0)
