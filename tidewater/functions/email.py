"""Email keys, domains and the plain local@domain form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import strip_ws

# One '@', a local part and two or more dot-separated labels, no white space.
PLAIN_EMAIL = r"(?U)^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+\z"


def email_key(email: Column) -> Column:
    """Email compared without case and surrounding white space; NULL when empty."""
    k = F.lower(strip_ws(email))
    return F.when(k != "", k)


def email_domain(email: Column) -> Column:
    """Text after the last '@', trimmed and lower-cased; NULL without '@' or when empty."""
    d = F.lower(strip_ws(F.substring_index(email, "@", -1)))
    return F.when(email.contains("@") & (d != ""), d)


def email_problem(email: Column) -> Column:
    return (
        F.when(email.isNull(), F.lit("null"))
        .when(email == "", F.lit("empty"))
        .when(~email.rlike(PLAIN_EMAIL), F.lit("malformed"))
    )
