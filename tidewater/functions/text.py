"""Text helpers: white space as Python's ``str.strip`` sees it, and NFC."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Unicode white space plus the four ASCII separators \x1c-\x1f.
_WS = r"[\s\x{1c}-\x{1f}]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(c, _EDGE_WS, "")


def has_edge_ws(c: Column) -> Column:
    return c.rlike(rf"(?U)^{_WS}|{_WS}\z")


@pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC of each value (NULL stays NULL)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)
