"""Key expressions shared by the sales and snapshot jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def category_key(col: Column | str) -> Column:
    """The integer a stored category text stands for, or null.

    Orders and snapshots store the category id as text, and some of it is dirty. A text matches a category when,
    trimmed of spaces, it is only ASCII digits (leading zeros allowed); its value is then the category id. Anything
    else ('LC23', '1.0', '', null) gives null and matches nothing, without raising.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(r"\A[0-9]+\z"), trimmed.try_cast("bigint"))
