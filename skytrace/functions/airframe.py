"""The airframe a report names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def airframe(address="hex") -> Column:
    """The transponder address as an airframe key: trimmed of spaces, lower-case.

    It must be six hexadecimal digits, after ``~`` if not an official address;
    anything else (cut short, empty, NULL) names no airframe and gives NULL.
    """
    col = F.col(address) if isinstance(address, str) else address
    key = F.lower(F.trim(col))
    return F.when(key.rlike(r"\A~?[0-9a-f]{6}\z"), key)
