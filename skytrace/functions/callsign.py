"""Callsign normalization."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def callsign(flight="flight") -> Column:
    """The flight field as a callsign key.

    Leading and trailing spaces are removed and ASCII letters upper-cased
    (other characters are kept as sent), so ``"abc12 "`` and ``"ABC12"`` are
    one flight.  NULL and empty results are NULL, which every job excludes.
    """
    col = F.col(flight) if isinstance(flight, str) else flight
    key = F.translate(F.trim(col), string.ascii_lowercase, string.ascii_uppercase)
    return F.when(key != "", key)
