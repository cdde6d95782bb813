"""SQL text shared by the DuckDB statements that restate the jobs' results."""

from __future__ import annotations


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle km in SQL: the same formula as the jobs (radius 6371, argument capped at 1)."""
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    capped = f"(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)"
    return f"(2 * 6371.0 * atan2(sqrt({capped}), sqrt(1 - {capped})))"


# The callsign key: flight trimmed of spaces, ASCII letters upper-cased, empty as NULL.
CALLSIGN_SQL = ("nullif(translate(trim(flight, ' '), 'abcdefghijklmnopqrstuvwxyz', "
                "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')")

# The Catalonia box, edges inclusive.
IN_CATALONIA_SQL = "(lat BETWEEN 40.294028 AND 42.924299 AND lon BETWEEN 0.500251 AND 3.567923)"
