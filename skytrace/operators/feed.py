"""From raw feed lines to typed snapshots and flat observations.

A feed line is expected to hold one JSON object with an array ``ac`` of
aircraft.  Each line is parsed once into a VARIANT, which keeps apart the
three cases a typed parse would merge:

* a key that is **absent** takes the receiver default (``""`` or ``0``),
* an explicit JSON ``null`` stays NULL,
* a value of the **wrong JSON type** (``"ground"`` as an altitude, a quoted
  latitude) is NULL for that field only.

Lines that are not a whole JSON object, or whose ``ac`` is not an array, give
no snapshot; :func:`quarantine` reports them with a reason.  Non-object
elements of ``ac`` (``null``, numbers, strings) give no observation.

All functions are plain DataFrame transformations and work on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.callsign import callsign
from skytrace.functions.geo import has_position
from skytrace.functions.jsonfn import json_kind, json_number, json_number_or_text, json_string
from skytrace.functions.timefn import event_time_from_ms, event_time_from_seconds
from skytrace.operators.partitioning import spread_small_input
from skytrace.schema import AIRCRAFT_DEFAULTS, AIRCRAFT_KEYS, DISPLAY_NAMES, STRING_KEYS

# Casting an element to this struct succeeds only for JSON objects; each
# field is SQL NULL when its key is absent and a VARIANT (possibly JSON null)
# when present.
_ELEMENT_STRUCT = "struct<" + ",".join(f"{k}:variant" for k in AIRCRAFT_KEYS) + ">"

# JSON white space, trimmed before checking that a line is braced like an object.
_JSON_WS = " \t\r\n"

# Follows the line in the array that is parsed, so text after the object shows.
_LINE_END = "end of feed line"

# Columns added by parse_lines and used by the other helpers.
DOC = "_doc"
AC = "_ac"


def parse_lines(lines: DataFrame, value: str = "value", spread: bool = True) -> DataFrame:
    """Add ``_doc`` (the line as a VARIANT object, else NULL) and ``_ac`` (its ``ac`` as ARRAY<VARIANT>, else NULL).

    A line counts as an object only if the whole text is one JSON object:
    blank, truncated, HTML and non-object JSON lines get a NULL ``_doc``, and
    so do lines with a second object or other text after the first.  The
    parser ignores what follows a complete value, so the line is parsed as
    the first of two array elements.  Of a repeated key the last value counts;
    the session setting that allows this is turned on here.
    Parsing is the costly step, so a batch input read by fewer tasks than
    the session has cores is spread out first; turn ``spread`` off for lines
    that come out of a shuffle.

    The parsed columns come out of a one-row ``inline`` generator.  Without
    it, Catalyst pushes later filters on values derived from the document
    (``timestamp IS NOT NULL`` from a time window, an event-time range, ...)
    down to the scan and inlines the parse into them, parsing every line
    several times; a filter cannot move below the generator that produces
    the columns it reads, so the line is parsed once.
    """
    text = F.col(value)
    ws = F.lit(_JSON_WS)
    braced = F.ltrim(text, ws).startswith("{") & F.rtrim(text, ws).endswith("}")
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    both = F.when(braced, F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_LINE_END}"]'))))
    whole = (F.try_variant_get("_both", "$[1]", "string") == _LINE_END) & F.try_variant_get("_both", "$[2]", "variant").isNull()
    once = (spread_small_input(lines) if spread else lines).withColumn("_both", both)
    once = once.select(F.inline(F.array(F.struct(*[F.col(c) for c in once.columns]))))
    parsed = (once.withColumn(DOC, F.when(whole, F.try_variant_get("_both", "$[0]", "variant"))).drop("_both")
              .withColumn(AC, F.try_variant_get(F.col(DOC), "$.ac", "array<variant>")))
    return parsed.select(F.inline(F.array(F.struct(*[F.col(c) for c in parsed.columns]))))


def envelope_field(name: str) -> Column:
    """The raw VARIANT of envelope key ``name`` (SQL NULL when absent)."""
    return F.try_variant_get(F.col(DOC), f"$.{name}", "variant")


def now_ms() -> Column:
    """The envelope's ``now`` as DOUBLE when it is a JSON number, else NULL."""
    return json_number(envelope_field("now"))


def reject_reason() -> Column:
    """Why a parsed line is not a usable snapshot, or NULL when it is one."""
    return (F.when(F.col(DOC).isNull(), F.lit("not_json_object"))
            .when(F.col(AC).isNull(), F.lit("no_ac_array")))


def element_struct(element) -> Column:
    """An ``ac`` element as a struct of five VARIANT fields; NULL unless the element is an object."""
    e = F.col(element) if isinstance(element, str) else element
    return F.try_variant_get(e, "$", _ELEMENT_STRUCT)


def _typed_field(raw: Column, key: str) -> Column:
    default = AIRCRAFT_DEFAULTS[key]
    typed = json_string(raw) if key in STRING_KEYS else json_number(raw)
    return F.when(raw.isNull(), F.lit(default)).otherwise(typed)


def typed_aircraft(fields) -> list[Column]:
    """The five typed aircraft columns from an :func:`element_struct` column."""
    s = F.col(fields) if isinstance(fields, str) else fields
    return [_typed_field(s[k], k).alias(k) for k in AIRCRAFT_KEYS]


def typed_aircraft_array(ac: Column | str = AC) -> Column:
    """ARRAY<STRUCT<flight, lat, lon, alt_baro, category>> of the object elements, in input order."""
    arr = F.col(ac) if isinstance(ac, str) else ac
    structs = F.filter(F.transform(arr, element_struct), lambda s: s.isNotNull())
    return F.transform(structs, lambda s: F.struct(*typed_aircraft(s)))


def object_count(ac: Column | str = AC) -> Column:
    """Number of object elements in ``ac`` (0 for an empty array, NULL for a NULL array)."""
    arr = F.col(ac) if isinstance(ac, str) else ac
    return F.size(F.filter(arr, lambda e: element_struct(e).isNotNull()))


def snapshots(lines: DataFrame, keep: tuple[str, ...] = ("received_at",)) -> DataFrame:
    """Typed snapshot rows for the usable lines.

    Columns: ``keep`` columns, then ``ac`` (typed array), ``ctime``, ``msg``,
    ``now``, ``ptime``, ``total`` and ``event_time``.  Envelope numbers that
    are absent or not JSON numbers are NULL; ``msg`` is NULL unless a string.
    """
    parsed = parse_lines(lines).where(F.col(AC).isNotNull())
    return parsed.select(
        *keep,
        typed_aircraft_array().alias("ac"),
        json_number(envelope_field("ctime")).alias("ctime"),
        json_string(envelope_field("msg")).alias("msg"),
        now_ms().alias("now"),
        json_number(envelope_field("ptime")).alias("ptime"),
        json_number(envelope_field("total")).alias("total"),
    ).withColumn("event_time", event_time_from_ms("now"))


def quarantine(lines: DataFrame, keep: tuple[str, ...] = ("value", "received_at")) -> DataFrame:
    """Lines that give no snapshot, with ``reason`` ``not_json_object`` or ``no_ac_array``."""
    parsed = parse_lines(lines)
    return (parsed.select(*keep, reject_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def observations(lines: DataFrame, keep: tuple[str, ...] = (), with_time: bool = True) -> DataFrame:
    """One row per object element of ``ac`` of every usable line: the five aircraft fields.

    With ``with_time`` a ``timestamp`` column (the snapshot's event time) is
    added.  ``keep`` names line columns to carry along (e.g. ``received_at``).
    Repeated lines give repeated rows: observations are never deduplicated.

    The array is unnested with ``posexplode_outer`` and a filter on the
    position rather than ``explode``: Spark then parses each line once
    instead of re-parsing it inside inferred ``size(ac) > 0`` filters.
    """
    parsed = parse_lines(lines)
    head = [*keep]
    if with_time:
        head.append(event_time_from_ms(now_ms()).alias("timestamp"))
    exploded = (parsed.select(*head, F.posexplode_outer(F.col(AC)).alias("_pos", "_e"))
                .where(F.col("_pos").isNotNull())
                .select(*[F.col(c) for c in keep], *(["timestamp"] if with_time else []),
                        element_struct("_e").alias("_s"))
                .where(F.col("_s").isNotNull()))
    return exploded.select(*keep, *typed_aircraft("_s"), *(["timestamp"] if with_time else []))


# The fields that clean observations are made of.
_CLEAN_KEYS = ("hex", "flight", "lat", "lon", "alt_baro", "category")


def clean_observations(lines: DataFrame) -> DataFrame:
    """One row per aircraft of every distinct usable line, with repairable values repaired and placeholders NULL.

    Re-sent copies of a line count once, with the earliest arrival.  Numbers
    may be quoted; ``now`` may be in seconds (below 10^11) or milliseconds.
    Texts are trimmed and NULL when empty; a position out of range, half known
    or at (0, 0) is NULL; ``"ground"`` as altitude becomes ``on_ground``.
    Nothing that is wrong in a field drops the row.

    Columns: hex, callsign, lat, lon, alt_ft, on_ground, category, timestamp, received_at.
    """
    distinct = lines.groupBy("value").agg(F.min("received_at").alias("received_at"))
    now = json_number_or_text(envelope_field("now"))
    element = "struct<" + ",".join(f"{k}:variant" for k in _CLEAN_KEYS) + ">"
    rows = (parse_lines(distinct, spread=False)
            .select("received_at", now.alias("_now"), F.posexplode_outer(F.col(AC)).alias("_pos", "_e"))
            .where(F.col("_pos").isNotNull())
            .select("received_at", "_now", F.try_variant_get("_e", "$", element).alias("_s"))
            .where(F.col("_s").isNotNull())
            .select("received_at", "_now", "_s.*", json_number_or_text("_s.lat").alias("_lat"), json_number_or_text("_s.lon").alias("_lon")))
    seconds = F.when(F.col("_now") < 100_000_000_000, F.col("_now")).otherwise(F.col("_now") / 1000.0)
    placed = F.col("_lat").between(-90, 90) & F.col("_lon").between(-180, 180) & has_position("_lat", "_lon")
    category = json_string("category")
    return rows.select(F.lower(F.nullif(F.trim(json_string("hex")), F.lit(""))).alias("hex"),
                       callsign(json_string("flight")).alias("callsign"),
                       F.when(placed, F.col("_lat")).alias("lat"), F.when(placed, F.col("_lon")).alias("lon"),
                       json_number_or_text("alt_baro").alias("alt_ft"),
                       F.coalesce(json_string("alt_baro") == "ground", F.lit(False)).alias("on_ground"),
                       F.when(category != "", category).alias("category"),
                       event_time_from_seconds(seconds).alias("timestamp"), "received_at")


def display_columns(df: DataFrame) -> DataFrame:
    """Rename the five aircraft fields to their Spanish display names, in output order."""
    rest = [c for c in df.columns if c not in DISPLAY_NAMES]
    return df.select(*[F.col(k).alias(v) for k, v in DISPLAY_NAMES.items()], *rest)


def _default_variant(key: str) -> Column:
    default = AIRCRAFT_DEFAULTS[key]
    text = '""' if isinstance(default, str) else "0"
    return F.parse_json(F.lit(text))


def normalize(lines: DataFrame) -> DataFrame:
    """Rewrite usable lines so each aircraft carries exactly the five known keys.

    Absent keys get their defaults; present values are copied unchanged
    (``null``, ``"ground"`` and quoted numbers included).  Non-object
    elements and envelope keys other than ac, ctime, msg, now, ptime and
    total are dropped; an envelope key the line lacks stays absent.
    """
    parsed = parse_lines(lines).where(F.col(AC).isNotNull())
    structs = F.filter(F.transform(F.col(AC), element_struct), lambda s: s.isNotNull())
    filled = F.transform(structs, lambda s: F.struct(
        *[F.coalesce(s[k], _default_variant(k)).alias(k) for k in AIRCRAFT_KEYS]))
    parts = [F.concat(F.lit('"ac":'), F.to_json(filled))]
    for key in ("ctime", "msg", "now", "ptime", "total"):
        raw = envelope_field(key)
        parts.append(F.when(raw.isNotNull(), F.concat(F.lit(f'"{key}":'), F.to_json(raw))))
    value = F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))
    return parsed.select(value.alias("value"))


def encode(snapshots_df: DataFrame) -> DataFrame:
    """Serialize typed snapshots as one JSON line each, writing NULLs as explicit ``null``."""
    body = F.struct(*[F.col(k) for k in ("ac", "ctime", "msg", "now", "ptime", "total")])
    return snapshots_df.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def element_key_types(lines: DataFrame) -> DataFrame:
    """(key, value_type) of every key of every object element of usable lines."""
    parsed = parse_lines(lines)
    elements = (parsed.select(F.posexplode_outer(F.col(AC)).alias("_pos", "_e"))
                .where(F.col("_pos").isNotNull())
                .select(F.try_variant_get("_e", "$", "map<string,variant>").alias("_m"))
                .where(F.col("_m").isNotNull()))
    return (elements.select(F.explode(F.col("_m")).alias("key", "_v"))
            .select("key", json_kind("_v").alias("value_type")))


__all__ = [
    "parse_lines", "envelope_field", "now_ms", "reject_reason", "element_struct",
    "typed_aircraft", "typed_aircraft_array", "object_count", "snapshots", "quarantine",
    "observations", "clean_observations", "display_columns", "normalize", "encode", "element_key_types",
]
