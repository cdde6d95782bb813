"""Generated feed lines: typed observations and normalized lines agree with the json module."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skytrace.operators import feed
from skytrace.schema import FEED_LINE_SCHEMA
from skytrace.sources.lines import line_source

_values = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                    st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False),
                    st.text(alphabet="ABCXYZ019 gé", max_size=8), st.just({"k": 1}), st.just([1]))
_element = st.one_of(
    st.dictionaries(st.sampled_from(["flight", "lat", "lon", "alt_baro", "category", "hex", "gs"]), _values,
                    max_size=7),
    st.none(), st.integers(0, 3), st.just("x"))
_line = st.fixed_dictionaries(
    {"ac": st.lists(_element, max_size=6)},
    optional={"now": st.one_of(st.integers(0, 2 * 10**12), st.text(max_size=3), st.none()),
              "msg": st.one_of(st.text(max_size=5), st.none()), "total": st.integers(0, 300),
              "extra": st.integers()})

_DEFAULTS = {"flight": "", "lat": 0.0, "lon": 0.0, "alt_baro": 0.0, "category": ""}


def _canon(obj):
    """JSON value with every number as a float, so numbers compare by value."""
    if isinstance(obj, dict):
        return {k: _canon(v) for k, v in obj.items()}
    if isinstance(obj, list):
        return [_canon(v) for v in obj]
    if isinstance(obj, (int, float)) and not isinstance(obj, bool):
        return float(obj)
    return obj


def _typed(e: dict) -> tuple:
    out = []
    for key, default in _DEFAULTS.items():
        if key not in e:
            out.append(default)
            continue
        v = e[key]
        if key in ("flight", "category"):
            out.append(v if isinstance(v, str) else None)
        else:
            out.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
    return tuple(out)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_line, min_size=1, max_size=25))
def test_generated_lines_match_python(spark, docs):
    values = [json.dumps(d) for d in docs]
    rows = [(v, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows, FEED_LINE_SCHEMA)
    expected = sorted(repr(_typed(e)) for d in docs for e in d["ac"] if isinstance(e, dict))
    got = sorted(repr(tuple(r)) for r in feed.observations(lines, with_time=False).collect())
    assert got == expected
    expected_norm = sorted(json.dumps(_canon({**{k: d[k] for k in ("ctime", "msg", "now", "ptime", "total") if k in d},
                                              "ac": [{k: e.get(k, dv) for k, dv in _DEFAULTS.items()}
                                                     for e in d["ac"] if isinstance(e, dict)]}), sort_keys=True)
                           for d in docs)
    got_norm = sorted(json.dumps(_canon(json.loads(r.value)), sort_keys=True)
                      for r in feed.normalize(lines).collect())
    assert got_norm == expected_norm


def test_socket_source_is_configured_without_connecting(spark):
    stream = line_source(spark, fmt="socket", host="localhost", port=9)
    assert stream.isStreaming and stream.columns == ["value"]
