"""Property tests: Spark results against small brute-force Python versions on generated input."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from solvelog.functions.pages import parse_created
from solvelog.operators.graph import connected_components
from solvelog.streaming.sessions import study_sessions
from tests.helpers import scratch

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

SHAPE = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z")


def python_parse(text):
    if text is None or not SHAPE.fullmatch(text):
        return None
    date, rest = text[:-1].split("T")
    clock, fraction = rest.split(".")
    try:
        parsed = dt.datetime.fromisoformat(f"{date}T{clock}")
    except ValueError:
        return None
    return parsed + dt.timedelta(microseconds=int(fraction.ljust(6, "0")))


def time_text():
    digits = st.integers(min_value=0, max_value=99)
    return st.builds(
        lambda y, mo, d, h, mi, s, frac, tail: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{frac}{tail}",
        st.integers(min_value=1990, max_value=2030),
        st.integers(min_value=0, max_value=13),
        st.integers(min_value=0, max_value=32),
        st.integers(min_value=0, max_value=25),
        digits,
        digits,
        st.sampled_from(["", ".", ".5", ".123", ".123456", ".1234567", ".000001"]),
        st.sampled_from(["Z", "", "+02:00", "z", "Z "]),
    )


@SETTINGS
@given(st.lists(time_text(), min_size=1, max_size=40))
def test_creation_time_parse_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_created("t")).collect()]
    assert got == [python_parse(t) for t in texts]


def brute_sessions(times):
    times = sorted(times)
    out = []
    for t in times:
        if out and t - out[-1][1] < dt.timedelta(minutes=30):
            out[-1][1] = t
            out[-1][2] += 1
        else:
            out.append([t, t, 1])
    return sorted((a, b + dt.timedelta(minutes=30), n) for a, b, n in out)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=6 * 60), min_size=1, max_size=60))
def test_sessions_match_brute_force(spark, minutes):
    base = dt.datetime(2024, 1, 1, 22, 0)
    times = [base + dt.timedelta(minutes=m) for m in minutes]
    df = spark.createDataFrame([(t,) for t in times], "created_at timestamp_ntz")
    got = sorted((r.session_start, r.session_end, r.questions) for r in study_sessions(df).collect())
    assert got == brute_sessions(times)


def brute_components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for row in rows:
        for t in row:
            parent.setdefault(t, t)
        for a, b in zip(row, row[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    return {t: (min(g), len(g)) for g in groups.values() for t in g}


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(list("abcdefghijkl")), min_size=1, max_size=4), min_size=1, max_size=25))
def test_components_match_union_find(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "tags array<string>")
    nodes = df.select(F.explode("tags").alias("node")).distinct()
    edges = df.select(F.array_min("tags").alias("a"), F.explode("tags").alias("b")).where("a != b").distinct()
    labels = connected_components(spark, nodes, edges, scratch())
    sizes = {r.component: r.n for r in labels.groupBy("component").agg(F.count("*").alias("n")).collect()}
    got = {r.node: (r.component, sizes[r.component]) for r in labels.collect()}
    assert got == brute_components(rows)
