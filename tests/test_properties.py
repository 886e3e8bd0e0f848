"""Properties of the core operators over generated small inputs (made up for the tests)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from creatorlake.operators import deltas, history

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

pulls = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(0, 23), st.integers(0, 10**6)),
    min_size=1, max_size=25,
)


def _obs(spark, rows):
    base = dt.datetime(2025, 1, 1)
    data = [(f"c{c}", i, base + dt.timedelta(days=d, hours=h), v) for i, (c, d, h, v) in enumerate(rows)]
    return spark.createDataFrame(data, "channel_id string, load_id bigint, extracted_at timestamp_ntz, view_count bigint")


@SETTINGS
@given(rows=pulls)
def test_span_deltas_sum_to_last_minus_first(spark, rows):
    daily = deltas.latest_per_day(_obs(spark, rows), "channel_id", ["view_count"])
    out = deltas.daily_deltas(daily, "channel_id", {"view_count": "d"}).collect()
    by = {}
    for r in out:
        by.setdefault(r.channel_id, []).append(r)
    for rs in by.values():
        rs.sort(key=lambda r: r.metric_date)
        assert sum(r.d or 0 for r in rs) == rs[-1].view_count - rs[0].view_count
        assert rs[0].d is None and rs[0].gap_days is None


@SETTINGS
@given(rows=pulls, split=st.integers(0, 25))
def test_deltas_do_not_depend_on_arrival_order(spark, rows, split):
    df = _obs(spark, rows)
    early, late = df.filter(df.load_id >= split), df.filter(df.load_id < split)
    a = deltas.daily_deltas(deltas.latest_per_day(df, "channel_id", ["view_count"]), "channel_id", {"view_count": "d"})
    b = deltas.daily_deltas(deltas.latest_per_day(early.unionByName(late), "channel_id", ["view_count"]),
                            "channel_id", {"view_count": "d"})
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


titles = st.lists(st.tuples(st.integers(0, 1), st.integers(0, 30), st.sampled_from(["A", "B", None])),
                  min_size=1, max_size=20, unique_by=lambda t: (t[0], t[1]))


@SETTINGS
@given(rows=titles)
def test_versions_never_overlap_and_leave_no_holes(spark, rows):
    base = dt.datetime(2025, 1, 1)
    obs = spark.createDataFrame(
        [(f"c{c}", i, base + dt.timedelta(hours=h), t) for i, (c, h, t) in enumerate(rows)],
        "channel_id string, load_id bigint, extracted_at timestamp_ntz, title string")
    versions = history.scd2_backfill(obs, "channel_id", ["title"]).collect()
    by = {}
    for v in versions:
        by.setdefault(v.channel_id, []).append(v)
    for vs in by.values():
        vs.sort(key=lambda v: v.valid_from)
        for prev, nxt in zip(vs, vs[1:]):
            assert prev.valid_to == nxt.valid_from
            assert prev.title != nxt.title
        assert vs[-1].valid_to is None
