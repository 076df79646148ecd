"""Property: the store does not change however the same deliveries are split into
batches or repeated."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventtally.operators.messages import decode_messages
from eventtally.plans.store import CommitStore
from helpers import event, log_df

T0 = dt.datetime(2026, 9, 20, 10, 0, tzinfo=dt.timezone.utc)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=st.lists(st.integers(0, 12), min_size=1, max_size=30), cuts=st.lists(st.integers(1, 29), max_size=3),
       repeat=st.booleans())
def test_rollups_do_not_depend_on_batching(spark, tmp_path_factory, ids, cuts, repeat):
    evs = [event(f"e{i}", type_=f"t{i % 3}", value=float(n), at=T0 + dt.timedelta(minutes=i)) for n, i in enumerate(ids)]
    if repeat:
        evs = evs + evs
    log = decode_messages(log_df(spark, evs, start=T0)).select(
        "event_id", "timestamp", "partition", "offset", "type", "value", "occurred_text").cache()
    whole = CommitStore(spark, str(tmp_path_factory.mktemp("whole")))
    whole.apply("all", log)
    split = CommitStore(spark, str(tmp_path_factory.mktemp("split")))
    bounds = [0] + sorted({c for c in cuts if c < len(evs)}) + [len(evs)]
    for k, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        split.apply(f"part{k}", log.where(f"offset >= {lo} AND offset < {hi}"))
    assert sorted(whole.rollups().collect()) == sorted(split.rollups().collect())
    assert whole.ledger().count() == split.ledger().count() == len(set(ids))
