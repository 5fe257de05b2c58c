"""Property: any change sequence, split into any batches, gives the one-at-a-time replay."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from bronzeline.operators import cdc
from tests.test_change_sequences import apply, message

changes = st.lists(st.tuples(st.integers(1, 4), st.sampled_from("cud"), st.integers(0, 9)),
                   min_size=1, max_size=12)


def replay(snapshot, seq):
    state = {(k, "k"): q for k, _, q, _ in snapshot}
    for key, op, qty in seq:
        if op == "d":
            state.pop((key, "k"), None)
        else:
            state[(key, "k")] = qty
    return state


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seq=changes, cuts=st.lists(st.integers(0, 12), max_size=2), order=st.randoms())
def test_batches_and_arrival_order_do_not_matter(spark, seq, cuts, order):
    # Snapshot rows and change messages made up for the test.
    snapshot = [(1, "k", 100, None), (2, "k", 200, None)]
    msgs = [message(i, op, (key, "k"), before={"id": key, "code": "k"} if op == "d" else None,
                    after=None if op == "d" else {"id": key, "code": "k", "qty": qty})
            for i, (key, op, qty) in enumerate(seq)]
    order.shuffle(msgs)
    bounds = sorted({c for c in cuts if 0 < c < len(msgs)})
    batches = [msgs[a:b] for a, b in zip([0] + bounds, bounds + [len(msgs)])]
    state = None
    for b in batches:
        merged = apply(spark, b, snapshot=snapshot, state=state)
        state = spark.createDataFrame(merged.collect(), merged.schema)
    got = {(r.id, r.code): r.qty for r in cdc.public(state).collect()}
    assert got == replay(snapshot, seq)
