"""Incremental merges equal the rebuild for any batching and delivery order."""

from __future__ import annotations

import json
import random

from strata.operators.decode import as_raw_log, decode_records
from strata.operators.history import scd2_history
from strata.operators.quality import valid_changes
from strata.operators.routing import typed_changes
from strata.operators.state import snapshot
from strata.sources.store import TableStore
from strata.streaming.merge import MergeBatch, current_table
from tests.conftest import CUSTOMERS, ORDERS


def made_up_log(seed: int) -> list[str]:
    """Made-up envelopes for a few orders and customers: updates, deletes, re-inserts, copies, rejects."""
    rnd = random.Random(seed)
    lines = []
    lsn = 0
    for key in range(1, 8):
        t = rnd.randint(0, 50)
        for _ in range(rnd.randint(1, 6)):
            t += rnd.randint(1, 20)
            lsn += 1
            op = rnd.choice(["c", "u", "u", "u", "d"])
            status = rnd.choice(["placed", "paid", "shipped", "PAID"])
            image = {"id": key, "customer_id": key % 3 + 1, "status": status,
                     "total_amount": rnd.choice([10.0, 20.5, -1.0]), "created_at": "2025-01-01", "updated_at": str(t)}
            lines.append(json.dumps({"before": image if op == "d" else None, "after": None if op == "d" else image,
                                     "source": {"table": "orders", "lsn": lsn}, "op": op, "ts_ms": t}))
            lsn += 1
            who = {"id": key % 4 + 1, "name": "n", "email": rnd.choice(["a@b.co", "bad@@x"]),
                   "city": rnd.choice(["X", "Y", None]), "tier": rnd.choice(["gold", "silver"]),
                   "created_at": None, "updated_at": str(t)}
            cop = rnd.choice(["c", "u", "u", "d"])
            lines.append(json.dumps({"before": who if cop == "d" else None, "after": None if cop == "d" else who,
                                     "source": {"table": "customers", "lsn": lsn}, "op": cop, "ts_ms": t}))
    lines += rnd.sample(lines, 5)  # redelivered copies
    return lines


def test_any_batching_equals_the_rebuild(spark, scratch, registry):
    lines = made_up_log(11)
    full = as_raw_log(decode_records(spark.createDataFrame([(v,) for v in lines], "value string")))
    expected_orders = sorted(snapshot(valid_changes(typed_changes(full, ORDERS), ORDERS), ORDERS).collect())
    expected_history = sorted(map(repr, scd2_history(valid_changes(typed_changes(full, CUSTOMERS), CUSTOMERS),
                                                     CUSTOMERS).collect()))
    for trial in range(2):
        rnd = random.Random(trial)
        shuffled = lines[:]
        rnd.shuffle(shuffled)  # delivery order differs from change order
        cuts = sorted(rnd.sample(range(1, len(shuffled)), 3))
        store = TableStore(spark, f"{scratch}/trial{trial}")
        merge = MergeBatch(registry, store)
        for batch_id, (lo, hi) in enumerate(zip([0, *cuts], [*cuts, len(shuffled)])):
            part = spark.createDataFrame([(v,) for v in shuffled[lo:hi]], "value string")
            merge.process(as_raw_log(decode_records(part)), batch_id)
        assert sorted(current_table(store, ORDERS).collect()) == expected_orders
        assert sorted(map(repr, current_table(store, CUSTOMERS).collect())) == expected_history


def shuffles(node) -> int:
    """Shuffles that the rows of a plan pass; broadcast sides are not counted."""
    if node.nodeName() == "BroadcastExchange":
        return 0
    below = node.initialPlan() if node.nodeName() == "AdaptiveSparkPlan" else None
    children = [below] if below else [node.children().apply(i) for i in range(node.children().size())]
    return (node.nodeName() == "Exchange") + sum(map(shuffles, children))


def test_both_history_scans_share_one_shuffle(spark):
    lines = made_up_log(3)
    log = as_raw_log(decode_records(spark.createDataFrame([(v,) for v in lines], "value string")))
    valid = valid_changes(typed_changes(log, CUSTOMERS), CUSTOMERS).checkpoint()
    plan = scd2_history(valid, CUSTOMERS)._jdf.queryExecution().executedPlan()
    assert shuffles(plan) == 1
    assert "EvalPython" not in plan.toString()
