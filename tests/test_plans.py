"""Physical plans: no Python in the core path, no cartesian products, filters reach the scans."""

from __future__ import annotations

import contextlib
import io

from feedstatus.plans import reports, routing
from tests.conftest import data


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_core_plans_stay_in_the_jvm(spark):
    root = data("sf0.001")
    for df in (reports.classify_changes(spark, root), reports.change_report(spark, root),
               routing.route_report(spark, root)):
        plan = plan_of(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                    "FlatMapGroupsInPandas", "MapInPandas"):
            assert bad not in plan, bad


def test_history_is_filtered_at_the_scan(spark):
    from feedstatus.operators.classify import allowed_items, status_basis
    from feedstatus.sources.tables import catalog_table, feed_table, history_table

    root = data("sf0.001")
    items = allowed_items(feed_table(spark, root))
    plan = plan_of(status_basis(history_table(spark, root), catalog_table(spark, root), items))
    assert "PushedFilters: [IsNotNull(process_date)" in plan
    assert "BroadcastHashJoin LeftSemi" in plan  # the feed's keys filter the history as it is read
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
