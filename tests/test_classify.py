"""Classification rule: golden cases, multiplicities and a brute-force comparison."""

from __future__ import annotations

import itertools
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedstatus.operators.classify import classify_changes, fanout_audit, latest_actions
from feedstatus.operators.report import build_report
from tests.frames import catalog, feed, history

ALLOW = ("AA01",)

# Golden cases: feed keys, history as (project_code, item_no, day, action), catalog (key, date),
# expected statuses of the item, sorted; None for an unclassified row.
CASES = [
    (["AA01001"], [], [], ["Add"]),
    (["AA01002"], [], [("AA01002", "2023-06-01")], ["Change"]),
    (["AA01003"], [("AA01", "003", 1, "A"), ("AA01", "003", 3, "D")], [("AA01003", "2023-06-01")], ["Delete"]),
    (["AA01004"], [("AA01", "004", 1, "D"), ("AA01", "004", 3, "A")], [("AA01004", "2023-06-01")], ["Change"]),
    (["AA01005"], [("AA01", "005", 3, "D")], [], ["Delete"]),
    (["AA01006"], [], [("AA01006", "")], ["Add"]),
    (["AA01007"], [], [("AA01007", None)], ["Add"]),
    (["AA01008"], [], [("AA01008", "  ")], ["Add"]),
    (["AA01009"], [("AA01", "009", 3, "D"), ("AA01", "009", 3, "C")], [("AA01009", "2023-06-01")],
     ["Change", "Delete"]),
    (["AA01010"], [("AA01", "010", None, "D")], [], ["Add"]),
    (["AA01011"], [], [("AA01011", "2023-06-01"), ("AA01011", "")], ["Add", "Change"]),
    (["AA01012", "AA01012"], [], [], ["Add", "Add"]),
    (["AA01013"], [(None, "AA01013", 3, "D")], [], ["Delete"]),
    (["XX01014"], [("XX01", "014", 3, "D")], [("XX01014", "2023-06-01")], [None]),
    (["aa01015"], [], [], [None]),
    ([None], [], [], [None]),
    (["AA01017"], [("AA01", "017", 1, "D"), ("AA01", "017", 3, None)], [], ["Add"]),
    (["AA01018 "], [("AA01", "018", 3, "D")], [], ["Delete"]),
    (["AA01x19"], [("AA01", "X19", 3, "D")], [], ["Delete"]),
    (["AA01'20"], [], [], ["Add"]),
    (["AA01021", "AA01021"], [("AA01", "021", 3, "D"), ("AA01", "021", 3, "D")],
     [("AA01021", "2023-06-01"), ("AA01021", "")], ["Delete"] * 8),
]


def _statuses(report):
    return sorted((r["status"] for r in report.collect()), key=lambda s: (s is None, s or ""))


def test_golden_cases(spark):
    for keys, hist, cat, expected in CASES:
        report = build_report(feed(spark, keys), history(spark, hist), catalog(spark, cat), "2024-06-14",
                              prefixes=ALLOW)
        got = _statuses(report)
        want = sorted(expected, key=lambda s: (s is None, s or ""))
        assert got == want, (keys, got, want)


def test_case_sensitive_switch(spark):
    f, h = feed(spark, ["AA01x19"]), history(spark, [("AA01", "X19", 3, "D")])
    report = build_report(f, h, catalog(spark, []), "2024-06-14", prefixes=ALLOW, case_sensitive=True)
    assert _statuses(report) == ["Add"]


def test_latest_actions_keep_ties_and_hide_older_deletes(spark):
    f = feed(spark, ["AA01001", "AA01002", "AA01003"])
    h = history(spark, [("AA01", "001", 1, "D"), ("AA01", "001", 3, "C"), ("AA01", "001", 3, "C"),
                        ("AA01", "002", None, "D")])
    rows = sorted(latest_actions(f, h, ALLOW).collect(), key=lambda r: r["item_number"])
    assert [(r["item_number"], r["action"], r["delete_flag"]) for r in rows] == [
        ("AA01001", "C", None), ("AA01001", "C", None), ("AA01002", None, None), ("AA01003", None, None)]


def brute_force(keys, hist, cat, allow):
    """The rule stated plainly in Python, one feed row at a time."""
    def mk(s):
        return None if s is None else s.rstrip(" ").upper()

    out = []
    for key in keys:
        if key is None or key[:4] not in allow:
            out.append(None)
            continue
        dated = [(d, a) for pc, no, d, a in hist if d is not None and mk((pc or "") + (no or "")) == mk(key)]
        top = max((d for d, _ in dated), default=None)
        latest = [a for d, a in dated if d == top] or [None]
        listings = [c for k, c in cat if mk(k) == mk(key)] or [None]
        for action, date in itertools.product(latest, listings):
            if action is not None and action.rstrip(" ").upper() == "D":
                out.append("Delete")
            elif date is not None and date.strip(" ") != "":
                out.append("Change")
            else:
                out.append("Add")
    return Counter(out)


key_st = st.sampled_from(["AA01001", "AA01002", "aa01002", "AA01002 ", "XX01003", "AA0", None])
hist_st = st.lists(st.tuples(st.sampled_from(["AA01", "aa01", None]), st.sampled_from(["001", "002", "002 "]),
                             st.sampled_from([1, 2, None]), st.sampled_from(["D", "d", "D ", "A", None])),
                   max_size=6)
cat_st = st.lists(st.tuples(st.sampled_from(["AA01001", "aa01002", "AA01002 "]),
                            st.sampled_from(["2023-06-01", "", "  ", None, "1900-01-01"])), max_size=4)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(keys=st.lists(key_st, min_size=1, max_size=5), hist=hist_st, cat=cat_st)
def test_matches_brute_force(spark, keys, hist, cat):
    report = build_report(feed(spark, keys), history(spark, hist), catalog(spark, cat), "2024-06-14",
                          prefixes=("AA01",))
    got = Counter(r["status"] for r in report.collect())
    assert got == brute_force(keys, hist, cat, ("AA01",))


def test_row_count_law(spark):
    keys = ["AA01001", "AA01001", "AA01001", "AA01002"]
    h = history(spark, [("AA01", "001", 2, "D"), ("AA01", "001", 2, "A"), ("AA01", "001", 1, "C")])
    c = catalog(spark, [("AA01001", "2023-06-01"), ("aa01001 ", ""), ("AA01001", None)])
    f = feed(spark, keys)
    audit = {r["item_number"]: r for r in fanout_audit(f, h, c, ALLOW).collect()}
    assert (audit["AA01001"]["feed_rows"], audit["AA01001"]["latest_ties"], audit["AA01001"]["listings"]) == (3, 2, 3)
    assert audit["AA01001"]["report_rows"] == 3 * 2 * 3
    assert classify_changes(f, h, c, ALLOW).count() == 2 * 3 + 1
    report = build_report(f, h, c, "2024-06-14", prefixes=ALLOW)
    assert report.count() == sum(r["report_rows"] for r in audit.values())


def test_large_fanout_is_generated_in_chunks(spark):
    from feedstatus.operators.joins import repeat_rows

    df = spark.createDataFrame([("a", 10_001), ("b", 1), ("c", 0)], "k string, n long")
    counts = {r["k"]: r["c"] for r in repeat_rows(df, "n", chunk=4096).groupBy("k").count()
              .withColumnRenamed("count", "c").collect()}
    assert counts == {"a": 10_001, "b": 1}


def test_date_typed_catalog_treats_the_empty_date_as_blank(spark):
    import datetime as dt

    f = feed(spark, ["AA01001", "AA01002", "AA01003"])
    cat = spark.createDataFrame(
        [("AA01001", dt.date(2023, 6, 1)), ("AA01002", dt.date(1900, 1, 1)), ("AA01003", None)],
        "item_number string, catalog_date date",
    )
    got = {r["item_number"]: r["status"] for r in classify_changes(f, history(spark, []), cat, ALLOW).collect()}
    assert got == {"AA01001": "Change", "AA01002": "Add", "AA01003": "Add"}


def test_union_feeds_fills_missing_columns_and_keeps_keys_as_text(spark):
    from feedstatus.operators.report import union_feeds

    a = feed(spark, ["AA01001", "AA01001"])
    b = spark.createDataFrame([(1234567, 2.5)], "item_number long, sell_price double")
    out = union_feeds(a, b)
    assert dict(out.dtypes)["item_number"] == "string"
    rows = out.collect()
    assert len(rows) == 3 and rows[-1]["item_number"] == "1234567" and rows[-1]["uom"] is None


def test_hot_key_with_a_very_large_fanout(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from feedstatus.schemas import ITEM_ACTIONS

    # One key with 6,000 actions tied on its latest date (a third of them deletes) and two listings.
    ties = spark.range(6000).select(
        F.lit("AA01").alias("project_code"), F.lit("001").alias("item_no"),
        F.lit(dt.datetime(2024, 1, 3)).cast("timestamp_ntz").alias("process_date"),
        F.when(F.col("id") % 3 == 0, "D").otherwise("C").alias("action"),
    )
    older = history(spark, [("AA01", "001", 1, "D")])
    h = spark.createDataFrame(ties.rdd, ITEM_ACTIONS).unionByName(older)
    c = catalog(spark, [("AA01001", "2023-06-01"), ("AA01001", "")])
    report = build_report(feed(spark, ["AA01001", "AA01001", "XX01002"]), h, c, "2024-06-14", prefixes=ALLOW)
    got = Counter(r["status"] for r in report.collect())
    assert got == {"Delete": 2 * 2000 * 2, "Change": 2 * 4000, "Add": 2 * 4000, None: 1}


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(hist=hist_st, cat=cat_st, action=st.sampled_from(["D", "A", None]))
def test_an_older_action_changes_nothing(spark, hist, cat, action):
    import datetime as dt

    from feedstatus.schemas import ITEM_ACTIONS

    keys = ["AA01001", "AA01002", "aa01002"]
    h = history(spark, hist)
    before = build_report(feed(spark, keys), h, catalog(spark, cat), "2024-06-14", prefixes=ALLOW)
    # The strategy's dates are all in January 2024, so a 2023 action is older than the key's latest one.
    has_dated = any(d is not None and ((pc or "") + no).rstrip(" ").upper() == "AA01001" for pc, no, d, _ in hist)
    if has_dated:
        h = h.unionByName(spark.createDataFrame([("AA01", "001", dt.datetime(2023, 12, 1), action)], ITEM_ACTIONS))
    after = build_report(feed(spark, keys), h, catalog(spark, cat), "2024-06-14", prefixes=ALLOW)
    assert Counter(r["status"] for r in before.collect()) == Counter(r["status"] for r in after.collect())


def test_order_and_partitioning_do_not_matter(spark):
    from tests.compare import spark_rows
    from tests.conftest import data
    from feedstatus.sources.tables import catalog_table, feed_table, history_table

    root = data("odd")
    f, h, c = feed_table(spark, root), history_table(spark, root), catalog_table(spark, root)
    base = build_report(f, h, c, "2024-06-14")
    shuffled = build_report(f.repartition(7).orderBy("row_pos"), h.repartition(11, "action"),
                            c.repartition(3).orderBy("catalog_date"), "2024-06-14")
    assert spark_rows(base) == spark_rows(shuffled)
