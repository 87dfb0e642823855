"""Frequent lines against a plain count, and the plan of the quality rules.  All texts are made up for the tests."""

import random
from collections import Counter

from feedstatus.llm.quality_rules import assess_documents


def test_verdicts_equal_a_plain_count(spark, capsys):
    r = random.Random(4)

    def word() -> str:
        return "".join(r.choices("aeinorst", k=7))

    notices = [" ".join(word() for _ in range(n)) for n in (5, 30, 70)]
    rows = []
    for k in range(400):
        own = [" ".join(word() for _ in range(20)) for _ in range(r.randint(1, 5))]
        rows.append((k, "\n".join(own + [n for n in notices if r.random() < 0.2]), r.choice(["a", "a", "a", "b", None])))
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assessed = assess_documents(frame)

    sizes, holders = Counter(host for _, _, host in rows), {}
    for doc, text, host in rows:
        for line in set(text.split("\n")):
            holders.setdefault((host, line), []).append(doc)
    expected = {}
    for doc, text, host in rows:
        kept = [x for x in text.split("\n") if not (
            len(held := holders[host, x]) > 20 and len(held) > 0.05 * sizes[host] and min(held) != doc)]
        words = len(text.split())
        expected[doc] = ("\n".join(kept), words >= 50 and len(" ".join(kept).split()) >= 0.5 * words)
    assert {x.document.doc_id: (x.clean_text, x.kept) for x in assessed.collect()} == expected
    assert len({kept for _, kept in expected.values()}) == 2
    capsys.readouterr()
    assessed.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
