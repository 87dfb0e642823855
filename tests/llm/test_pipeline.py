"""The whole pipeline on a small table, odd rows included.  All texts are made up for the test."""

import random

import corpus_pipeline


def test_clean_documents_stay_once(spark, tmp_path):
    r = random.Random(6)

    def prose(words: int) -> str:
        return " ".join("".join(r.choices("aeinorst", k=r.randint(4, 9))) for _ in range(words))

    clean = {k: "\n".join(prose(30) for _ in range(3)) for k in range(60)}
    rows = [(k, text, "en", "ab"[k % 2], len(text)) for k, text in clean.items()]
    rows += [(100 + k, clean[0], "en", "a", len(clean[0])) for k in range(5)]  # exact copies
    rows += [(200, None, "en", "a", None), (201, "", None, None, 0), (202, "the same again " * 100, "en", "b", 1500), (203, "too short", "en", "b", 9)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(clean)
    used = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0) and len(p.token_ids) == 4 * p.length
        used[p.sequence_id] = p.offset + p.length
    assert max(used.values()) <= 2048
