"""The document operators on small rows made up for these tests, odd ones included, against brute-force versions."""

import os
import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedstatus.llm import katz
from feedstatus.llm.chunks import END, distinct, numbers, packed, word_hashes
from feedstatus.llm.components import connected_components
from feedstatus.llm.katz import katz_scores
from feedstatus.llm.line_dedup import remove_repeated_lines, repeated_lines
from feedstatus.llm.mixing import mix_sources, mixed_documents, mixing_exponent
from feedstatus.llm.packing import pack_documents
from feedstatus.llm.quality_rules import assess_documents, keep_good_documents
from feedstatus.llm.repeats import repeated_passages
from feedstatus.llm.simhash import fingerprint, keep_one_per_group, near_duplicate_groups
from feedstatus.llm.wordpieces import PieceCounter, count_pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed string, document string, kept string"


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("aeinorst", k=r.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base, shared = prose(1, 300), prose(2, 60)
    return [
        (1, base), (2, base), (3, base.replace(base.split()[150], "changed")), (4, None), (5, ""), (6, " \n\t "), (None, prose(3, 80)),
        (7, prose(4, 70) + " " + shared + " " + prose(5, 70)), (8, prose(6, 90) + " " + shared), (9, "One two"), (10, "the of and " * 4000),
        (11, "\n".join(prose(k, 12) for k in range(20, 30))), (12, "\n".join([prose(20, 12).upper(), prose(40, 60), prose(40, 60)])),
        (12, "\n".join([prose(20, 12).upper(), prose(40, 60), prose(40, 60)])), (13, "# É | $5 <b>\x0b\x0c" + prose(7, 55)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(d, t, "en", ["a", "b", None][k % 3], 0, "x", "y", "z") for k, (d, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables(nothing):
    for operator in (
            assess_documents, keep_good_documents, near_duplicate_groups, keep_one_per_group, repeated_lines, remove_repeated_lines,
            mix_sources, pack_documents, repeated_passages, count_pieces, lambda d: katz_scores(d, F.lit(False))):
        assert operator(nothing).count() == 0


def test_filters_keep_columns(docs):
    for operator in (keep_good_documents, keep_one_per_group, remove_repeated_lines, mixed_documents):
        result = operator(docs)
        assert result.columns == docs.columns
        assert {r["document"] for r in result.collect()} == {"y"}


def test_quality_measures(docs, texts):
    found = Counter(tuple(r) for r in assess_documents(docs).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect())
    expected = Counter()
    for doc, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        filled = [x for x in (text or "").split("\n") if x.split()]
        expected[(doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(filled) - len(set(filled)),
                  len(repeated), len(words) < 50 or 2 * len(repeated) > len(words))] += 1
    assert found == expected


def test_windows_of_a_long_text_are_told_apart(spark):
    """A made-up text without repeats; its first and last window have hashes that agree in the lowest 44 bits."""
    text = " ".join(["a b x1235117", *(f"w{k}" for k in range(600_000)), "a b x6033564"])
    frame = spark.createDataFrame([(1, text, "h")], "doc_id long, text string, source string")
    assert assess_documents(frame).first().n_repeat_words == 0


def test_frequent_lines_go_but_one_document_keeps_them(spark):
    banner = "Accept all cookies to continue"
    rows = [(k, banner + "\n" + prose(k, 60), "h") for k in range(30)] + [(99, "\n".join([banner] * 12 + [prose(99, 8)]), "h")]
    result = {r.doc_id: r for r in assess_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).select(
        "document.doc_id", "clean_text", "kept").collect()}
    assert [d for d, r in result.items() if banner in r.clean_text] == [0]
    assert [d for d, r in result.items() if not r.kept] == [99]


def test_simhash_groups(docs, texts):
    found = {(r.doc_id, r.fingerprint): r.component_id for r in near_duplicate_groups(docs).collect()}
    prints = [(d, fingerprint((t or "").encode())) for d, t in texts]
    for doc, own in prints:
        reached, before = {own}, None
        while reached != before:
            before = set(reached)
            reached |= {p for _, p in prints if any(bin(p ^ q).count("1") <= 3 for q in before)}
        assert found[doc, f"{own:016x}"] == min(
            (d for d, p in prints if p in reached and d is not None), default=None)
    assert keep_one_per_group(docs).filter("doc_id IN (1, 2)").count() == 1


def test_connected_components(spark):
    chain = [(k, k + 1) for k in range(1, 60)] + [(100, 101), (101, 101), (100, 101), (None, 5), (200, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 61)}, 100: 100, 101: 100, 200: 100}


def test_repeated_lines(docs):
    found = {r.doc_id: (r.n_lines, list(r.removed)) for r in repeated_lines(docs).collect()}
    assert found[1] == (1, []) and found[2] == (1, [0]) and found[3] == (1, [0])
    assert found[11] == (10, []) and found[12] == (3, [0, 2])
    assert 4 not in found and 6 not in found
    left = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert 2 not in left and left[4] is None and left[12] == prose(40, 60)


def test_repeated_passages(docs):
    found = {(r.doc_id, r.start, r.end) for r in repeated_passages(docs).collect()}
    assert {(1, 0, 300), (2, 0, 300), (7, 70, 130), (8, 90, 150)} <= found
    assert {d for d, _, _ in found} == {1, 2, 3, 7, 8}


def test_pairs_behind_a_frequent_opening(spark):
    """Made-up texts: all hold the same 45 words, and each shares the 12 words after them with one other text alone."""
    opening = prose(50, 45)
    rows = [(k, f"own before {k} {opening} {prose(k // 2, 12)} {k} own after") for k in range(24_000)]
    found = {(r.doc_id, r.start, r.end, r.other_doc_id) for r in repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == 24_000 and found == {(k, 3, 60, k ^ 1) for k in range(24_000)}


def test_copies_among_many_of_one_document(spark):
    """A made-up notice stands in one text hundreds of times, and once in another."""
    notice = prose(60, 55)
    rows = [(1, " ".join(f"{prose(3000 + k, 7)} {k} {notice}" for k in range(300))), (2, f"{prose(61, 30)} {notice} {prose(62, 30)}")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    expected = {(2, 30, 85)} | {(1, 63 * k + 8, 63 * k + 63) for k in range(300)}
    for options in ({}, {"bucket_words": 500}):
        found = {(r.doc_id, r.start, r.end) for r in repeated_passages(frame, **options).collect()}
        assert len(found) == 301 and found == expected


def test_copies_of_a_passage_are_one_class(spark):
    """Made-up texts: one passage in 400 surroundings, and a text whose halves overlap in what two others hold."""
    shared, long = prose(70, 60), prose(71, 160).split()
    rows = [(k, f"{prose(4000 + k, 20)} {k} {shared} {k} {prose(5000 + k, 20)}") for k in range(10, 410)]
    rows += [(500, " ".join(long[:100])), (501, " ".join(long[60:])), (502, " ".join(long))]
    found = sorted(tuple(r) for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(k, 21, 81, 11 if k == 10 else 10, 10) for k in range(10, 410)] + [
        (500, 0, 100, 502, 500), (501, 0, 100, 502, 501), (502, 0, 100, 500, 500), (502, 60, 160, 501, 501)]


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(docs, window=256, open_sequences=2).collect()
    for doc, text in texts[:11]:
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.token_ids, "<u4") for p in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at and len(p.token_ids) == 4 * p.length
            at += p.length
        assert at <= 256


def test_mixing(spark):
    rows = [(k, "w " * 99, "big" if k % 10 else "small") for k in range(5000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    read = {r.source: r.n for r in mix_sources(frame, max_repeats=2.0).groupBy("document.source").agg(F.count("*").alias("n")).collect()}
    assert read["big"] == 4500 and abs(read["small"] - 1000) <= 10
    sources = spark.createDataFrame([(1000.0,), (10.0,)], "tokens double")
    share = 1000 ** (a := mixing_exponent(sources, entropy=0.5)) / (1000**a + 10**a)
    assert abs(-share * np.log(share) - (1 - share) * np.log(1 - share) - 0.5) < 1e-6


def test_katz_is_a_distribution_and_beats_unigrams(spark):
    r, rows = random.Random(1), []
    for k in range(400):
        word, text = 0, []
        for _ in range(40):
            word = (word * 3 + r.choice([1, 1, 1, 2, 5])) % 40
            text.append(f"w{word}")
        rows.append((k, " ".join(text)))
    rows += [(1000, f"w{k}") for k in range(40)]
    frame = spark.createDataFrame([*rows, (2000, None)], "doc_id long, text string")
    scores = katz_scores(frame, F.col("doc_id") % 7 == 2).collect()
    held = [s for s in scores if s.held_out and s.doc_id < 1000]
    assert sum(s.score for s in held) > sum(s.base_score for s in held) + 100
    assert all(s.n_tokens == 1 for s in scores if s.doc_id == 2000)
    assert {s.held_out == (s.doc_id % 7 == 2) for s in scores} == {True}
    assert sum(10**s.score for s in scores if s.doc_id == 1000) < 1


def test_successors_of_one_word_are_spread_over_groups():
    """A made-up chunk in which one word has 20,000 successors."""
    text = " ".join(f"the w{k}" for k in range(20_000))
    words, tokens = np.unique(np.append(word_hashes(text.encode()), END), return_inverse=True)
    row = SimpleNamespace(
        docs=[1], held=packed(np.array([False])), sizes=packed(np.array([len(tokens)], "<i4")), words=packed(words),
        tokens=packed(tokens.astype("<u4")))
    asked = [len(numbers(x, "<u4")) for x in katz.ask_grams(row, 8, order=2)["seen"]]
    assert sum(asked) == 40_001 and max(asked) < 6_000


def test_distinct_numbers_are_those_of_a_full_sort():
    """Numbers that differ in any bit stay apart, also those that differ in the lowest ones alone."""
    r = np.random.default_rng(4)
    spread, close = r.integers(0, 2**64, 500, np.uint64, endpoint=False), np.uint64(7 << 40) + r.integers(0, 60, 500, np.uint64)
    for values in (np.r_[spread, close, spread][r.permutation(1500)], close[:1], close[:0]):
        found, place, which = distinct(values)
        expected, inverse = np.unique(values, return_inverse=True)
        assert (found == expected).all() and (which == inverse).all() and (values[place] == found).all()


def test_katz_order_three(spark):
    """Made-up texts in which a word follows from the two before it."""
    r, rows = random.Random(5), []
    for k in range(300):
        words = [r.randrange(12), r.randrange(12)]
        for _ in range(40):
            words.append((words[-1] * 5 + words[-2] * 7 + r.choice([0, 0, 0, 1])) % 12)
        rows.append((k, " ".join(f"w{w}" for w in words)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    two, three, spread = ({s.doc_id: s.score for s in katz_scores(frame, F.col("doc_id") % 7 == 2, *options).collect()}
                          for options in ((2,), (3,), (3, 1000)))
    assert sum(three[k] for k in range(2, 300, 7)) > sum(two[k] for k in range(2, 300, 7)) + 100
    assert all(abs(three[k] - spread[k]) < 1e-9 for k in three)


def test_word_pieces_are_the_greedy_ones(docs, texts):
    pieces = [b" ", b"a", b"b", b"c", b" a", b" ab", b"abcab", b"bca", b"cab", b" abcb"]
    counter, r = PieceCounter(pieces), random.Random(3)
    for _ in range(3000):
        word = rest = b" " + bytes(r.choices(b"abc", k=r.randint(1, 12)))
        n = 0
        while rest:
            rest, n = rest[max(len(p) for p in pieces if rest.startswith(p)):], n + 1
        assert counter[word] == n
    assert counter[b" abx"] == 1
    assert sorted(r.n_words for r in count_pieces(docs).collect()) == sorted(len((t or "").split()) for _, t in texts)


def test_checksum_split_is_the_one_of_zlib(spark):
    row = spark.range(50).select("id", F.crc32(F.col("id").cast("string")).alias("c")).collect()
    assert all(r.c == zlib.crc32(str(r.id).encode()) for r in row)
