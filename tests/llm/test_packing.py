"""Token ids of texts with odd white space and special tokens, and how full packed sequences get.  All texts are made up for the tests."""

import random

from tokenizers import Tokenizer

from feedstatus.llm import tokens
from feedstatus.llm.packing import pack_documents
from feedstatus.llm.tokens import Encoder, vocabulary

PARTS = ["a", "Word", " ", "\n", "  ", "<|endoftext|>", "1", ".", "'s", " ", "\x1c", "\x85", "​", "é", "语", "$$", "?!", "\t"]


def test_ids_are_those_of_the_whole_text():
    r = random.Random(1)
    texts = ["", " ", "one two", "end<|endoftext|> of <|endoftext|>text", "a.\nB c", *["".join(r.choices(PARTS, k=r.randint(1, 30))) for _ in range(5000)]]
    tokenizer, encode = Tokenizer.from_str(vocabulary()), Encoder(vocabulary())
    for _ in range(2):  # the second time all words are known
        for text, ids in zip(texts, encode(texts), strict=True):
            assert memoryview(ids).cast("I").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    assert encode([None, "one"]) == [b"", encode(["one"])[0]] and encode([]) == []
    assert 50256 in memoryview(encode(["a <|endoftext|> b"])[0]).cast("I").tolist()


def test_words_in_use_are_encoded_once(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 3)
    encode, learned = Encoder(vocabulary()), []
    learn = encode.learn
    monkeypatch.setattr(encode, "learn", lambda words: learned.extend(words) or learn(words))
    for _ in range(3):
        encode(["of words, more words than are kept. Words"])
    assert sorted(learned) == ["Words", "are", "kept", "more", "than", "words"]


def test_little_padding(spark):
    r = random.Random(2)
    docs = spark.createDataFrame([(k, "a " * r.randint(1, 900)) for k in range(2000)], "doc_id long, text string").repartition(6)
    pieces = pack_documents(docs, window=256).select("length", "sequence_id").collect()
    used = sum(p.length for p in pieces)
    assert used > 0.98 * 256 * len({p.sequence_id for p in pieces})
