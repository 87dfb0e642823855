"""Token ids of texts by a byte-level BPE vocabulary, with the ids of each distinct word kept for reuse."""

import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_WORDS = 800_000
LONGEST_CACHED = 50
WORDS_AT_ONCE = 200
CUT = re.compile(r"(?<=\S) (?=\S)")
SPACE = r"[\s\v\x1c-\x1f\x{85}\pZ]"
BESIDE_SPACE = f"(^|{SPACE}) | ({SPACE}|$)"
MARKS = pa.array([*".,;:!?*$#%&"])
NO_IDS = pa.scalar(b"", pa.large_binary())


def vocabulary(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the byte-level one in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Turns texts into little-endian 32-bit token ids, as the tokenizer gives them for a whole text.

    The vocabulary never merges across a single space between two words, nor across the border of a letter and a mark.
    So texts are put together from the ids of their distinct words, and words from those of their stem and last mark.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.stems: dict[str, bytes] = {}
        tokens = self.tokenizer.get_vocab()
        self.begins_word = np.zeros(max(tokens.values()) + 1, bool)
        self.begins_word[[number for token, number in tokens.items() if token[0] == "Ġ"]] = True  # how a space is written there

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, stems: list[str]) -> dict[str, bytes]:
        """The ids of stems as they follow a space."""
        alone = [s for s in stems if " " in s or s[-1].isspace()]
        learned = dict(zip(alone, self.encode([" " + s for s in alone]), strict=True))
        if alone:
            stems = [s for s in stems if s not in learned]
        groups = [" " + " ".join(stems[at:at + WORDS_AT_ONCE]) for at in range(0, len(stems), WORDS_AT_ONCE)]
        packed = b"".join(self.encode(groups))
        edges = np.append(4 * np.flatnonzero(self.begins_word[np.frombuffer(packed, "<u4")]), len(packed)).tolist()
        learned.update(zip(stems, [packed[i:j] for i, j in zip(edges, edges[1:])], strict=True))
        return learned

    def ids_of(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of distinct words as they follow a space."""
        last = pc.utf8_slice_codeunits(words, -1)
        marked = pc.and_(pc.is_in(last, value_set=MARKS), pc.utf8_is_alpha(pc.utf8_slice_codeunits(words, -2, -1)))
        which = pc.if_else(marked, pc.utf8_slice_codeunits(words, 0, -1), words).dictionary_encode()
        stems = which.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = [self.stems.get(s) for s in stems]
        learned = self.learn([s for s, ids in zip(stems, found) if ids is None])
        found = [learned[s] if ids is None else ids for s, ids in zip(stems, found)]
        if len(self.stems) + len(learned) > CACHED_WORDS:  # words in use stay known
            self.stems, learned = {}, dict(zip(stems, found))
        self.stems.update((s, ids) for s, ids in learned.items() if len(s) <= LONGEST_CACHED)
        marks = pa.array(self.encode(MARKS.to_pylist()), pa.large_binary()).take(pc.index_in(last, value_set=MARKS))
        found = pa.array(found, pa.large_binary()).take(which.indices)
        return pc.binary_join_element_wise(found, pc.if_else(marked, marks, NO_IDS), NO_IDS)

    def __call__(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        texts = pa.array([text or "" for text in texts], pa.string())
        split = split_words(texts)
        starts, words = split.offsets.to_numpy(), split.flatten()
        heads = self.encode(words.take(pa.array(starts[:-1])).to_pylist())  # no space before these
        follows = np.ones(len(words), bool)
        follows[starts[:-1]] = False
        words = pc.if_else(pa.array(follows), words, pa.scalar(None, pa.string())).dictionary_encode()
        ids = pa.concat_arrays([self.ids_of(words.dictionary), pa.array([b""], pa.large_binary())])
        _, offsets, data = ids.take(words.indices.fill_null(len(ids) - 1)).buffers()
        edges, data = np.frombuffer(offsets, "<i8")[starts].tolist(), memoryview(data or b"")
        return [head + data[i:j] for head, i, j in zip(heads, edges, edges[1:])]


def split_words(texts: pa.StringArray) -> pa.ListArray:
    """Each text cut at its single spaces between two words; longer white space stays inside a word."""
    uneven = pc.match_substring_regex(texts, BESIDE_SPACE)
    even = pc.split_pattern(texts.filter(pc.invert(uneven)), " ")
    if len(even) == len(texts):
        return even
    rest = pa.array([CUT.split(text) for text in texts.filter(uneven).to_pylist()], even.type)
    order = np.argsort(uneven.to_numpy(zero_copy_only=False), kind="stable")
    return pa.concat_arrays([even, rest]).take(pa.array(np.argsort(order)))


ENCODERS: dict[int, Encoder] = {}


def encoder(content: str) -> Encoder:
    """One encoder per worker process and vocabulary, so that later tasks find the words of earlier ones."""
    if hash(content) not in ENCODERS:
        ENCODERS[hash(content)] = Encoder(content)
    return ENCODERS[hash(content)]
