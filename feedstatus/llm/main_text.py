"""Main text of web pages: boosted trees judge the blocks of a page, and decoding makes their choices agree.

Blocks (elements that start a new line) get features from their own text, their subtree, their attributes, depth and
siblings.  A block can only be kept if the blocks around it are, so the best consistent choice for the whole page is found
from the leaves up: a block stays if its own score and the gains below it are together positive.
"""

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from feedstatus.llm.boosting import BINS, BoostedTrees
from feedstatus.llm.sample_pages import JUNK_NAMES, sample_page
from feedstatus.session import ship_code

HIDDEN = {"head", "script", "style", "template", "noscript", "button", "select", "textarea", "svg", "iframe", "object", "canvas"}
KINDS = [
    {"article", "main"}, {"nav", "menu"}, {"header"}, {"footer", "address"}, {"aside", "dialog"}, {"form", "fieldset", "label"},
    {"h1", "h2", "h3", "h4", "h5", "h6"}, {"p", "blockquote", "pre"}, {"ul", "ol", "dl"}, {"li", "dt", "dd"},
    {"table", "tbody", "thead", "tfoot", "tr", "td", "th", "caption"}, {"figure", "figcaption"}, {"div", "section", "details", "summary"},
]
BLOCKS = {"html", "body", *HIDDEN, *(tag for kind in KINDS for tag in kind)}
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}}
AROUND_ENDS = {"ul", "ol", "dl", "table"}
BREAKS = {"br", "hr"}
TOKENS = [{t for name in names for t in name.split("-")} - {"main", "more", "slot"} for names in JUNK_NAMES.values()]
GOOD_TOKENS = {"content", "post", "entry", "article", "story", "body", "text", "main"}


class Block:
    __slots__ = ("tag", "parent", "depth", "tokens", "main", "own", "links", "chars", "linked", "blocks", "children", "place")

    def __init__(self, tag: str, parent: "Block | None", attributes: list):
        self.tag, self.parent, self.depth = tag, parent, parent.depth + 1 if parent else 0
        named = dict(attributes)
        self.tokens = frozenset(re.findall(r"[a-z]+", " ".join(named.get(k) or "" for k in ("class", "id", "role")).lower()))
        self.main = "data-main" in named
        self.own = self.links = self.children = 0
        self.place = parent.children if parent else 0
        if parent:
            parent.children += 1


class Page(HTMLParser):
    """The visible text of a page in pieces, each with the block that it lies in.  Bad nesting is tolerated, at a cost linear in the page."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.blocks, self.pieces, self.link = [Block("html", None, [])], [], False
        self.at = self.blocks[0]
        self.open: dict[str, list[Block]] = defaultdict(list)
        self.hidden = 0
        self.feed(html or "")
        self.close()
        for b in self.blocks:
            b.chars, b.linked, b.blocks = b.own, b.links, 1
        for b in reversed(self.blocks[1:]):
            up = b.parent
            up.chars, up.linked, up.blocks, up.main = up.chars + b.chars, up.linked + b.linked, up.blocks + b.blocks, up.main or b.main

    def innermost(self, tags: set[str]) -> int:
        """Depth of the innermost open block with one of the tags, 0 if there is none."""
        return max(self.open[tag][-1].depth if self.open[tag] else 0 for tag in tags)

    def leave(self, depth: int) -> None:
        """Close the open blocks from ``depth`` on."""
        while self.at.depth >= depth:
            self.hidden -= self.at.tag in HIDDEN
            self.open[self.at.tag].pop()
            self.at = self.at.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self.link = True
        elif tag in BREAKS:
            self.pieces.append((self.at, " "))
        elif tag in BLOCKS and tag != "html":
            if tag in ENDS:
                depth = self.innermost(ENDS[tag])
                if depth > self.innermost(AROUND_ENDS):
                    self.leave(depth)
            elif self.at.tag == "p":
                self.leave(self.at.depth)
            self.at = Block(tag, self.at, attrs)
            self.open[tag].append(self.at)
            self.blocks.append(self.at)
            self.hidden += tag in HIDDEN
            self.pieces.append((self.at, " "))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        elif tag in BLOCKS:
            if depth := self.innermost({tag}):
                self.leave(depth)
            self.pieces.append((self.at, " "))

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append((self.at, data))
            size = len(data) - data.count(" ")
            self.at.own += size
            self.at.links += size * self.link

    def features(self) -> np.ndarray:
        page = max(1, self.blocks[0].chars)
        rows, names = [], {}
        for b in self.blocks:
            around = names.get(b.parent, [0] * (len(TOKENS) + 1))
            own = [int(bool(t & b.tokens)) for t in TOKENS] + [int(bool(GOOD_TOKENS & b.tokens))]
            names[b] = [max(a, o) for a, o in zip(around, own)]
            kind = [int(b.tag in tags) for tags in KINDS]
            above = names[b.parent, "kind"] if b.parent else [0] * 6
            names[b, "kind"] = [max(a, k) for a, k in zip(above, kind[:6])]
            rows.append([
                *own, *around, *kind, *above, 2 * int(b.own).bit_length() // 2, int(b.chars).bit_length(), int(10 * b.linked / (b.chars or 1)),
                int(b.chars / b.blocks).bit_length(), min(b.depth, BINS - 1), min(b.place, BINS - 1),
                min(b.parent.children if b.parent else 0, BINS - 1), int(10 * b.chars / page)])
        return np.minimum(rows, BINS - 1)

    def main_text(self, scores: np.ndarray) -> str:
        gain = {b: s * (1 + int(b.own).bit_length()) for b, s in zip(self.blocks, np.clip(scores, -4, 4).tolist())}
        for b in reversed(self.blocks[1:]):
            gain[b.parent] += max(0.0, gain[b])
        kept = {self.blocks[0]}
        for b in self.blocks[1:]:
            if b.parent in kept and (gain[b] > 0 or b.tag == "body"):
                kept.add(b)
        return " ".join("".join(text if b in kept else " " for b, text in self.pieces).split())


@lru_cache(maxsize=4)
def trained_model(pages: int = 1200, seed: int = 1) -> BoostedTrees:
    """Trees fitted on ``pages`` made-up pages, a bound that does not depend on the table to extract from."""
    r = random.Random(seed)
    samples = [Page(sample_page(r)) for _ in range(pages)]
    return BoostedTrees().fit(
        np.concatenate([p.features() for p in samples]), np.array([b.main for p in samples for b in p.blocks], float))


def extract_main_text(pages: DataFrame, training_pages: int = 1200) -> DataFrame:
    """``page_id, url, text``: the main text of every page, white space collapsed, character references decoded.

    Null and empty pages, and pages without main text, give an empty text.  Pages are read whole.
    """
    ship_code(pages.sparkSession)
    model = pages.sparkSession.sparkContext.broadcast(trained_model(training_pages))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for at in range(0, len(batch), 200):
                parsed = [Page(html) for html in batch["html"].iloc[at:at + 200]]
                features = [p.features() for p in parsed]
                cuts = np.cumsum([len(f) for f in features])[:-1]
                texts += [p.main_text(s) for p, s in zip(parsed, np.split(model.value.log_odds(np.concatenate(features)), cuts))]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts})

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string")
