"""Made-up web pages whose main text is known, to train the main-text classifier on.

Pages mix common layouts: the article in an <article>, <main> or plain <div>, and around or inside it menus, headers, footers,
sidebars, notices, adverts, forms, share bars and reader comments, with usual or with no telling attributes.  Tables, lists of
links, folded sections and figures occur in the main text as well as outside it.
Nodes of the main text carry the attribute ``data-main``, which the classifier does not see.
"""

import random
import re

JUNK_NAMES = {
    "nav": ["nav", "menu", "navbar", "breadcrumb", "main-menu", "pagination"],
    "header": ["header", "masthead", "site-header", "topbar", "branding"],
    "footer": ["footer", "site-footer", "copyright", "colophon", "bottom"],
    "aside": ["sidebar", "widget", "related", "rail", "more-stories", "popular"],
    "notice": ["cookie-notice", "notice", "banner", "consent", "alert", "subscribe-banner", "gdpr"],
    "ad": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "ad-slot"],
    "form": ["newsletter", "search-form", "login", "signup", "contact-form"],
    "share": ["share", "social", "share-buttons", "follow"],
    "comments": ["comments", "comment-list", "discussion", "replies", "responses"],
}
MAIN_NAMES = ["content", "post", "entry-content", "article-body", "story", "main", "post-body", "text", ""]
RICH = ["table", "links", "details", "figure", "section"]
TAGS = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form", "comments": "section"}


def sample_page(r: random.Random) -> str:
    def prose(low: int, high: int) -> str:
        return " ".join("".join(r.choices("aeinorst", k=r.randint(2, 9))) for _ in range(r.randint(low, high))).capitalize() + "."

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{prose(1, 3)}</a></li>' for _ in range(n)) + "</ul>"

    def item(low: int, high: int) -> str:
        return f'<a href="#">{prose(low, high)}</a>' if r.random() < 0.4 else prose(low, high)

    def rich(kind: str) -> str:
        """A table, list of links, folded section, figure or section, as found anywhere on a page."""
        text = "".join(f"<p>{prose(3, 60)}</p>" for _ in range(r.randint(1, 3)))
        if kind == "table":
            rows = ["".join(f"<td>{item(1, 6)}</td>" for _ in range(r.randint(1, 4))) for _ in range(r.randint(1, 6))]
            head = f"<tr><th>{prose(1, 2)}</th><th>{prose(1, 2)}</th></tr>" * (r.random() < 0.5)
            body = head + "".join(f"<tr>{row}</tr>" for row in rows)
            return f"<table>{f'<tbody>{body}</tbody>' if r.random() < 0.5 else body}</table>"
        if kind == "figure":
            return f'<figure><img src="x.png"><figcaption>{item(2, 20)}</figcaption></figure>'
        if kind == "details":
            return f"<details><summary>{prose(1, 6)}</summary>{text if r.random() < 0.7 else prose(3, 40)}</details>"
        if kind == "section":
            inner = text + (rich(r.choice(RICH)) if r.random() < 0.4 else "")
            return f"<{(t := r.choice(['section', 'div']))}><h{(n := r.randint(2, 4))}>{prose(1, 6)}</h{n}>{inner}</{t}>"
        return links(r.randint(1, 8))

    def junk(kind: str) -> str:
        name = r.choice(JUNK_NAMES[kind])
        telling = TAGS.get(kind)
        tag = telling if telling and r.random() < 0.6 else r.choice(["div", "div", "section"])
        attribute = "" if tag == telling and tag != "section" and r.random() < 0.5 else f' {r.choice(["class", "id", "class"])}="{name}"'
        body = {
            "nav": lambda: links(r.randint(2, 9)), "header": lambda: r.choice([prose(1, 4), f"<h1>{prose(1, 3)}</h1>", f"<p>{prose(3, 9)}</p>" + links(3)]),
            "footer": lambda: r.choice([prose(3, 40), f"<p>{prose(4, 40)}</p>" + links(4)]),
            "aside": lambda: f"<h3>{prose(1, 3)}</h3>" + r.choice([links(r.randint(2, 6)), f"<p>{prose(5, 60)}</p>"]),
            "notice": lambda: r.choice([prose(5, 40), f"<p>{prose(5, 40)}</p><button>OK</button>"]),
            "ad": lambda: r.choice([prose(2, 40), f"<p>{prose(4, 40)}</p>", f'<a href="#">{prose(3, 12)}</a>']),
            "form": lambda: f"<label>{prose(1, 4)}</label><input><p>{prose(3, 20)}</p><button>Go</button>",
            "share": lambda: r.choice([links(3), f'<a href="#">{prose(1, 2)}</a> <a href="#">{prose(1, 2)}</a>']),
            "comments": lambda: f"<h3>{prose(1, 3)}</h3>" + "".join(
                f'<{(t := r.choice(["div", "li", "article"]))} class="{r.choice(["comment", "reply", "item"])}"><p>{prose(3, 60)}</p></{t}>'
                for _ in range(r.randint(1, 5))),
        }[kind]()
        if r.random() < 0.15:
            body += rich(r.choice(RICH))
        return f"<{tag}{attribute}>{body}</{tag}>"

    def main_block() -> str:
        if r.random() < 0.15:
            return re.sub(r"<(\w+)", r"<\1 data-main", rich(r.choice(RICH)))
        kind = r.random()
        if kind < 0.75:
            return f"<p data-main>{prose(1, 120)}</p>" if r.random() < 0.8 else f"<p data-main>{prose(3, 9)} <a href='#'>{prose(1, 4)}</a> {prose(3, 60)}</p>"
        if kind < 0.83:
            return f"<h2 data-main>{prose(1, 8)}</h2>"
        if kind < 0.9:
            return "<ul data-main>" + "".join(f"<li data-main>{prose(2, 25)}</li>" for _ in range(r.randint(2, 6))) + "</ul>"
        if kind < 0.95:
            return f"<blockquote data-main>{prose(5, 60)}</blockquote>"
        return f"<div data-main>{prose(5, 80)}</div>"

    def some(kinds: list[str], chance: float) -> str:
        return "".join(junk(k) for k in kinds if r.random() < chance)

    blocks = [f"<h1 data-main>{prose(2, 12)}</h1>"] * (r.random() < 0.8) + [main_block() for _ in range(r.choice([1, 1, 2, 4, 8, 15]))]
    if r.random() < 0.3:
        blocks.insert(r.randint(0, len(blocks)), junk(r.choice(["ad", "share", "aside", "notice", "form"])))
    tag = r.choice(["article", "article", "main", "div", "div", "section"])
    name = r.choice(MAIN_NAMES)
    attribute = f' class="{name}"' if name and (tag == "div" or r.random() < 0.5) else ""
    text = prose(5, 80) if r.random() < 0.1 else ""
    inner = f"<{tag}{attribute}{' data-main' * bool(text)}>{text}{''.join(blocks)}</{tag}>"
    if r.random() < 0.3:
        inner = f"<main>{inner}{some(['share', 'comments'], 0.4)}</main>"
    if r.random() < 0.4:
        inner = f'<div class="{r.choice(["container", "wrapper", "page", "row"])}">{inner}{some(["aside", "comments"], 0.4)}</div>'
    before, after = some(["notice", "header", "nav", "ad"], 0.5), some(["share", "comments", "aside", "ad", "form", "notice", "footer"], 0.45)
    return f"<html><head><title>{prose(2, 6)}</title></head><body>{before}{inner}{after}</body></html>"
