"""Cut web pages into leaf blocks of text, and invent labelled pages to learn from."""

from __future__ import annotations

import html
import random
import re
from typing import NamedTuple

#: Elements that start a block of their own; all others run within one.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html label legend li main menu nav ol optgroup option p pre search section select summary table tbody td tfoot th thead tr ul".split()
)
#: What an opening element ends without an end tag, up to the element that bounds it.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
BOUNDS = frozenset("ul ol menu dl table select html body div article section aside nav".split())

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<svg\b(?:"[^"]*"|'[^']*'|[^>"'])*+(?<=/)>
    |<(script|style|title|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1[^>]*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>
    |<[a-z/!?][^>]*(?:>|\Z)
    |([^<]+|<)""",
    re.S | re.I | re.X,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
UNDISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int


def is_hidden(attributes: str) -> bool:
    """Whether an element has the attribute ``hidden`` or a style that doesn't display it."""
    for name, value in ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden" or (name.lower() == "style" and UNDISPLAYED.search(html.unescape(value.strip("\"'")))):
            return True
    return False


def leaf_blocks(page: str) -> list[Block]:
    """The blocks of a page that hold text, in order.

    Character references are decoded and white space becomes single spaces. A
    path lists the open block elements, each with the words of its class, id
    and role; ``linked`` counts the characters inside links. Scripts, styles,
    comments, titles and hidden elements hold no text; broken markup is read as
    far as it goes.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], bool]] = []
    parts: list[str] = []
    linked, in_link = 0, False

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text and not any(s[2] for s in stack):
            blocks.append(Block(tuple(w for s in stack for w in s[1]), text, min(linked, len(text))))
        parts.clear()
        linked = 0

    for raw, end, name, attributes, text in (m.groups() for m in TOKEN.finditer(page)):
        if text:
            plain = html.unescape(text)
            parts.append(plain)
            linked += len(plain) * in_link
            continue
        name = (name or "").lower()
        if name == "a":
            in_link = not end
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            flush()
            in_link = False
            open_names = [s[0] for s in stack]
            if end:
                if name in open_names:
                    del stack[len(open_names) - 1 - open_names[::-1].index(name) :]
                continue
            if "p" in open_names:
                del stack[open_names.index("p") :]
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in ENDS.get(name, ()):
                    del stack[i:]
                    break
                if stack[i][0] in BOUNDS:
                    break
            if name != "hr":
                words = re.findall("[a-z]+", " ".join(NAMED.findall(attributes or "")).lower())
                stack.append((name, (f"<{name}>", *words), is_hidden(attributes or "")))
    flush()
    return blocks


#: Names that sites give to the parts of a page, by kind.
ARTICLE_NAMES = "article post entry content story text body main page blog news document prose".split()
OTHER_NAMES = {
    "menu": "menu nav navbar navigation breadcrumb breadcrumbs tabs toc topbar links pagination pager".split(),
    "header": "header masthead banner logo branding top tagline".split(),
    "side": "sidebar side aside related widget recommended trending popular more tags share social".split(),
    "notice": "cookie notice consent alert popup modal gdpr warning message newsletter subscribe".split(),
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion banner commercial".split(),
    "form": "form login search signup contact register".split(),
    "comments": "comments comment reply replies discussion respond thread disqus".split(),
    "footer": "footer bottom copyright legal imprint credits".split(),
}
ELEMENTS = {"menu": "nav", "header": "header", "side": "aside", "form": "form", "footer": "footer"}
CUES = {
    "menu": "home about contact next previous menu",
    "header": "welcome search menu",
    "side": "related read more share follow",
    "notice": "cookies accept privacy policy agree",
    "advert": "buy now sale offer free",
    "form": "name email password submit send",
    "comments": "reply says thanks ago posted",
    "footer": "copyright rights reserved terms privacy ©",
}


def invent_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A made-up page, and for each of its leaf blocks whether it belongs to the article."""
    out, labels = ["<!DOCTYPE html><html><head><title>x</title></head><body>"], []
    punctuated, paragraph = rng.random() < 0.5, rng.choice(["p", "p", "p", "div"])

    def words(low: int, high: int, cues: str = "") -> str:
        made = ["".join(rng.choices(("an", "er", "the", "on", "ti", "qu", "es", "ou"), k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
        if cues and rng.random() < 0.5:
            made[rng.randrange(len(made))] = rng.choice(cues.split())
        if punctuated and len(made) > 5:
            made = [w + rng.choice(["", "", "", "", "", "", "", ",", ","]) for w in made[:-1]] + [made[-1] + "."]
        return " ".join(made)

    def leaf(tag: str, text: str, keep: bool, link: bool = False) -> None:
        out.append(f"<{tag}>" + (f'<a href="x">{text}</a>' if link else text) + ("" if tag == "p" and rng.random() < 0.2 else f"</{tag}>"))
        labels.append(keep)

    def opened(kind: str) -> str:
        names = ARTICLE_NAMES if kind == "article" else OTHER_NAMES[kind]
        if kind == "article" and rng.random() < 0.1:
            out.append("<table><tr><td>")
            return "</td></tr></table>"
        own = {"article": rng.choice(["article", "main"])} | ELEMENTS
        if kind in own and rng.random() < 0.6:
            tag, named = own[kind], rng.random() < 0.4
        else:
            tag, named = rng.choice(["div", "div", "section"]), True
        out.append(f"<{tag}" + (f' {rng.choice(["class", "id"])}="{rng.choice(names)}{rng.choice(["", "-box", " wide", "-inner"])}"' if named else "") + ">")
        return f"</{tag}>"

    def other(kind: str) -> None:
        bare = kind == "menu" and rng.random() < 0.2
        end = "" if bare else opened(kind)
        if bare or (kind in ("menu", "side", "footer") and rng.random() < 0.7):
            out.append("<ul>")
            for _ in range(rng.randint(2, 9)):
                leaf("li", words(1, 5, CUES[kind]), False, True)
            out.append("</ul>")
        else:
            for _ in range(rng.randint(1, 6 if kind == "comments" else 2)):
                low, high = (3, 60) if kind in ("comments", "advert", "notice", "footer") else (1, 10)
                leaf(rng.choice(["p", "div", "span><p", "h3"]).split(">")[-1].replace("<", ""), words(low, high, CUES[kind]), False, rng.random() < 0.3)
        out.append(end)

    for kind in ("notice", "header", "menu", "advert", "side", "form"):
        if rng.random() < 0.5:
            other(kind)
    wrapped = rng.random() < 0.3
    out.append('<div class="wrapper">' if wrapped else "")
    end = opened("article")
    if rng.random() < 0.8:
        leaf("h1", words(2, 12), True)
    for _ in range(rng.choice([1, 2, 4, 8, 16, 30])):
        roll = rng.random()
        if roll < 0.75:
            leaf(paragraph, words(1, 80), True)
        elif roll < 0.82:
            leaf(rng.choice(["h2", "h3"]), words(1, 8), True)
        elif roll < 0.9:
            out.append("<ul>")
            for _ in range(rng.randint(1, 5)):
                leaf("li", words(1, 20), True, rng.random() < 0.2)
            out.append("</ul>")
        elif roll < 0.95:
            leaf(rng.choice(["blockquote", "pre", "figcaption", "td"]), words(2, 40), True)
        else:
            other(rng.choice(["advert", "side", "notice", "form"]))
    out.append(end)
    for kind in ("advert", "comments", "side", "form", "menu", "notice"):
        if rng.random() < 0.35:
            other(kind)
    out.append("</div>" if wrapped else "")
    if rng.random() < 0.8:
        other("footer")
    return "".join(out) + "</body></html>", labels
