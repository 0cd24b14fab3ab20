"""A light tree of the block elements of a web page, and features of its nodes."""

from __future__ import annotations

import html
import re

import numpy as np

_COMMENT, _OTHER = r"<!--(?:-?>|.*?(?:--!?>|\Z))", r"<[!?/][^>]*>"
_TAG = r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>"
# Only a quotation mark right after an equals sign hides a > from the tag's end.
_QUOTING_TAG = r"""<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>"""
_TOKEN = re.compile(f"{_COMMENT}|{_QUOTING_TAG}|{_TAG}|{_OTHER}", re.S)
# The same for pages with a quotation that never ends.
_PLAIN_TOKEN = re.compile(f"{_COMMENT}|{_TAG}|{_OTHER}()()()", re.S)
# What a page that breaks off may end with: a comment, or a tag with attributes.
_BROKEN_OFF = re.compile(r"<!--.*|<[a-zA-Z][\w-]*\s+[\w:-]+\s*=[^<]*\Z|</[a-zA-Z]*\Z", re.S)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that start a text block of their own; all others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul "
    "caption".split()
)
# Elements whose content is never text to read.
SILENT = frozenset("script style title template svg noscript iframe object select button textarea canvas audio video "
                   "annotation annotation-xml".split())
_RAW = frozenset("script style title textarea iframe noscript".split())
# Elements that can stand in a head; any other one, or text, ends it.
_IN_HEAD = frozenset("html head base basefont bgsound link meta noscript script style template title".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An open element ends when one of these starts inside its nearest container.
_ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
    "td": ("td th", "table tr"), "th": ("td th", "table tr"), "tbody": ("thead tbody tfoot tr td th", "table"),
}

# Words of tag names and class, id and role attributes that hint at a node's purpose.
HINTS = {
    "content": "article content post entry story main text prose body markdown",
    "navigation": "nav navbar navigation menu breadcrumb breadcrumbs pager pagination tabs toc skip",
    "header": "header masthead topbar logo branding toolbar",
    "footer": "footer copyright legal colophon imprint",
    "side": "aside sidebar rail widget related recommended popular trending complementary more",
    "advert": "ad ads advert advertisement adsense sponsor sponsored promo promotion banner dfp",
    "notice": "cookie cookies consent notice gdpr modal popup overlay alert paywall newsletter subscribe signup",
    "form": "form search login register fieldset dialog",
    "comment": "comment comments disqus reply replies respond discussion reviews",
    "social": "share sharing social follow facebook twitter",
    "heading": "h1 h2 h3 h4 h5 h6",
    "list": "ul ol li menu dl dd dt",
    "paragraph": "p blockquote pre",
}
_HINT_OF = {word: 1 << i for i, words in enumerate(HINTS.values()) for word in words.split()}
N_FEATURES = 2 * len(HINTS) + 14


class Node:
    __slots__ = ("tag", "hints", "parent", "items", "marked", "length", "linked", "tags", "marks", "depth", "children")

    def __init__(self, tag: str, attributes: str, parent: Node | None):
        self.tag, self.parent, self.items, self.children = tag, parent, [], []
        self.depth = parent.depth + 1 if parent else 0
        self.hints, self.marked = _HINT_OF.get(tag, 0), False
        if attributes:
            for match in _ATTRIBUTE.finditer(attributes):
                self.marked |= match[0].startswith("data-main")
                for word in _WORD.findall(match[1] or match[2] or match[3] or ""):
                    self.hints |= _HINT_OF.get(word.lower(), 0)
        self.length = self.linked = self.marks = 0
        self.tags = 1

    def segments(self) -> list[str]:
        """Runs of text between child blocks, white space collapsed, and the children between them."""
        out, run = [], []
        for item in [*self.items, None]:
            if isinstance(item, str):
                run.append(item)
                continue
            if run and (text := " ".join("".join(run).split())):
                out.append(text)
            run = []
            if item is not None:
                out.append(item)
        return out


def parse(page: str) -> list[Node]:
    """Block nodes of a page in page order, the root first; broken markup never fails."""
    root = Node("html", "", None)
    nodes, open_nodes, at = [root], [root], 0
    silent, link, in_head = None, 0, False
    # Blocks opened inside the silent element, and whether it has an end of its own.
    inner, ended = [], True
    endless: set[str] = set()

    def text(raw: str) -> None:
        if raw and silent is None:
            raw = html.unescape(raw) if "&" in raw else raw
            node = open_nodes[-1]
            node.items.append(raw)
            size = len(raw) if not raw.isspace() else 0
            node.length += size
            node.linked += size if link else 0
            node.marks += sum(map(raw.count, ".,;:!?"))

    # No tag ends after the last >, and nothing is searched for there.
    position, token, last = 0, _TOKEN, page.rfind(">") + 1
    while match := token.search(page, position, last):
        position = match.end()
        if match[5]:
            token = _PLAIN_TOKEN
        between = page[at : match.start()]
        in_head = in_head and (silent is not None or not between.strip())
        if not in_head:
            text(between)
        at = position
        tag = match[2] or match[5]
        if not tag:
            continue
        tag, closes = tag.lower(), bool(match[1] or match[4])
        attributes = match[3] or match[6] or ""
        if silent is not None:
            if closes and tag == silent:
                silent = None
                continue
            if tag in _RAW and not closes and not attributes.endswith("/"):
                position = at = _end_of(tag, page, position, endless) or position
                continue
            if tag not in BLOCKS:
                continue
            if ended:
                if not closes:
                    inner += [tag] if tag not in _VOID else []
                    continue
                if tag in inner:
                    while inner.pop() != tag:
                        pass
                    continue
                if all(node.tag != tag for node in open_nodes[1:]):
                    continue
            # The element was left open: its parent closes, or the next block begins.
            silent = None
        if tag == "head":
            in_head = not closes
            continue
        in_head = in_head and tag in _IN_HEAD
        if tag in SILENT:
            if not closes and not attributes.endswith("/"):
                end = _end_of(tag, page, position, endless)
                if tag in _RAW:
                    position = at = end or len(page)
                else:
                    silent, inner, ended = tag, [], end is not None
            continue
        if in_head:
            continue
        if tag not in BLOCKS:
            open_nodes[-1].tags += 1
            if tag == "a":
                link = 0 if closes else 1
            elif tag in ("br", "img", "input"):
                text(" ")
            continue
        link = 0
        if closes:
            for i in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[i].tag == tag:
                    del open_nodes[i:]
                    break
            continue
        if tag in ("html", "body"):
            continue
        ends, within = _ENDS.get(tag, ("p", ""))
        for i in range(len(open_nodes) - 1, 0, -1):
            if open_nodes[i].tag == "p" or open_nodes[i].tag in ends.split():
                del open_nodes[i:]
                if tag not in _ENDS:
                    break
            elif tag not in _ENDS or open_nodes[i].tag in within.split():
                break
        node = Node(tag, attributes, open_nodes[-1])
        open_nodes[-1].items.append(node)
        open_nodes[-1].children.append(node)
        nodes.append(node)
        if tag not in _VOID:
            open_nodes.append(node)
    text(page[at:last] + _BROKEN_OFF.sub("", page[max(at, last) :], count=1))
    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.length += node.length
        parent.linked += node.linked
        parent.tags += node.tags
        parent.marks += node.marks
        parent.marked |= node.marked
    return nodes


def _end_of(tag: str, page: str, position: int, endless: set[str]) -> int | None:
    """Where the element that was opened before ``position`` ends, if it is closed.

    A button can't hold a button, nor a select a select, so the next one's start
    shows that this one was left open.  ``endless`` gathers tags that don't
    occur again, so that the rest of the page is searched once for each.
    """
    if tag in endless:
        return None
    opens = f"<{tag}[\\s>]|" if tag in ("button", "select") else ""
    end = re.compile(f"{opens}</{tag}\\s*>", re.I).search(page, position)
    if end is None:
        endless.add(tag)
    return end.end() if end and end[0][1] == "/" else None


def features(nodes: list[Node]) -> np.ndarray:
    """One row per node: hints of the node and of its ancestors, densities, depth and siblings."""
    inherited: dict[int, int] = {}
    numbers = np.empty((len(nodes), 14))
    hints = np.empty((len(nodes), 2), np.int64)
    total = max(1, nodes[0].length)
    for i, node in enumerate(nodes):
        parent = node.parent
        above = inherited[id(parent)] if parent else 0
        inherited[id(node)] = above | node.hints
        hints[i] = node.hints, above
        family = parent or node
        n = max(1, len(family.children))
        numbers[i] = (
            node.length, node.length / node.tags, node.linked / max(1, node.length), node.marks / max(1, node.length),
            node.length / total, node.depth, n, node.length * n / max(1, family.length), family.linked / max(1, family.length),
            family.length / total, family.length / family.tags, len(node.children), i / len(nodes), family.marks / max(1, family.length),
        )
    bits = (hints[:, :, None] >> np.arange(len(HINTS))) & 1
    return np.concatenate([bits.reshape(len(nodes), -1), numbers], axis=1)


def decode(nodes: list[Node], log_odds: np.ndarray) -> list[bool]:
    """The likeliest choice of kept nodes in which a dropped node keeps none below it."""
    place = {id(node): i for i, node in enumerate(nodes)}
    # Log-probabilities of keeping and of dropping each node.
    keep, drop = (-np.logaddexp(0, -log_odds)).tolist(), (-np.logaddexp(0, log_odds)).tolist()
    for i in range(len(nodes) - 1, 0, -1):
        parent = place[id(nodes[i].parent)]
        keep[parent] += max(keep[i], drop[i])
        drop[parent] += drop[i]
    kept = [True] * len(nodes)
    for i in range(1, len(nodes)):
        kept[i] = kept[place[id(nodes[i].parent)]] and keep[i] > drop[i]
    return kept


def blocks(nodes: list[Node], kept: list[bool]) -> list[str]:
    """Text blocks of the kept nodes in page order."""
    chosen = {id(node) for node, k in zip(nodes, kept) if k}
    out, stack = [], [nodes[0]]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            out.append(item)
        elif id(item) in chosen:
            stack.extend(reversed(item.segments()))
    return out
