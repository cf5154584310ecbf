"""Lenient HTML parsing, with plain-text and Markdown extraction."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
CODE_TAGS = {"script", "style"}
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Block-level elements, which implicitly close an open paragraph.
BLOCK_TAGS = {
    *HEADINGS,
    *"""address article aside blockquote dd details div dl dt fieldset figcaption figure footer
    form header hr li main nav ol p pre section table ul""".split(),
}

# Media and boilerplate elements, excluded from Markdown output along with their captions.
BOILERPLATE_TAGS = CODE_TAGS | set(
    "aside audio button figure footer form head iframe nav noscript picture svg video".split()
)
EMPHASIS_MARKERS = {"b": "**", "strong": "**", "i": "*", "em": "*"}


@dataclass
class Element:
    """An HTML element with its attributes, child elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    def walk(self, skip_tags: set[str]) -> Iterator[Element | str]:
        """Yield this element and its descendants in document order, pruning `skip_tags`."""
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            elif node is self or node.tag not in skip_tags:
                yield node
                stack.extend(reversed(node.children))

    def text(self) -> str:
        """Return the visible text with whitespace collapsed."""
        return " ".join(
            "".join(n for n in self.walk(CODE_TAGS) if isinstance(n, str)).split()
        )

    def markdown(self) -> str:
        """Render headings, lists, quotes and emphasis as Markdown; links keep only their text."""
        rendered: dict[int, str] = {}
        # Reverse document order visits children before their parent, which avoids recursion.
        for node in reversed(
            [n for n in self.walk(BOILERPLATE_TAGS) if isinstance(n, Element)]
        ):
            parts = (
                (
                    _escape_markdown(child)
                    if isinstance(child, str)
                    else rendered.pop(id(child), "")
                )
                for child in node.children
            )
            rendered[id(node)] = _format_markdown(node.tag, "".join(parts))
        normalized = re.sub(r" *\n *", "\n", re.sub(" +", " ", rendered[id(self)]))
        return re.sub(r"\n{3,}", "\n\n", normalized).strip()


def _escape_markdown(text: str) -> str:
    return re.sub(r"([\\`*_\[\]<])", r"\\\1", re.sub(r"\s+", " ", text))


def _format_markdown(tag: str, inner: str) -> str:
    text = inner.strip()
    if tag == "br":
        return "\n"
    if not text:
        return "\n\n" if tag in BLOCK_TAGS else inner
    if tag in EMPHASIS_MARKERS:
        return inner.replace(
            text, f"{EMPHASIS_MARKERS[tag]}{text}{EMPHASIS_MARKERS[tag]}", 1
        )
    if tag in HEADINGS:
        return f"\n\n{'#' * int(tag[1])} {text}\n\n"
    if tag == "blockquote":
        return "\n\n> " + re.sub(r"\s*\n\s*", "\n>\n> ", text) + "\n\n"
    if tag in ("li", "tr"):
        return f"\n- {text.removesuffix(' |')}"
    if tag in ("td", "th"):
        return f"{text} | "
    return f"\n\n{text}\n\n" if tag in BLOCK_TAGS else inner


class HtmlPage(HTMLParser):
    """A parsed HTML page. On a parse error, the elements parsed so far are kept."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements: list[Element] = []
        self._open = [Element("")]
        self._open_tags: Counter[str] = Counter()
        with suppress(AssertionError, ValueError):
            self.feed(html)
            self.close()

    def tagged(self, tag: str) -> Iterator[Element]:
        """Iterate over the elements with the given tag, in document order."""
        return (element for element in self.elements if element.tag == tag)

    def meta(self) -> dict[str, list[str]]:
        """Return the content of the meta tags, keyed by name or property."""
        contents: dict[str, list[str]] = {}
        for attrs in (element.attributes for element in self.tagged("meta")):
            name = attrs.get("name") or attrs.get("property")
            if name and attrs.get("content"):
                contents.setdefault(name, []).append(attrs["content"])
        return contents

    def find(self, selectors: Sequence[str]) -> Element | None:
        """Try each `tag` or `tag.class` selector in order; return its first match if it has text."""
        for selector in selectors:
            tag, _, css_class = selector.partition(".")
            for element in self.tagged(tag.lower()):
                if (
                    not css_class
                    or css_class in element.attributes.get("class", "").split()
                ):
                    if element.text():
                        return element
                    break
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.elements.append(element)
        self._open[-1].children.append(element)
        if tag not in VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        depth = self._open_tags[tag]
        while depth and self._open_tags[tag] == depth:
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)
