"""Visible text of stored HTML pages, with the standard library's ``html.parser``.

The parser runs inside Spark tasks (one page per call); it never fetches anything.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements whose content is never visible text.
HIDDEN_ELEMENTS = ("script", "style")
# Elements that never have an end tag.
VOID_ELEMENTS = ("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr")


class _VisibleText(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.hidden = 0

    def handle_starttag(self, tag, attrs):
        self.parts.append(" ")
        if tag in HIDDEN_ELEMENTS:
            self.hidden += 1

    def handle_endtag(self, tag):
        self.parts.append(" ")
        if tag in HIDDEN_ELEMENTS and self.hidden:
            self.hidden -= 1

    def handle_startendtag(self, tag, attrs):
        self.parts.append(" ")

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)

    def handle_comment(self, data):
        self.parts.append(" ")

    def handle_decl(self, decl):
        self.parts.append(" ")

    def handle_pi(self, data):
        self.parts.append(" ")


def _parse(parser: HTMLParser, html: str) -> None:
    parser.feed(html)
    if parser.rawdata.startswith("<!--"):
        # A comment that is never closed reaches to the end of the page.
        parser.rawdata = ""
    parser.close()


def collapse(text: str) -> str:
    """Each run of whitespace to one space, both ends trimmed."""
    return " ".join(text.split())


def visible_text(html: str | None) -> str | None:
    """Text without comments, scripts, styles or tags; character references decoded."""
    if html is None:
        return None
    parser = _VisibleText()
    _parse(parser, html)
    return collapse("".join(parser.parts))


class _Sections(HTMLParser):
    """Collects the text inside elements matching ``(tag, attribute, value)`` selectors."""

    def __init__(self, selectors):
        super().__init__(convert_charrefs=True)
        self.selectors = selectors
        self.stack: list[tuple[str, list[int]]] = []
        self.found: list[tuple[int, list[str]]] = []
        self.hidden = 0
        self.title_parts: list[str] = []
        self.in_title = False

    def _matches(self, tag, attrs):
        attr = dict(attrs)
        out = []
        for i, (want_tag, name, value) in enumerate(self.selectors):
            if want_tag != tag:
                continue
            if name is None or (value in (attr.get(name) or "").split()) or attr.get(name) == value:
                out.append(i)
        return out

    def handle_starttag(self, tag, attrs):
        if tag == "title":
            self.in_title = True
        if tag in HIDDEN_ELEMENTS:
            self.hidden += 1
        self._text(" ")
        if tag in VOID_ELEMENTS:
            return
        opened = []
        for i in self._matches(tag, attrs):
            self.found.append((i, []))
            opened.append(len(self.found) - 1)
        self.stack.append((tag, opened))

    def handle_endtag(self, tag):
        if tag == "title":
            self.in_title = False
        if tag in HIDDEN_ELEMENTS and self.hidden:
            self.hidden -= 1
        self._text(" ")
        if any(t == tag for t, _ in self.stack):
            while self.stack:
                t, _ = self.stack.pop()
                if t == tag:
                    break

    def _text(self, data):
        for _, opened in self.stack:
            for j in opened:
                self.found[j][1].append(data)

    def handle_data(self, data):
        if self.in_title:
            self.title_parts.append(data)
        if not self.hidden:
            self._text(data)


def page_sections(html: str | None, selectors) -> tuple[str, list[tuple[int, str]]]:
    """The page title and ``(selector index, text)`` of every element a selector matches."""
    if html is None:
        return "", []
    parser = _Sections(selectors)
    _parse(parser, html)
    title = collapse("".join(parser.title_parts))
    return title, [(i, collapse("".join(parts))) for i, parts in parser.found]


def host_of(url: str | None) -> str:
    if not url:
        return ""
    m = re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]*)", url)
    return (m.group(1) if m else "").lower()
