"""Extract the text, title, meta tags and links from an HTML page in a single pass that tolerates malformed markup."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Block elements start a new line of text. The content of raw elements is not parsed as markup.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)
RAW_ELEMENTS = ("script", "style", "title", "noscript", "template")

# Maps each linking element to the attribute that holds its URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "link": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "script": "src",
}

# Unclosed tags, quotes and comments match to the end of the page, which avoids expensive regex backtracking.
_TAG_BODY_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*"""
_MARKUP_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    rf"|({'|'.join(RAW_ELEMENTS)})(?![^\s/>])({_TAG_BODY_PATTERN})>?(.*?)(?:</\1(?![^\s/>])[^>]*>?|\Z)"
    rf"|(/?[a-z][^\s/>]*)({_TAG_BODY_PATTERN})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_OVERSIZED_CHARREF_RE = re.compile(r"&#\d{100,};?")


class Page(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_page(html: str) -> Page:
    """Parse HTML. The text is the title plus one line per block, with entities decoded and whitespace collapsed."""
    parts = _MARKUP_RE.split(html)
    title, metas, links = None, [], []
    lines: list[list[str]] = [[parts[0]]]
    anchor_text: list[str] | None = None
    for raw_tag, raw_attrs, content, tag, attrs, text in zip(
        *(parts[group::6] for group in range(1, 7))
    ):
        name = (raw_tag or tag or "").lower()
        if name == "title" and title is None:
            title = _normalize_text([content])
        elif name == "meta":
            metas.append(_parse_attributes(attrs))
        elif name in ("a", "/a"):
            anchor_text = [] if name == "a" else None
        if name in LINK_ATTRIBUTES and (
            url := _parse_attributes(raw_attrs or attrs or "").get(
                LINK_ATTRIBUTES[name]
            )
        ):
            links.append((name, url, anchor_text if name == "a" else None))
        if name.lstrip("/") in BLOCK_ELEMENTS and lines[-1]:
            lines.append([])
        if text:
            lines[-1].append(text)
            if anchor_text is not None:
                anchor_text.append(text)
    text = "\n".join(filter(None, [title, *map(_normalize_text, lines)]))
    return Page(text, title, metas, [_make_link(*link) for link in links])


def _make_link(tag: str, url: str, anchor_text: list[str] | None) -> dict[str, str]:
    link = {"path": f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}", "url": url}
    return link | {"text": _normalize_text(anchor_text)} if anchor_text else link


def _parse_attributes(tag_body: str) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_RE.findall(tag_body):
        attributes.setdefault(
            name.lower(), _decode_entities(double_quoted or single_quoted or unquoted)
        )
    return attributes


def _decode_entities(text: str) -> str:
    return unescape(_OVERSIZED_CHARREF_RE.sub("�", text)) if "&" in text else text


def _normalize_text(pieces: list[str]) -> str:
    return " ".join(_decode_entities("".join(pieces)).split())
