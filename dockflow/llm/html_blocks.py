"""Parse possibly malformed HTML into text blocks, each annotated with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# Matches a comment, a declaration, a non-text element, or a tag (capturing its closing slash, name and attributes).
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | [!?][^>]*+>?
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>])
             (?: [^>]*+(?<=/)> | .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z) )
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits. Eight significant digits already exceed any code point.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML element categories.
_DOCUMENT_TAGS = frozenset("html head body".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small span strike strong sub sup "
    "time tt u var".split()
)
_EMBEDDED_TAGS = frozenset("audio button canvas object svg video".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open block elements that each start tag implicitly closes. Any block element closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(["p", *_HEADING_TAGS], {"p", *_HEADING_TAGS}),
}
# Tags and class/id/role keywords that indicate whether an element is main content.
_HIDDEN_TAGS = _EMBEDDED_TAGS | {"select", "template"}
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner bio breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disclaimer footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe toolbar".split()
)
# Boilerplate that consists of links.
_NAVIGATION_WORDS = frozenset(
    "breadcrumb breadcrumbs menu nav navbar navigation pagination toolbar".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
# Generic words that do not identify what an element contains.
_LAYOUT_WORDS = _CONTENT_WORDS | frozenset(
    "area bar block body bottom box buttons container inner item left links list page posts right section site slot "
    "text top widget wrap wrapper".split()
)
# Names with one of these prefixes (e.g. "has-sidebar") describe the layout rather than the element.
_QUALIFIER_WORDS = frozenset("category has no tag with without".split())
# The same applies to names with one of these suffixes (e.g. "comments-open").
_STATE_WORDS = frozenset("closed collapsed disabled enabled expanded free open".split())


class Role(IntEnum):
    """Element role inferred from its tag and class/id/role names. If several apply, the highest takes precedence."""

    PLAIN, CONTENT, DOUBTFUL, ARTICLE, FURNITURE, HIDDEN = range(6)


@dataclass(eq=False)
class TagPath:
    """A sequence of tags and names from the root. ``elements`` counts the elements that share it.

    ``declared_content`` and ``in_furniture`` indicate whether this path or an ancestor has a content role or a
    boilerplate/hidden role, respectively.
    """

    parent: "TagPath | None"
    tag: str
    role: Role
    declared_content: bool
    in_furniture: bool
    elements: int = 0


class Block(NamedTuple):
    text: str
    link_chars: int
    path: TagPath


class Page:
    """An HTML page parsed in one pass at any nesting depth: ``blocks`` in document order, ``paths`` parents first."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.paths: dict[tuple, TagPath] = {
            (): TagPath(None, "", Role.PLAIN, False, False)
        }
        self._open = [("", self.paths[()])]
        self._open_counts = Counter()
        self._pieces, self._link_chars = [], 0
        parts = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
        self._add(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add(text)
        self._flush()

    @property
    def _path(self) -> TagPath:
        return self._open[-1][1]

    def _add(self, text: str) -> None:
        if "&" in text:
            text = unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._open_counts["a"]:
            self._link_chars += len(text.strip())

    def _flush(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, min(self._link_chars, len(text)), self._path)
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._pieces.append(" ")
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or (tag in _EMBEDDED_TAGS and attributes.endswith("/"))
        ):
            return
        names, role = _classify_element(tag, attributes)
        if tag == "a":
            self._end("a")
        if tag in _INLINE_TAGS and role < Role.FURNITURE:
            path = self._path
        else:
            self._flush()
            while (
                tag not in _INLINE_TAGS
                and tag not in _EMBEDDED_TAGS
                and self._path.tag in _IMPLIED_END_TAGS.get(tag, ("p",))
            ):
                self._end(self._path.tag)
            path = self._child(self._path, tag, names, role)
        self._open.append((tag, path))
        self._open_counts[tag] += 1

    def _end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._flush()
        while self._open_counts[tag]:
            if self._path is not self._open[-2][1]:
                self._flush()
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _child(self, parent: TagPath, tag: str, names: tuple, role: Role) -> TagPath:
        key = (parent, tag, names, role)
        if key not in self.paths:
            # A header inside an article is content, not boilerplate.
            is_header = tag == "header" or any(
                words[-1:] == ("header",) for words in names
            )
            if is_header and role is Role.FURNITURE and parent.declared_content:
                role = Role.PLAIN
            # An article section may be named after its topic, so rely on its ratios to tell prose from a link list.
            elif (
                tag == "section" and role is Role.FURNITURE and parent.declared_content
            ):
                if (
                    _BOILERPLATE_WORDS.intersection(
                        word for words in names for word in words
                    )
                    <= _NAVIGATION_WORDS
                ):
                    role = Role.DOUBTFUL
            is_content = parent.declared_content or role in (Role.CONTENT, Role.ARTICLE)
            self.paths[key] = TagPath(
                parent,
                tag,
                role,
                is_content,
                parent.in_furniture or role >= Role.FURNITURE,
            )
        self.paths[key].elements += 1
        return self.paths[key]


def _classify_element(tag: str, attributes: str) -> tuple[tuple, Role]:
    """Return an element's tokenized class/id/role names and the role inferred from them and its tag."""
    names, is_hidden = [], tag in _HIDDEN_TAGS
    for attribute, value in _ATTRIBUTE_PATTERN.findall(attributes):
        attribute = attribute.lower()
        # Skip heading IDs, which are usually slugs of the heading text.
        if attribute in ("class", "role") or (
            attribute == "id" and tag not in _HEADING_TAGS
        ):
            names += (
                tuple(word.lower() for word in _NAME_PART_PATTERN.findall(name))
                for name in value.split()
            )
        is_hidden |= attribute == "hidden" or (
            attribute == "style" and "display:none" in value.replace(" ", "").lower()
        )
    return tuple(names), Role.HIDDEN if is_hidden else _infer_role(tag, tuple(names))


def _infer_role(tag: str, names: tuple[tuple[str, ...], ...]) -> Role:
    if tag in _INLINE_TAGS:
        # Require a name made up entirely of boilerplate words, so comments in syntax-highlighted code are preserved.
        return (
            Role.FURNITURE
            if any(words and _BOILERPLATE_WORDS.issuperset(words) for words in names)
            else Role.PLAIN
        )
    name_role = max(map(_infer_role_from_name, filter(None, names)), default=Role.PLAIN)
    if tag in _BOILERPLATE_TAGS and (tag, name_role) != ("header", Role.ARTICLE):
        return Role.FURNITURE
    return max(name_role, Role.ARTICLE) if tag in ("article", "main") else name_role


def _infer_role_from_name(words: tuple[str, ...]) -> Role:
    """Classify a name: FURNITURE if its last non-layout word is boilerplate, DOUBTFUL if only an earlier one is."""
    if not (
        _QUALIFIER_WORDS.isdisjoint(words[:-1]) and _STATE_WORDS.isdisjoint(words[-1:])
    ):
        return Role.PLAIN
    is_article = not _ARTICLE_WORDS.isdisjoint(words)
    keywords = [
        word
        for word in words
        if word not in _LAYOUT_WORDS and not (is_article and word == "header")
    ]
    if not _BOILERPLATE_WORDS.isdisjoint(keywords):
        return Role.FURNITURE if keywords[-1] in _BOILERPLATE_WORDS else Role.DOUBTFUL
    return (
        Role.ARTICLE
        if is_article
        else Role.PLAIN if _CONTENT_WORDS.isdisjoint(words) else Role.CONTENT
    )
