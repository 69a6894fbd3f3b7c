"""A lenient, single-pass HTML parser that extracts text blocks and hashes element subtrees."""

import hashlib
import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# HTML tags grouped by parsing behaviour.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
_IMPLICITLY_CLOSED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer menu nav navbar navigation newsletter notice popup promo related share
    sidebar sponsor sponsored""".split()
)
_HEADER_WORDS = frozenset(["header", "masthead"])
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>? | <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE) for name in _HIDDEN_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

BODY, MAIN, ARTICLE = range(3)
_CONTENT, _IN_FORM, _IN_FURNITURE = range(3)


class Subtree(NamedTuple):
    """A block element with text. The hash covers region, tag names and text, but not attributes, which vary by page."""

    hash: int
    in_article: bool
    blocks: range


@dataclass(slots=True)
class _Element:
    name: str
    region: int = BODY
    standing: int = _CONTENT
    first_block: int = 0
    contents: list[bytes] = field(default_factory=list)


class Outline:
    """A parsed HTML page, with its non-empty text `blocks` in document order and its `subtrees`."""

    def __init__(self, source: str):
        self.blocks: list[str] = []
        self.subtrees: list[Subtree] = []
        self._regions: list[int | None] = []
        self._innermost_region = BODY
        self._open = [_Element("")]
        self._open_blocks = self._open.copy()
        self._open_names = Counter()
        self._text: list[str] = []
        self._has_unlinked_words = False
        self._read(source)

    def declared_content(self) -> list[int]:
        """Return indices of non-boilerplate blocks based on markup, limited to `article` or `main` if present."""
        return [
            index
            for index, region in enumerate(self._regions)
            if region == self._innermost_region
        ]

    def _read(self, source: str) -> None:
        position = 0
        while tag := _MARKUP.search(source, position):
            self._add_text(source[position : tag.start()])
            position, name = tag.end(), (tag[2] or "").lower()
            if name in _BLOCK_TAGS or name == "br":
                self._end_block()
            if tag[1]:
                self._close(name)
            elif name in _END_TAG_PATTERNS:
                position = _END_TAG_PATTERNS[name].search(source, position).start()
            elif (
                name
                and name not in _VOID_TAGS
                and not (name == "svg" and tag[3].endswith("/"))
            ):
                self._start(name, tag[3])
        self._add_text(source[position:])
        self._end_block()
        while len(self._open) > 1:
            self._close(self._open[-1].name)

    def _add_text(self, text: str) -> None:
        if text and self._open[-1].standing == self._open_blocks[-1].standing:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub("&#xFFFD;", text))
                if "&" in text
                else text
            )
            self._text.append(text)
            self._has_unlinked_words |= not self._open_names["a"] and any(
                map(str.isalnum, text)
            )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            parent = self._open_blocks[-1]
            is_content = parent.standing == _CONTENT and (
                parent.region != BODY or self._has_unlinked_words
            )
            parent.contents.append(text.encode())
            self.blocks.append(text)
            self._regions.append(parent.region if is_content else None)
        self._text, self._has_unlinked_words = [], False

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._close("p")
            while name in _IMPLICITLY_CLOSED_BY.get(self._open_blocks[-1].name, ()):
                self._close(self._open_blocks[-1].name)
        element = _Element(
            name, *_classify_element(name, attributes, self._open[-1]), len(self.blocks)
        )
        if element.standing == _CONTENT:
            self._innermost_region = max(self._innermost_region, element.region)
        self._open.append(element)
        self._open_names[name] += 1
        if name in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def _close(self, name: str) -> None:
        """Close the innermost open `name` element, if any, and its descendants. Inline end tags never close blocks."""
        depth = self._open_names[name]
        while (
            depth
            and self._open_names[name] == depth
            and (name in _BLOCK_TAGS or self._open[-1].name not in _BLOCK_TAGS)
        ):
            element = self._open.pop()
            self._open_names[element.name] -= 1
            if element.name in _BLOCK_TAGS:
                self._open_blocks.pop()
            if element.contents:
                prefix = f"{element.region}{element.name}".encode()
                digest = hashlib.blake2b(
                    b"<".join([prefix, *element.contents]), digest_size=8
                ).digest()
                self._open_blocks[-1].contents.append(digest)
                blocks = range(element.first_block, len(self.blocks))
                self.subtrees.append(
                    Subtree(
                        int.from_bytes(digest, signed=True),
                        element.region == ARTICLE,
                        blocks,
                    )
                )


def _classify_element(name: str, attributes: str, parent: _Element) -> tuple[int, int]:
    """Return an element's region and its category: content, form or boilerplate."""
    attr_values = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    labels = [
        label
        for key in ("class", "id", "role")
        if key in attr_values
        for label in attr_values[key].split()
    ]
    labels = [label for label in labels if not label.startswith(_DESCRIPTIVE_PREFIXES)]
    words = {word for label in labels for word in re.split("[-_]", label)}

    if name in ("html", "body"):
        return parent.region, parent.standing
    if name == "main" or attr_values.get("role") == "main":
        return max(parent.region, MAIN), _CONTENT
    is_page_header = parent.region == BODY and (
        name == "header" or words & _HEADER_WORDS
    )
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    if (
        name in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_WORDS
        or is_page_header
        or is_hidden
    ):
        return parent.region, _IN_FURNITURE
    # Some sites wrap a whole page in one form.
    if name == "article" and parent.standing != _IN_FURNITURE:
        return ARTICLE, _CONTENT
    return parent.region, max(parent.standing, _IN_FORM if name == "form" else _CONTENT)
