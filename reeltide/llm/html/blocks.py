"""Parse an HTML page into a sequence of leaf blocks: the runs of visible text between block-level tags."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Tags grouped by how browsers treat them: block-level, void, and those whose content is not extracted as text.
BLOCK_TAGS = """
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_PAGE_TAGS = frozenset(["html", "head", "body"])
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": frozenset(BLOCK_TAGS),
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Common keywords for each page section, matched against tag names and the words in class, id and role attributes.
CUES = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses",
    "advert": "ad ads adsense adv advert advertisement advertising adverts promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "form": "fieldset form login newsletter search signup subscribe",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination share sharing social tags toolbar",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "header": "banner header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "article": "article entry story",
    "main": "content main post",
}
MAIN_CUES = frozenset(["article", "main"])
_WORD_TO_CUE = {word: cue for cue, words in CUES.items() for word in words.split()}

# Fallback cue for a block element that has a class, id or role but matches none of the keywords above.
UNKNOWN_CUE = "unfamiliar"
CUE_NAMES = [*CUES, UNKNOWN_CUE]
PATH_BITS = {tag: 1 << index for index, tag in enumerate(BLOCK_TAGS)}

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|textarea|title)[\s>].*?(?:</\1\s*>|\Z)
      | (/?[a-z](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as has-sidebar or category-social describe related content, not the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|without|category|tag)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Element(NamedTuple):
    """An open element and the state it inherits from its ancestors.

    For each of :data:`CUE_NAMES`, ``cue_depths`` holds the depth of the innermost element with that cue, or 0 if none.
    """

    tag: str = ""
    path: int = 0
    cue_depths: tuple[int, ...] = (0,) * len(CUE_NAMES)
    block_tag: str = "div"
    block_place: int = 0
    depth: int = 0
    number: int = 0
    container: int = 0
    in_link: bool = False
    unread: bool = False


class Block(NamedTuple):
    """A run of text, its containing element, and the minimum depth reached since the previous block."""

    text: str
    element: Element
    link_share: float
    shared_depth: int


class _Tag(NamedTuple):
    name: str
    opens: bool
    closes: bool
    is_block: bool
    path: int
    cues: frozenset[str]
    is_link: bool
    unread: bool


@lru_cache(maxsize=1024)
def _parse_tag(markup: str) -> _Tag:
    (name, _), *pairs = (
        (key.lower(), value) for key, value in _ATTRIBUTE.findall(markup)
    )
    attributes = dict(pairs)
    closes = markup.startswith("/")
    path_bit = PATH_BITS.get(name, 0)
    names = " ".join(
        attributes[key] for key in ("class", "id", "role") if key in attributes
    )
    words = [
        name,
        *map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS_PATTERN.sub("", names))),
    ]
    cues = frozenset(
        [_WORD_TO_CUE[word] for word in words if word in _WORD_TO_CUE]
        or [UNKNOWN_CUE] * bool(path_bit and words[1:])
    )
    is_void = name in _VOID_TAGS or (
        markup.endswith("/") and not path_bit and name != "a"
    )
    is_skipped = (
        name in _SKIPPED_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
    opens = not (closes or is_void or name in _PAGE_TAGS)
    return _Tag(
        name,
        opens,
        closes,
        path_bit != 0,
        path_bit,
        cues,
        "href" in attributes,
        is_skipped,
    )


def _update_cue_depths(
    cue_depths: tuple[int, ...], cues: frozenset[str], depth: int
) -> tuple[int, ...]:
    return tuple(
        depth if cue in cues else inherited
        for cue, inherited in zip(CUE_NAMES, cue_depths, strict=True)
    )


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [Element()]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._holder = self._open[0]
        self._n_elements = self._linked_chars = self._shared_depth = 0

    def add_tag(self, tag: _Tag) -> None:
        if tag.is_block:
            self.end_block()
            while not tag.closes and tag.name in _IMPLICITLY_CLOSED_BY.get(
                self._open[-1].block_tag, ()
            ):
                self._close_from(self._open[-1].block_place)
        if tag.opens:
            self._enter(tag)
        elif tag.name == "br":
            self.add_text(" ")
        elif tag.closes and self._places[tag.name]:
            self._close_from(self._places[tag.name][-1])

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.unread or not (self._parts or text.strip()):
            return
        # A block takes an inline element's cues only if it has no text outside inline elements with cues.
        if not self._parts or (
            element.cue_depths == self._open[element.block_place].cue_depths
            and text.strip()
        ):
            self._holder = element
        self._parts.append(text)
        if element.in_link:
            self._linked_chars += len(text.strip())

    def end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(
                    text,
                    self._holder,
                    min(self._linked_chars / len(text), 1),
                    self._shared_depth,
                )
            )
            self._parts, self._linked_chars, self._shared_depth = (
                [],
                0,
                self._open[-1].depth,
            )

    def _enter(self, tag: _Tag) -> None:
        parent = self._open[-1]
        stack_index = len(self._open)
        self._n_elements += 1
        if tag.is_block:
            block_fields = (
                tag.name,
                stack_index,
                parent.depth + 1,
                self._n_elements,
                parent.number,
            )
        else:
            block_fields = (
                parent.block_tag,
                parent.block_place,
                parent.depth,
                parent.number,
                parent.container,
            )
        inherited_flags = (parent.in_link or tag.is_link, parent.unread or tag.unread)
        self._places[tag.name].append(stack_index)
        cue_depths = (
            _update_cue_depths(parent.cue_depths, tag.cues, parent.depth + 1)
            if tag.cues
            else parent.cue_depths
        )
        self._open.append(
            Element(
                tag.name,
                parent.path | tag.path,
                cue_depths,
                *block_fields,
                *inherited_flags,
            )
        )

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            self._places[self._open.pop().tag].pop()
        self._shared_depth = min(self._shared_depth, self._open[-1].depth)


def read_blocks(html: str) -> list[Block]:
    """Parse a page into blocks, decoding character references and collapsing whitespace to single spaces.

    Unclosed, unmatched and truncated tags are tolerated. A line break counts as whitespace.
    """
    parser = _BlockParser()
    tokens = _MARKUP.split(html)
    for text, markup in zip(tokens[::3], [*tokens[2::3], None], strict=True):
        if text:
            parser.add_text(unescape(text))
        if markup:
            parser.add_tag(_parse_tag(markup))
    parser.end_block()
    return parser.blocks
