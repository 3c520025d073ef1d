"""Lenient HTML parsing into block elements and text, using browser-style nesting rules."""

import functools
import html
import re
import zlib
from typing import NamedTuple

from hypsomap.llm.wrappers import LINK, TEXT, Term, build_element_term

# Roles inferred from an element's tag and attributes. FURNITURE is boilerplate; SUSPECT is only possible
# boilerplate, since such an element may turn out to wrap the whole page.
ARTICLE = "article"
MAIN = "main"
SUSPECT = "suspect"
HEADER = "header"
FURNITURE = "furniture"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_BLOCK_TAGS = HEADING_TAGS | frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup li main menu nav noscript ol p pre section summary table td template th tr ul
    """.split())
_BREAK_TAGS = frozenset(["br", "hr"])
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr html head body".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

_BOILERPLATE_TAGS = "aside audio button canvas dialog footer iframe menu nav noscript object select svg template video"
_BOILERPLATE_LANDMARKS = "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
_TAG_ROLES = dict.fromkeys(_BOILERPLATE_TAGS.split(), FURNITURE)
_TAG_ROLES |= {"article": ARTICLE, "main": MAIN, "header": HEADER, "form": SUSPECT}
_LANDMARK_ROLES = dict.fromkeys(_BOILERPLATE_LANDMARKS.split(), FURNITURE) | {
    "article": ARTICLE,
    "main": MAIN,
}
_BOILERPLATE_NAMES = frozenset("""
    ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright crumbs disclaimer disqus foot footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget
    """.split())
_MAIN_CONTENT_NAMES = frozenset("article content entry main post story".split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
           | (script|style|title|textarea)(?![^\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_SERIAL_NUMBER = re.compile(r"\d{3,}|(?<=[-_])\d+$")
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with|without)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Python cannot parse integers with thousands of digits, so truncate long numeric character references.
# Eight significant digits are enough to keep the value out of range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Elements nested deeper than this still split the text into blocks, but get no tree node of their own.
_MAX_DEPTH = 60


class ParsedPage(NamedTuple):
    """A page's wrapper tree and the text blocks that its terms reference by index."""

    term: Term
    blocks: list[str]


class _OpenElement(NamedTuple):
    tag: str
    label: str
    role: str | None
    children: list[Term]


def parse_page(source: str) -> ParsedPage:
    """Parse HTML, discarding scripts, styles and comments and flattening inline tags into the surrounding text."""
    parser = _PageParser()
    leading_text, *parts = _MARKUP.split(source)
    parser.add_text(leading_text)
    for _, slash, tag, attributes, text in zip(*[iter(parts)] * 5):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _PageParser:
    def __init__(self):
        self._stack = [_OpenElement("", "html", None, [])]
        self._n_too_deep = 0
        self._blocks, self._pieces = [], []
        self._in_link, self._n_linked = False, 0
        self._muted_by: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._muted_by:
            self._pieces.append(
                text := html.unescape(
                    _LONG_CHAR_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
                )
            )
            self._n_linked += len(text.strip()) if self._in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._stack[-1].tag == "p" or self._stack[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            if len(self._stack) < _MAX_DEPTH:
                self._stack.append(
                    _OpenElement(tag, *_label_and_role(tag, attributes), [])
                )
            elif tag not in _IMPLIED_END_TAGS:
                self._n_too_deep += 1
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            self._open_inline(tag, attributes)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._in_link = self._in_link and tag != "li"
            if self._n_too_deep:
                self._n_too_deep -= tag not in _IMPLIED_END_TAGS
            elif self._stack[-1].tag == tag or any(
                element.tag == tag for element in self._stack
            ):
                while self._pop() != tag:
                    pass
        elif self._muted_by:
            if self._muted_by[-1] == tag:
                self._muted_by.pop()
        elif tag == "a":
            self._in_link = False

    def finish(self) -> ParsedPage:
        self._end_block()
        while len(self._stack) > 1:
            self._pop()
        return ParsedPage(
            build_element_term("html", None, self._stack[0].children), self._blocks
        )

    def _open_inline(self, tag: str, attributes: str) -> None:
        if self._muted_by:
            if self._muted_by[-1] == tag:
                self._muted_by.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif (
            _label_and_role(tag, attributes)[1] in (FURNITURE, SUSPECT)
            and self._stack[-1].tag != "pre"
        ):
            self._muted_by.append(tag)

    def _end_block(self) -> None:
        self._muted_by.clear()
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            n_non_link_chars = max(len(text) - self._n_linked, 0)
            label = LINK if 3 * n_non_link_chars < len(text) else TEXT
            checksum = zlib.crc32(text.encode())
            block_index = len(self._blocks)
            self._stack[-1].children.append(
                Term(
                    label,
                    label,
                    prose=n_non_link_chars,
                    content=checksum,
                    blocks=(block_index,),
                )
            )
            self._blocks.append(text)
        self._pieces, self._n_linked = [], 0

    def _pop(self) -> str:
        tag, label, role, children = self._stack.pop()
        if children or role in (ARTICLE, MAIN):
            self._stack[-1].children.append(build_element_term(label, role, children))
        return tag


@functools.lru_cache(maxsize=4096)
def _label_and_role(tag: str, attributes: str) -> tuple[str, str | None]:
    """Return an element's label (its tag plus its classes, or else its id, without serial numbers) and inferred role."""
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    classes = attrs.get("class", "")
    element_id = attrs.get("id", "")
    label = " ".join(
        [
            tag,
            *sorted(
                _SERIAL_NUMBER.sub("", name) for name in (classes or element_id).split()
            ),
        ]
    )
    name_tokens = set(
        re.findall("[a-z0-9]+", _MODIFIER.sub("", f"{classes} {element_id}"))
    )
    role = _LANDMARK_ROLES.get(attrs.get("role")) or _TAG_ROLES.get(tag)
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        role = FURNITURE
    elif (
        role not in (FURNITURE, MAIN)
        and name_tokens & _BOILERPLATE_NAMES
        and (classes or tag not in HEADING_TAGS)
    ):
        role = SUSPECT
    elif attrs.get("itemprop") == "articlebody":
        role = ARTICLE
    elif role is None and tag not in HEADING_TAGS:
        role = (
            HEADER
            if "header" in name_tokens
            else MAIN if name_tokens & _MAIN_CONTENT_NAMES else None
        )
    return f"{label} :{role}" if role != _TAG_ROLES.get(tag) else label, role
