"""Tokenize an HTML page into the start and end tags of block elements and the text blocks between them.

All visible text, except control labels, becomes a token. Content that the markup identifies as boilerplate is flagged
in ``Token.veil`` rather than dropped, so that the template can override the flag.
"""

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from enum import IntEnum
from typing import NamedTuple, TypeVar

import xxhash

TAG_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)([^>=]*(?:=\s*(?:\"[^\"]*\"|'[^']*')?[^>=]*)*)>?"
    r"|<[!?][^>]*>?",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# HTML element categories.
CONTAINER_TAGS = frozenset("article main section div td center form".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 "
    "header hr li menu nav ol p pre summary table th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_TAGS = frozenset("html head body".split())
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": BLOCK_TAGS}
CONTROL_TAGS = frozenset("button select svg template".split())

# An id on these tags is a link anchor, often generated from the element's own text.
ANCHORED_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p li dd dt".split())

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
FURNITURE_WORDS = frozenset(
    "ad advert advertisement adverts breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies newsletter notice popup promo related replies share social sponsor sponsored subscribe".split()
)

# Boilerplate hints that layouts also use on whole-page wrappers. An <article> or <main> overrides them.
LAYOUT_TAGS = frozenset(["form"])
LAYOUT_WORDS = frozenset(
    "ads banner footer masthead menu modal nav navbar navigation sidebar".split()
)

# A keyword only counts if the rest of the name just describes position or structure: "share-bar", not "market-share".
NEUTRAL_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container entry form icons inner item left links list "
    "main page panel post posts primary reader right section site slot stories thread top unit user widget wrap "
    "wrapper".split()
)

# Classes that describe an element's state or topic, such as "has-sidebar", rather than its purpose.
STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|is|tag|category)[-_]\S*")
NAME_WORD_PATTERN = re.compile(r"(?<![^-_])(?!\d+(?![^-_]))[^-_]+")

# A form is a page wrapper if its non-link text exceeds this multiple of the page's unflagged non-link text.
WRAPPER_RATIO = 4

ROOT = 0

# Any tuple that starts with a token's role and kind.
TokenLike = TypeVar("TokenLike", bound=tuple)


class TokenKind(IntEnum):
    """Token types, with markup ordered before text. BANNER is a page header headline, which may be the site name."""

    CLOSE = 0
    OPEN = 1
    OPEN_PARAGRAPH = 2
    OPEN_CONTAINER = 3
    OPEN_DIVISION = 4
    OPEN_ARTICLE = 5
    TEXT = 6
    HEADLINE = 7
    SUBHEAD = 8
    BANNER = 9
    MENU = 10
    VEILED = 11


OPENING_KINDS = dict.fromkeys(CONTAINER_TAGS, TokenKind.OPEN_CONTAINER)
OPENING_KINDS |= {
    "p": TokenKind.OPEN_PARAGRAPH,
    "div": TokenKind.OPEN_DIVISION,
    "article": TokenKind.OPEN_ARTICLE,
}
OPENINGS = frozenset([TokenKind.OPEN, *OPENING_KINDS.values()])


class Token(NamedTuple):
    """A tag or text block. ``role`` hashes the token and its ancestor path; ``prose`` counts non-link characters.

    ``veil`` is the role of the innermost element that marks the token as boilerplate, or ``ROOT`` if there is none.
    ``is_doubtful`` is set on such an element if only a secondary class marks it, as in "story sponsored".
    """

    role: int
    kind: TokenKind
    text: str = ""
    prose: int = 0
    veil: int = ROOT
    is_doubtful: bool = False


class _Element(NamedTuple):
    tag: str
    is_unseen: bool = False
    role: int = ROOT
    furniture_veil: int = ROOT
    veil: int = ROOT


def tokenize_page(page: str) -> list[Token]:
    """Tokenize a page, dropping text tokens flagged as boilerplate."""
    return [
        token
        for token in tokenize_with_boilerplate(page)
        if token.veil == ROOT or not token.text
    ]


def tokenize_with_boilerplate(page: str) -> list[Token]:
    """Tokenize a page, balancing tags even if the markup is malformed. Scripts, styles and comments are skipped."""
    tokenizer, position = _HtmlTokenizer(), 0
    for match in TAG_PATTERN.finditer(page):
        if match.start() > position:
            tokenizer.add_text(page[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            tokenizer.close(tag.lower())
        elif tag:
            tokenizer.open(tag.lower(), attributes.lower())
    tokenizer.add_text(page[position:])
    tokenizer.close("")
    return tokenizer.without_wrapping_veils()


def tokens_within(
    tokens: Iterable[TokenLike], element_role: int | None
) -> Iterator[TokenLike]:
    """Yield the tokens inside every element with the given role."""
    depth = 0
    for token in tokens:
        if not depth:
            depth = int(token[0] == element_role)
        elif depth := depth + (token[1] in OPENINGS) - (token[1] == TokenKind.CLOSE):
            yield token


class _HtmlTokenizer:
    def __init__(self) -> None:
        self.tokens = [Token(ROOT, TokenKind.OPEN_CONTAINER)]
        self._path = [_Element("")]
        self._open = Counter([""])
        self._blocks = [""]
        self._pending = []
        self._linked = 0
        self._veil_tags = {}
        self._veiled_prose = Counter()

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self._blocks[-1], ()):
                self.close(self._blocks[-1])
        if tag == "br":
            self.add_text(" ")
        if (
            tag in VOID_TAGS
            or tag in IMPLIED_TAGS
            or (tag == "svg" and attributes.endswith("/"))
        ):
            return
        parent, (names, is_hidden) = self._path[-1], _parse_element_hints(
            tag, attributes
        )
        roles = (
            self._open_block(tag, names, parent) if tag in BLOCK_TAGS else parent[2:]
        )
        self._path.append(
            _Element(tag, parent.is_unseen or is_hidden or tag in CONTROL_TAGS, *roles)
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost element with this tag and its descendants. An inline tag cannot close a block."""
        can_close_blocks = tag in BLOCK_TAGS or not tag
        while self._open[tag] and (
            can_close_blocks or self._path[-1].tag != self._blocks[-1]
        ):
            element = self._path[-1]
            if element.tag == self._blocks[-1]:
                self._end_block()
                self.tokens.append(
                    Token(_hash_role("</", element.role), TokenKind.CLOSE)
                )
                self._blocks.pop()
            self._open[self._path.pop().tag] -= 1
            if element.tag == tag:
                break

    def add_text(self, text: str) -> None:
        if not self._path[-1].is_unseen:
            self._pending.append(html.unescape(text))
            self._linked += len(self._pending[-1]) if self._open["a"] else 0

    def without_wrapping_veils(self) -> list[Token]:
        """Return the tokens, clearing boilerplate flags set by a page-wrapping form.

        They are returned unchanged if there is an unflagged <article>, since it already overrides such a flag.
        """
        threshold = WRAPPER_RATIO * self._veiled_prose[ROOT]
        wrapper_roles = {
            role
            for role, tag in self._veil_tags.items()
            if tag == "form" and self._veiled_prose[role] > threshold
        }
        if not wrapper_roles or any(
            token.kind == TokenKind.OPEN_ARTICLE and token.veil == ROOT
            for token in self.tokens
        ):
            return self.tokens
        return [
            token._replace(veil=ROOT) if token.veil in wrapper_roles else token
            for token in self.tokens
        ]

    def _open_block(
        self, tag: str, names: list[list[str]], parent: _Element
    ) -> tuple[int, int, int]:
        """Emit the opening token and return the element's role, strict (non-layout) and overall boilerplate roles."""
        is_page_header = tag == "header" and not any(
            self._open[ancestor] for ancestor in ("article", "main", "section")
        )
        is_boilerplate = (
            is_page_header
            or tag in BOILERPLATE_TAGS
            or _matches_keywords(names, FURNITURE_WORDS)
        )
        is_layout = tag in LAYOUT_TAGS or _matches_keywords(names, LAYOUT_WORDS)
        strict_boilerplate_role = parent.furniture_veil
        boilerplate_role = parent.veil
        if tag in ("article", "main"):
            is_layout = False
            boilerplate_role = strict_boilerplate_role
        label = next((word for name in names for word in name if word.isalpha()), "")
        role = _hash_role(
            f"<{tag} {label}{'?' * (is_boilerplate or is_layout)}", parent.role
        )
        is_ambiguous = False
        if is_boilerplate or is_layout:
            boilerplate_role, strict_boilerplate_role, self._veil_tags[role] = (
                role,
                role if is_boilerplate else strict_boilerplate_role,
                tag,
            )
            is_ambiguous = (
                tag in CONTAINER_TAGS - LAYOUT_TAGS
                and not _matches_keywords(names[:1], FURNITURE_WORDS | LAYOUT_WORDS)
            )
        kind = (
            TokenKind.OPEN
            if self._open["header"]
            else OPENING_KINDS.get(tag, TokenKind.OPEN)
        )
        self.tokens.append(Token(role, kind, "", 0, boilerplate_role, is_ambiguous))
        self._blocks.append(tag)
        return role, strict_boilerplate_role, boilerplate_role

    def _end_block(self) -> None:
        if not self._pending:
            return
        if text := " ".join("".join(self._pending).split()):
            element = self._path[-1]
            non_link_chars = max(len(text) - self._linked, 0)
            kind = self._kind_of_text(is_linked=4 * non_link_chars < len(text))
            self.tokens.append(
                Token(
                    _hash_role(text, element.role),
                    kind,
                    text,
                    non_link_chars,
                    element.veil,
                )
            )
            self._veiled_prose[element.veil] += non_link_chars
        self._pending, self._linked = [], 0

    def _kind_of_text(self, is_linked: bool) -> TokenKind:
        if self._open["h1"]:
            return (
                TokenKind.BANNER
                if self._veil_tags.get(self._path[-1].veil) == "header"
                else TokenKind.HEADLINE
            )
        if self._blocks[-1] in ("h2", "h3"):
            return TokenKind.SUBHEAD
        return (
            TokenKind.MENU
            if is_linked and self._blocks[-1] != "p" and not self._open["article"]
            else TokenKind.TEXT
        )


def _parse_element_hints(tag: str, attributes: str) -> tuple[list[list[str]], bool]:
    """Return the non-numeric words of each name in an element's class, id and role, and whether it is hidden."""
    if not attributes:
        return [], False
    values = {
        name: "".join(value) for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    if tag in ANCHORED_TAGS:
        values.pop("id", None)
    names = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return [
        NAME_WORD_PATTERN.findall(name)
        for name in STATE_CLASS_PATTERN.sub("", names).split()
    ], is_hidden


def _matches_keywords(names: list[list[str]], keywords: frozenset[str]) -> bool:
    """Return whether any name contains a keyword and consists only of boilerplate, layout or neutral words."""
    return any(
        keywords & set(name)
        and not set(name) - FURNITURE_WORDS - LAYOUT_WORDS - NEUTRAL_WORDS
        for name in names
    )


def _hash_role(token: str, parent: int) -> int:
    return xxhash.xxh3_64_intdigest(token.encode(), parent) >> 1
