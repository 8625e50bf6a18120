"""A lenient HTML parser that splits a page into elements and text blocks and removes boilerplate."""

import re
from collections import Counter, defaultdict
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can contain an article.
CONTAINERS = frozenset("article body center div form html main section td".split())
# Elements that end the current text block.
_BLOCK_TAGS = (
    CONTAINERS
    | HEADINGS
    | frozenset(
        """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer header hgroup
    hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg video".split()
)
# Keywords in a class, id or role that indicate boilerplate, a header, or the article.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion disqus foot footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice
    overlay pager pagination paywall popup promo promotion recommended related replies reply respond responses
    search share sharing side sidebar signup skip social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_HEADER_WORDS = frozenset(("head", "header"))
_ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (iframe|noscript|script|style|template|textarea|title)(?=[\s/>]) (?:[^>]*/>|.*?(?:</\1\s*>|\Z))
           | (/?) ([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes, such as "has-sidebar", that describe a state or topic rather than the element's role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
# Comment section titles, and the length below which a block may be a comment's byline (author and date).
_COMMENTS_TITLE = re.compile(
    r"[\d\W]*((readers?'? )?comments?|commentaires?|comentarios?|kommentare?)[\d\W]*",
    re.I,
)
_BYLINE_CHARS = 60
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML tree node, with its nearest block, container and article, and text statistics for its subtree."""

    def __init__(self, tag: str, raw_attrs: str = "", parent: "Element | None" = None):
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        self.tag = tag
        self.parent = parent
        self.children = []
        self.classes = attrs.get("class", "")
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.container = self if tag in CONTAINERS else parent.container
        self.article = self if tag == "article" else parent and parent.article
        self.is_link = tag == "a" and "href" in attrs
        self.in_link = bool(self.is_link or parent and parent.in_link)
        self.in_code = tag in ("code", "pre") or bool(parent and parent.in_code)

        words = set() if self.in_code else _extract_name_words(tag, attrs)
        self.is_content = tag in ("article", "main") or not words.isdisjoint(
            _CONTENT_WORDS
        )
        self.in_article = tag in ("article", "main") or bool(
            words & _ARTICLE_WORDS or parent and parent.in_article
        )
        is_page_header = not self.in_article and (
            tag == "header" or not words.isdisjoint(_HEADER_WORDS)
        )
        self.is_suspect = (
            tag == "form" or is_page_header or not words.isdisjoint(_BOILERPLATE_WORDS)
        )
        self.is_furniture = (
            tag in _BOILERPLATE_TAGS or bool(attrs) and _is_hidden(attrs)
        )
        self.has_headline, self.opening = False, None
        self.chars = self.link_chars = self.links = self.blocks = 0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)


class Block(NamedTuple):
    place: int
    owner: Element
    text: str
    link_chars: int


# The text fragments between two block boundaries, each paired with its innermost element.
_TextRun = list[tuple[Element, str]]


def parse_page(markup: str) -> tuple[list[Element], list[Block]]:
    """Return a page's non-boilerplate elements and text blocks, both in document order."""
    elements, runs = _parse(markup)
    _mark_boilerplate(elements, runs)
    blocks = []
    for run in runs:
        fragments = [
            (element, text) for element, text in run if not element.is_furniture
        ]
        if block_text := " ".join("".join(text for _, text in fragments).split()):
            link_chars = sum(
                len(" ".join(text.split()))
                for element, text in fragments
                if element.in_link
            )
            blocks.append(
                Block(len(blocks), fragments[0][0].block, block_text, link_chars)
            )
    elements, blocks = _collect_content(elements, blocks)
    for element in elements[1:]:
        element.is_furniture = element.parent.is_furniture or _is_comment_thread(
            element
        )
    return _collect_content(elements, blocks)


def _collect_content(
    elements: list[Element], blocks: list[Block]
) -> tuple[list[Element], list[Block]]:
    """Filter out boilerplate, then recompute each element's text statistics and first block (``opening``)."""
    elements = [element for element in elements if not element.is_furniture]
    blocks = [block for block in blocks if not block.owner.is_furniture]
    for element in elements:
        element.chars = element.link_chars = element.blocks = 0
        element.links, element.opening, element.has_headline = (
            int(element.is_link),
            None,
            False,
        )
    for block in reversed(blocks):
        owner = block.owner
        owner.chars += len(block.text)
        owner.link_chars += block.link_chars
        owner.blocks += 1
        owner.opening, owner.has_headline = block, owner.tag == "h1"
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.links += element.links
        if element.blocks:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.blocks += element.blocks
            parent.opening = min(parent.opening or element.opening, element.opening)
            parent.has_headline |= element.has_headline
    return elements, blocks


def _is_comment_thread(element: Element) -> bool:
    """Detect a comment thread with no identifying attributes, by its title or by similar entries with bylines."""
    if (
        element.blocks < 2
        or element.has_headline
        or element.is_content
        or element.opening.place == 0
    ):
        return False
    if len(element.opening.text) < _BYLINE_CHARS and _COMMENTS_TITLE.fullmatch(
        element.opening.text
    ):
        return True
    entries = [
        child
        for child in element.children
        if child.tag in ("article", "div", "li")
        and 2 <= child.blocks <= 6
        and child.opening.owner.tag not in HEADINGS
        and len(child.opening.text) < _BYLINE_CHARS
    ]
    signature_counts = Counter(
        (entry.tag, entry.classes, entry.opening.owner.classes) for entry in entries
    )
    is_uniform_list = (
        len(entries) >= 2
        and len(signature_counts) == 1
        and sum(entry.blocks for entry in entries) >= element.blocks - 1
    )
    return (
        is_uniform_list and element.article is None and all(map(_has_byline, entries))
    )


def _has_byline(entry: Element) -> bool:
    """Return whether the entry's first block is marked up as a byline, with a link, a class or its own element."""
    byline = entry.opening
    return bool(
        byline.link_chars
        or byline.owner.classes
        or byline.owner.children
        or byline.owner.tag != "p"
    )


def _parse(markup: str) -> tuple[list[Element], list[_TextRun]]:
    elements, runs = [Element("html")], [[]]
    stack = elements[:]
    open_by_tag = defaultdict(list)

    def close_element(element: Element) -> None:
        while open_by_tag[stack.pop().tag].pop() is not element:
            pass

    markup = _OVERLONG_REFERENCE.sub(
        "\N{REPLACEMENT CHARACTER}", markup.removeprefix("\N{BYTE ORDER MARK}")
    )
    # Each text segment is followed by the four capture groups of the next markup match.
    parts = _MARKUP.split(markup) + [None] * 4
    for text, _, closing_slash, tag, raw_attrs in zip(*[iter(parts)] * 5):
        if text:
            runs[-1].append((stack[-1], unescape(text)))
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS and runs[-1]:
            runs.append([])
        if closing_slash:
            if open_by_tag[tag] and (
                tag in _BLOCK_TAGS or open_by_tag[tag][-1].block is stack[-1].block
            ):
                close_element(open_by_tag[tag][-1])
        elif tag not in _VOID_TAGS and (tag == "a" or not raw_attrs.endswith("/")):
            while tag in _BLOCK_TAGS and stack[-1].block.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                close_element(stack[-1].block)
            element = Element(tag, raw_attrs, stack[-1])
            for element_list in (stack[-1].children, elements, stack, open_by_tag[tag]):
                element_list.append(element)
    return elements, runs


def _mark_boilerplate(elements: list[Element], runs: list[_TextRun]) -> None:
    """Flag suspected boilerplate, except page wrappers holding most non-link text and the headline or main element."""
    non_link_chars = dict.fromkeys(elements, 0)
    for run in runs:
        for element, text in run:
            non_link_chars[element] += 0 if element.in_link else len(text.strip())
    main_wrappers = {element for element in elements if element.tag in ("h1", "main")}
    content_wrappers = {element for element in elements if element.is_content}
    for element in reversed(elements[1:]):
        if not element.is_furniture:
            non_link_chars[element.parent] += non_link_chars[element]
            for wrappers in (main_wrappers, content_wrappers):
                if element in wrappers:
                    wrappers.add(element.parent)
    for element in elements[1:]:
        if element.is_suspect and element.tag not in ("html", "body", "main"):
            wraps_content = (
                element in main_wrappers
                or element.tag == "form"
                and element in content_wrappers
            )
            is_wrapper = (
                wraps_content
                and element.tag != "header"
                and 2 * non_link_chars[element] > non_link_chars[elements[0]]
            )
            element.is_furniture |= not is_wrapper
        element.is_furniture |= element.parent.is_furniture


def _extract_name_words(tag: str, attrs: dict[str, str]) -> set[str]:
    """Tokenize the attributes that describe an element's role. Heading ids are skipped, as they repeat the text."""
    keys = ("class", "role") if tag in HEADINGS else ("class", "id", "role", "itemprop")
    attr_values = " ".join(attrs[key] for key in keys if key in attrs)
    return (
        {
            word.lower()
            for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", attr_values))
        }
        if attr_values
        else set()
    )


def _is_hidden(attrs: dict[str, str]) -> bool:
    return (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
