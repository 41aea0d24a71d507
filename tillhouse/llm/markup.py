"""Parse an HTML token stream into a tree of blocks, tolerating malformed markup."""

import re
from collections import Counter
from html import unescape

from tillhouse.llm.wrappers import TEXT, TextBlock, Node, collapse_tandem_repeats

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Semantic HTML elements for content outside the main article.
BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "header", "menu", "nav"})

# Elements that start a new text block; all others continue the current one.
_BLOCK_TAGS = (
    HEADINGS
    | BOILERPLATE_TAGS
    | frozenset(
        "address article blockquote caption center dd details div dl dt fieldset figcaption figure form hgroup legend li"
        " main ol p pre section summary table td th tr ul".split()
    )
)
_BREAK_TAGS = frozenset({"br", "hr"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist label object select svg video".split()
)

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Words in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog announcement aside banner breadcrumb"
    " breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog"
    " disclaimer disqus foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice"
    " pager pagination popup promo recommended related replies reply share sharing side sidebar signup social"
    " sponsor sponsored subscribe toolbar topbar trending".split()
)

# Words that indicate the article itself.
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})

# Generic words that describe a container's type or position.
_LAYOUT_WORDS = _ARTICLE_WORDS | frozenset(
    "area articles bar block bottom box buttons container content form heading left link links list main page posts"
    " reader right section site slot stories thread title top user widget wrap wrapper".split()
)

# Elements whose id is often a link anchor generated from the heading text, such as "related-work".
_LINK_TARGETS = HEADINGS | {"a", "section"}

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|template|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"(?<![0-9])[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|tag|category)[-_]\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_BOILERPLATE_HINT = re.compile(r"(?:class|id|role|style)\s*=|hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")

_MAX_DEPTH = 80


def parse_page(html: str, page_index: int) -> Node:
    """Parse HTML into a single-page wrapper whose text blocks are tagged with `page_index`."""
    parser = _PageParser(page_index)
    tokens = _TOKEN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    for text, _, is_end, tag, attributes in zip(
        *(tokens[offset::5] for offset in range(5))
    ):
        if text:
            parser.text(text)
        if tag and is_end:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(tokens[-1])
    return parser.finish()


def _tokenize_names(names: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(names)}


def _create_element_node(tag: str, attributes: str, in_article: bool) -> Node:
    """Create the node for a start tag. Hidden elements count as boilerplate; an article's own header does not."""
    attr_map = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    if (
        tag in _LINK_TARGETS
        and _tokenize_names(attr_map.get("id", "")) - _BOILERPLATE_WORDS - _LAYOUT_WORDS
    ):
        del attr_map["id"]
    names = _MODIFIER.sub(
        "", " ".join(attr_map.get(key, "") for key in ("class", "id", "role"))
    )
    words = _tokenize_names(names)
    boilerplate_hints = (words & _BOILERPLATE_WORDS) | (
        {tag} & {*BOILERPLATE_TAGS, "form"}
    )
    if in_article or words & _ARTICLE_WORDS:
        boilerplate_hints.discard("header")
    first_name = re.sub("[0-9]+", "0", "".join(names.split()[:1]))
    is_hidden = (
        "hidden" in attr_map or _INVISIBLE.search(attr_map.get("style", "")) is not None
    )
    return Node(tag, first_name, is_hidden or bool(boilerplate_hints))


class _PageParser:
    def __init__(self, page_index: int):
        self._page, self._blocks = page_index, 0
        self._stack = [("", Node("body"))]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked, self._in_link = 0, False
        self._muted_by = ""
        self._muted_at = 0
        self._muted_depth = 0

    def text(self, raw: str) -> None:
        if not self._muted_by:
            self._parts.append(
                unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", raw))
                if "&" in raw
                else raw
            )
            self._linked += len(self._parts[-1].strip()) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                (innermost := self._stack[-1][0]) == "p"
                or innermost in HEADINGS
                or innermost in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._pop()
            is_plain = not attributes and tag not in BOILERPLATE_TAGS and tag != "form"
            in_article = self._open["article"] + self._open["main"] > 0
            self._push(
                Node(tag)
                if is_plain
                else _create_element_node(tag, attributes, in_article)
            )
        elif tag == "a":
            # Links cannot be nested, so a new one closes the previous one.
            self.end(tag)
            self._in_link = "href" in attributes.lower()
            self._start_inline(tag, attributes)
        elif not (
            tag in _VOID_TAGS or tag in ("html", "body") or attributes.endswith("/")
        ):
            self._start_inline(tag, attributes)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._in_link = False
            open_count = self._open[tag]
            while open_count and self._open[tag] == open_count:
                self._pop()
        elif tag == "a":
            self._in_link = False
        if tag == self._muted_by:
            self._muted_depth -= 1
            if not self._muted_depth:
                self._muted_by = ""

    def finish(self) -> Node:
        self._end_block()
        root = self._stack[0][1]
        while self._stack:
            self._pop()
        return root

    def _start_inline(self, tag: str, attributes: str) -> None:
        """Skip text in controls and inline boilerplate until the matching end tag or the end of the enclosing block."""
        if self._muted_by:
            self._muted_depth += tag == self._muted_by
            return
        has_boilerplate_hint = not self._open["pre"] and _BOILERPLATE_HINT.search(
            attributes
        )
        if tag in _CONTROL_TAGS or (
            has_boilerplate_hint
            and _create_element_node(tag, attributes, True).furniture
        ):
            self._muted_by, self._muted_at, self._muted_depth = tag, len(self._stack), 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._stack[-1][1].children.append(
                Node(
                    TEXT,
                    blocks=[TextBlock(self._page, self._blocks, text, self._linked)],
                )
            )
            self._blocks += 1
        self._parts, self._linked = [], 0

    def _push(self, node: Node) -> None:
        """Open an element. Beyond `_MAX_DEPTH`, only boilerplate gets its own node; other elements reuse their parent's."""
        parent = self._stack[-1][1]
        keep_node = len(self._stack) < _MAX_DEPTH or (
            node.furniture and not parent.furniture
        )
        if keep_node:
            parent.children.append(node)
        self._stack.append((node.tag, node if keep_node else parent))
        self._open[node.tag] += 1

    def _pop(self) -> None:
        tag, node = self._stack.pop()
        self._open[tag] -= 1
        if len(self._stack) < self._muted_at:
            self._muted_by = ""
        if len(node.children) > 1 and not (self._stack and self._stack[-1][1] is node):
            node.children = collapse_tandem_repeats(node.children)
