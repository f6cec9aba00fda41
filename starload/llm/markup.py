"""Parse HTML into blocks of visible text, annotated with features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories.
NON_TEXT_TAGS = set(
    "canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set(
    "article aside body div footer form header main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | set(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li menu "
    "ol p pre summary table th tr ul".split()
)
IMPLICITLY_CLOSED_TAGS = {"li", "dd", "dt", "td", "th", "a"}
# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = {"aside", "button", "dialog", "footer", "form", "menu", "nav"}
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related share sidebar social sponsor sponsored subscribe".split()
)
ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}
# Page regions inferred from the markup and stored in `standing`. IN_FURNITURE means boilerplate.
IN_FURNITURE = -1
UNMARKED = 0
IN_MAIN = 1
IN_ARTICLE = 2

_LAYOUT_STATE = re.compile(r"(?<![a-z])(?:has|with|without|no)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A run of text with its enclosing block tag, container id and page region (`standing`)."""

    text: str
    tag: str
    container: int
    standing: int
    mostly_links: bool


@dataclass(slots=True)
class _Element:
    tag: str = ""
    block: str = ""
    container: int = 0
    standing: int = UNMARKED
    furniture: int = 0
    unseen: bool = False
    link: bool = False


class _BlockParser(HTMLParser):
    """Collect runs of visible text, tracking open elements that inherit state from their parents.

    An element's `container` and `furniture` are the ids of its nearest container and boilerplate ancestors.
    """

    def __init__(self):
        super().__init__()
        self.open = [_Element()]
        self.open_tags = Counter()
        self.count = 0
        self.runs, self.wrappers = [[]], {0}

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
        if tag in IMPLICITLY_CLOSED_TAGS and tag in (
            self.open[-1].tag,
            self.open[-1].block,
        ):
            self.handle_endtag(tag)
        if tag not in VOID_TAGS:
            self.count += 1
            self.open.append(self._child(self.open[-1], tag, dict(attrs)))
            self.open_tags[tag] += 1

    def _child(self, parent: _Element, tag: str, attrs: dict) -> _Element:
        attr_text = " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
        keywords = {
            tag,
            *map(
                str.lower,
                _NAME_WORD.findall(attr_text and _LAYOUT_STATE.sub("", attr_text)),
            ),
        }
        region = {"article": IN_ARTICLE, "main": IN_MAIN}.get(
            attrs.get("role") or tag, UNMARKED
        )
        is_site_header = (
            "header" in keywords
            and parent.standing == UNMARKED
            and ARTICLE_KEYWORDS.isdisjoint(keywords)
        )
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or is_site_header
            or not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        )
        boilerplate_id = (
            self.count
            if is_boilerplate and tag not in ("html", "body", "main")
            else parent.furniture
        )
        # An element enclosing the main content or an article headline is a layout wrapper, regardless of its name.
        if (
            region == IN_MAIN
            or tag == "h1"
            and parent.standing == IN_ARTICLE
            and boilerplate_id <= self._article()
        ):
            self.wrappers.add(boilerplate_id)
        is_hidden = (
            tag in NON_TEXT_TAGS
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE.search(attrs.get("style") or ""))
        )
        return _Element(
            tag,
            tag if tag in BLOCK_TAGS else parent.block,
            self.count if tag in CONTAINER_TAGS else parent.container,
            max(region, parent.standing),
            boilerplate_id,
            parent.unseen or is_hidden,
            parent.link or tag == "a",
        )

    def _article(self) -> int:
        return next(
            element.container for element in self.open if element.standing == IN_ARTICLE
        )

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS and self.runs[-1]:
            self.runs.append([])
        while self.open_tags[tag]:
            closed_tag = self.open.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data):
        if not self.open[-1].unseen:
            self.runs[-1].append((data, self.open[-1]))

    def parse_marked_section(self, start, report=1):
        return self.parse_bogus_comment(start, report)


def parse_blocks(html: str) -> list[Block]:
    """Return a page's non-blank blocks in order, with character references decoded and whitespace collapsed."""
    parser, blocks = _BlockParser(), []
    parser.feed(html)
    parser.close()
    for run in parser.runs:
        content = [
            (data, element)
            for data, element in run
            if element.furniture in parser.wrappers
        ]
        is_content = any(data.strip() for data, _ in content)
        parts = content if is_content else run
        if text := " ".join("".join(data for data, _ in parts).split()):
            first = parts[0][1]
            link_chars = sum(len(data) for data, element in parts if element.link)
            region = first.standing if is_content else IN_FURNITURE
            blocks.append(
                Block(
                    text,
                    first.block,
                    first.container,
                    region,
                    2 * link_chars > len(text),
                )
            )
    return blocks
