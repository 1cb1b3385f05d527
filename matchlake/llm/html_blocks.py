"""Split possibly malformed HTML into text blocks annotated with their markup context."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count

# Block-level elements, void elements, and elements whose content is never rendered as prose.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe label noframes noscript object option script select style svg template "
    "textarea title video".split()
)
CONTAINER_TAGS = frozenset("article div main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements with optional end tags, mapped to the open elements they implicitly close.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id tokens that indicate boilerplate, and tokens that indicate the article.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs byline comment "
    "comments consent cookie cookies copyright disclaimer disqus foot footer gdpr legal login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_NAMES = frozenset("article content entry main post story".split())

# Class names with these prefixes describe an element's state or topic, as in "has-sidebar" or "tag-cookies".
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class ElementContext:
    """Markup features that text inherits from its enclosing elements.

    `claim` is the article marker level: 3 for <article>, 2 for <main>, 1 for a class name or id.
    `suspect` counts the enclosing forms and elements whose class or id suggests boilerplate.
    `container` identifies the innermost container element (0 if none), and `depth` counts all enclosing containers.
    `level` is the heading level (1 to 6), or 0 outside a heading.
    """

    tag: str = ""
    claim: int = 0
    container: int = 0
    depth: int = 0
    unseen: bool = False
    furniture: bool = False
    suspect: int = 0
    header: bool = False
    heading: bool = False
    level: int = 0
    title: bool = False
    link: bool = False


@dataclass(slots=True)
class Block:
    """A block of whitespace-normalized text, with the fraction of its characters that are link text.

    `shared_depth` counts the containers that enclose both this block and the previous one.
    """

    text: str
    link_density: float
    context: ElementContext
    shared_depth: int


def split_blocks(html: str) -> list[Block]:
    """Return the visible blocks of a page in order, with character references decoded."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._stack = [ElementContext()]
        self._open: Counter[str] = Counter()
        self._runs: list[tuple[str, ElementContext]] = []
        self._after_break = False
        self._numbers = count(1)
        self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag == "br":
            self._runs.append((" ", self._stack[-1]))
            self._after_break = True
        if (
            tag in BLOCK_TAGS
            and self._open["p"]
            and not any(self._open[name] for name in INVISIBLE_TAGS)
        ):
            self._close("p")
        while self._stack[-1].tag in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._close(self._stack[-1].tag)
        if tag not in VOID_TAGS:
            self._stack.append(
                _build_child_context(
                    self._stack[-1], tag, dict(attrs), next(self._numbers)
                )
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._runs.append((data, self._stack[-1]))
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, the unparsed remainder is markup, not text.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag`, if any, along with its unclosed descendants."""
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            self._open[self._stack.pop().tag] -= 1
        self._shared_depth = min(self._shared_depth, self._stack[-1].depth)

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        contexts = [context for run, context in runs if run.strip()]
        if contexts:
            # Drop inline ads and share buttons but keep the surrounding paragraph.
            context = min(contexts, key=lambda ctx: ctx.suspect)
            runs = [
                (run, ctx.link) for run, ctx in runs if ctx.suspect <= context.suspect
            ]
            text = " ".join("".join(run for run, _ in runs).split())
            link_chars = sum(
                len(" ".join(run.split())) for run, is_link in runs if is_link
            )
            self.blocks.append(
                Block(text, link_chars / len(text), context, self._shared_depth)
            )
            self._shared_depth = self._stack[-1].depth


def _build_child_context(
    parent: ElementContext, tag: str, attrs: dict[str, str | None], node_id: int
) -> ElementContext:
    tokens = set()
    role = attrs.get("role")
    hidden = False
    if attrs and tag not in ("html", "body"):
        # A heading's id is usually a slug of its text and says nothing about its role in the page.
        class_and_id = f"{attrs.get('class') or ''} {'' if tag in HEADING_TAGS else attrs.get('id') or ''}"
        tokens = {
            word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", class_and_id))
        }
        style = (attrs.get("style") or "").replace(" ", "").lower()
        hidden_by_style = "display:none" in style or "visibility:hidden" in style
        hidden = (
            hidden_by_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"
        )

    if "article" in (tag, role) or attrs.get("itemprop") == "articleBody":
        marker_level = 3
    else:
        marker_level = (
            2 if "main" in (tag, role) else int(not tokens.isdisjoint(ARTICLE_NAMES))
        )
    return ElementContext(
        tag,
        claim=max(parent.claim, marker_level),
        container=node_id if tag in CONTAINER_TAGS else parent.container,
        depth=parent.depth + (tag in CONTAINER_TAGS),
        unseen=parent.unseen or hidden or tag in INVISIBLE_TAGS,
        furniture=parent.furniture
        or tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES,
        suspect=parent.suspect
        + (tag == "form" or not tokens.isdisjoint(BOILERPLATE_NAMES)),
        header=parent.header or tag == "header" or "header" in tokens,
        heading=parent.heading or tag in HEADING_TAGS,
        level=int(tag[1]) if tag in HEADING_TAGS else parent.level,
        title=parent.title or tag == "h1",
        link=parent.link or (tag == "a" and "href" in attrs),
    )
