"""Split a page's HTML into visible text blocks and classify each block from its markup."""

from __future__ import annotations

import html as entities
import re
from collections import Counter

UNMARKED, ARTICLE, FURNITURE = range(3)
# In an article's header, only headings and complete sentences count as content; bylines and dates do not.
_ARTICLE_HEADER = 3

# Tag names, grouped by role.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = _HEADINGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form head header hgroup hr html legend li main menu nav ol option p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_LANDMARK_TAGS = ("aside", "footer", "nav", "template")
_CLOSED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())
_SKIPPED_TAGS_PATTERN = "iframe|noscript|script|style|textarea|title"

# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Class names such as "has-sidebar" or "tag-social" describe the content and do not mark the element as boilerplate.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Ids inside an article are often heading slugs, such as "related-work", so an id is only used if it consists
# entirely of boilerplate words and these layout words.
_LAYOUT_WORDS = frozenset(
    "area articles bar block box buttons container links list posts section slot wrap".split()
)
_SENTENCE_END = re.compile(r"[.!?…。！？][\"'”’»)]*\Z")

# Each alternative consumes the rest of the input if unterminated, so no character is scanned twice.
_TOKEN = re.compile(
    rf"""((?:[^<]++|<(?![a-z/!?]))++)
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <({_SKIPPED_TAGS_PATTERN})(?=[\s/>])(?:[^<>]*+(?<=/)>|.*?(?:</\2(?=[\s/>])[^>]*+>?|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def extract_text_blocks(html: str) -> tuple[list[str], list[int]]:
    """Return a page's non-empty blocks in order, and the zone of each: ``ARTICLE``, ``FURNITURE`` or ``UNMARKED``.

    Character references are decoded and whitespace is collapsed. An unmarked block that is mostly link text is
    boilerplate (``FURNITURE``). Unknown elements are treated as inline, unclosed elements end with their parent, and
    unmatched end tags are ignored.

    An enclosing form, or a class name on the element or an ancestor, does not make the main ``article`` boilerplate.
    """
    page = _parse_html(html)
    if page.articles:
        # Teasers and comments also use <article>, but only the main article has the page's main heading.
        main_index, (has_title, size) = max(
            enumerate(page.articles), key=lambda article: article[1]
        )
        zone_sizes = Counter()
        for block, zone in zip(page.blocks, page.zones):
            zone_sizes[zone] += len(block)
        if main_index in page.vetoed and (
            has_title or not zone_sizes[ARTICLE] and size > zone_sizes[UNMARKED]
        ):
            page = _parse_html(html, story=main_index)
    return page.blocks, page.zones


def _parse_html(html: str, story: int | None = None) -> _Page:
    page = _Page(story)
    for text, _, slash, tag, attributes in _TOKEN.findall(html):
        if text:
            page.add_text(text)
        elif slash:
            page.close(tag.lower())
        elif tag:
            page.open(tag.lower(), attributes)
    page.end_block()
    return page


class _Page:
    """Parser state for one page.

    ``articles`` records whether each ``article`` element has an ``h1``, and its text length. ``vetoed`` holds the
    indices of articles classified as boilerplate outside any landmark tag.
    """

    def __init__(self, story: int | None):
        self.blocks: list[str] = []
        self.zones: list[int] = []
        self.articles: list[list[int]] = []
        self.vetoed: set[int] = set()
        self._story = story
        self._path: list[tuple[str, int, list[int]]] = [("", UNMARKED, [False, 0])]
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._zone = UNMARKED
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        _, zone, article_stats = self._path[-1]
        article_stats[1] += len(text)
        if zone != self._zone:
            # Inline boilerplate, such as a hidden span, must not split the surrounding sentence.
            if zone == FURNITURE and self._texts:
                return
            self.end_block()
            self._zone = zone
        if self._texts or not text.isspace():
            self._texts.append(_decode_entities(text))
            self._link_chars += len(self._texts[-1].strip()) if self._open["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            if self._open["p"] and tag not in _VOID_TAGS:
                self.close("p")
        if tag in _CLOSED_BY_SIBLING and self._path[-1][0] == tag:
            self.close(tag)
        if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            _, parent_zone, article_stats = self._path[-1]
            zone = _classify_zone(tag, attributes, parent_zone)
            if tag == "article":
                if len(self.articles) == self._story:
                    zone = ARTICLE
                elif zone == FURNITURE and not any(
                    self._open[landmark] for landmark in _LANDMARK_TAGS
                ):
                    self.vetoed.add(len(self.articles))
                self.articles.append(article_stats := [False, 0])
            article_stats[0] |= tag == "h1"
            self._path.append((tag, zone, article_stats))
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, *_ = self._path.pop()
            self._open[closed_tag] -= 1

    def end_block(self) -> None:
        if self._texts:
            if block := " ".join("".join(self._texts).split()):
                is_link_dense = (
                    self._zone == UNMARKED and 3 * self._link_chars > 2 * len(block)
                )
                self.blocks.append(block)
                is_lead = self._zone == _ARTICLE_HEADER and _SENTENCE_END.search(
                    block[-8:]
                )
                self.zones.append(
                    FURNITURE
                    if is_link_dense
                    else ARTICLE if is_lead else min(self._zone, FURNITURE)
                )
            self._texts, self._link_chars = [], 0


def _classify_zone(tag: str, attributes: str, parent_zone: int) -> int:
    if tag in ("html", "head", "body"):
        return UNMARKED
    attrs, words = {}, set()
    if attributes:
        attrs = {
            key: "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes.lower())
        }
        if (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attrs.get("style", ""))
        ):
            return FURNITURE
        if (
            parent_zone == ARTICLE
            and set(re.findall("[a-z]+", attrs.get("id", "")))
            - _BOILERPLATE_WORDS
            - _LAYOUT_WORDS
        ):
            del attrs["id"]
        for (
            label
        ) in f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}".split():
            if _MODIFIER_WORDS.isdisjoint(parts := re.findall("[a-z]+", label)):
                words.update(parts)
    if (
        tag == "main"
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articlebody"
    ):
        return ARTICLE
    if parent_zone in (ARTICLE, _ARTICLE_HEADER) and tag in _HEADINGS:
        return ARTICLE
    if tag == "header" or "header" in words:
        return (
            _ARTICLE_HEADER if parent_zone in (ARTICLE, _ARTICLE_HEADER) else FURNITURE
        )
    if tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(words):
        return FURNITURE
    return ARTICLE if tag == "article" and parent_zone == UNMARKED else parent_zone


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric references: int() rejects thousands of digits, and eight already exceed the Unicode range.
    return entities.unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))
