"""Split an HTML page into a flat list of text blocks, and compute features from each block and its neighbours.

Based on Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features" (2010). No DOM tree is
built: a single pass over the tags maintains a stack of open elements, and tolerates missing or unmatched end tags.
"""

import html
import math
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

# Elements that end a text block. All others, including unknown ones, are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not parsed as markup, and so extends to their end tag.
_RAW_TEXT_TAGS = frozenset(
    "iframe noscript script style template textarea title".split()
)
# Elements that contain markup but no body text. If unclosed, they end with their parent or at the next prose tag.
_WIDGET_TAGS = frozenset("audio button canvas object select svg video".split())
_PROSE_TAGS = frozenset("article h1 h2 main p section".split())
# Elements that only group other elements, and elements that a start tag implicitly closes when they are innermost.
_CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section".split()
)
_HEADING_WEIGHTS = {f"h{level}": 7 - level for level in range(1, 7)}
_IMPLICIT_CLOSE_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICIT_CLOSE_TAGS["tr"] = {"td", "th", "tr"}

# Tags, and words in an element's class, id or role, that commonly indicate main content or boilerplate.
_CONTENT_TAGS = {"main": 1, "article": 2}
_CONTENT_WORDS = {
    "main": 1,
    "content": 1,
    "article": 2,
    "post": 2,
    "entry": 2,
    "story": 2,
}
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
_ADVERT_WORDS = frozenset("ad ads advert advertisement promo sponsor sponsored".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    "banner breadcrumb breadcrumbs byline comment comments complementary contentinfo cookie cookies footer header "
    "login masthead menu modal nav navbar newsletter notice pager pagination popup related replies sidebar signup "
    "subscribe toolbar widget".split()
)
# Words that are just as likely to name a section's topic, and filler words that carry no signal next to the others.
_AMBIGUOUS_WORDS = frozenset(
    "advertising alert consent copyright dialog discussion foot legal navigation reply share sharing side "
    "social".split()
)
_FILLER_WORDS = frozenset(
    "area article articles bar block body bottom box container entry inner item left links list page post posts "
    "primary right section site slot stories text top unit".split()
)
NO_HINT, WEAK_HINT, STRONG_HINT = range(3)
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_CLASS = re.compile(r"(?<![\w-])(?:has|with|no|tag|category)[-_][\w-]*")

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>=]++|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_WIDGET_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in _WIDGET_TAGS
}
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class _Element(NamedTuple):
    """An open element and the state it inherits from its ancestors. Element ids are assigned in document order."""

    tag: str = ""
    container: int = 0
    outer_container: int = 0
    link: bool = False
    heading: int = 0
    content: int = 0
    #: Number of open elements flagged as boilerplate by their tag or by a strong hint.
    n_furniture: int = 0
    #: Id of the innermost ambiguous element (weakly hinted, or a form if negative): boilerplate, section or wrapper.
    doubt: int = 0
    #: Number of blocks before the outermost open article.
    article_from: float = math.inf
    hidden: bool = False


class Block(NamedTuple):
    text: str
    n_words: int
    link_density: float
    element: _Element


FEATURES = (
    "n_words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading",
    "furniture_hint",
    "in_titled_section",
    "content_mark",
    "below_best_mark",
    "container_share",
    "next_container_share",
    "with_title",
)


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        #: Maps each ambiguous element to its nearest ambiguous ancestor.
        self.outer_doubts: dict[int, int] = {}
        self._open = [_Element()]
        self._n_open = Counter()
        self._n_elements = 0
        self._pieces = []
        self._linked = 0
        self._longest = 0
        self._owner = None
        self._after_break = False

    def text(self, raw: str) -> None:
        element = self._open[-1]
        if element.hidden:
            return
        text = (
            html.unescape(_OVERSIZED_CHAR_REFERENCE.sub(r"&#\1", raw))
            if "&" in raw
            else raw
        )
        self._pieces.append(text)
        if length := len(text.strip()):
            self._after_break = False
            self._linked += len(" ".join(text.split())) if element.link else 0
            if length > self._longest:
                self._longest, self._owner = length, element

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS and not self.open_widgets()
        if is_block or (tag == "br" and self._after_break):
            self.end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if is_block:
            self.close("p")
            while self._open[-1].tag in _IMPLICIT_CLOSE_TAGS.get(tag, ()):
                self.close(self._open[-1].tag)
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, attributes))
            self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        self.close(tag)
        if tag in _BLOCK_TAGS and not self.open_widgets():
            self.end_block()

    def end_block(self) -> None:
        if self._longest:
            words = "".join(self._pieces).split()
            text = " ".join(words)
            self.blocks.append(
                Block(text, len(words), self._linked / len(text), self._owner)
            )
        self._pieces, self._linked, self._longest = [], 0, 0

    def open_widgets(self) -> list[str]:
        return (
            [tag for tag in _WIDGET_TAGS if self._n_open[tag]]
            if self._open[-1].hidden
            else []
        )

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its open descendants."""
        n_before = self._n_open[tag]
        while n_before and self._n_open[tag] == n_before:
            self._n_open[self._open.pop().tag] -= 1

    def _element(self, tag: str, attributes: str) -> _Element:
        parent = self._open[-1]
        is_block = tag in _BLOCK_TAGS
        self._n_elements = element_id = self._n_elements + 1
        names, hidden = (
            _parse_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else ([], False)
        )
        words = set().union(*names)
        content = max(
            [
                parent.content,
                _CONTENT_TAGS.get(tag, 0),
                *(_CONTENT_WORDS.get(word, 0) for word in words),
            ]
        )
        # An article's header holds its title, so it is exempt. A nested article is a comment or a teaser.
        exempt = {"header"} if content == 2 else set()
        hint = max(
            (_boilerplate_hint(name - exempt) for name in names), default=NO_HINT
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS - exempt or (
            tag == "article" and len(self.blocks) > parent.article_from
        )
        ambiguous_id = (
            -element_id
            if tag == "form"
            else element_id if is_block and hint == WEAK_HINT else parent.doubt
        )
        if ambiguous_id != parent.doubt:
            self.outer_doubts[ambiguous_id] = parent.doubt
        is_container = tag in _CONTAINER_TAGS or (tag == "td" and not content)
        return _Element(
            tag,
            *(
                (element_id, parent.container)
                if is_container
                else (parent.container, parent.outer_container)
            ),
            link=parent.link or (tag == "a" and "href" in attributes.lower()),
            heading=_HEADING_WEIGHTS.get(tag, 0 if is_block else parent.heading),
            content=content,
            n_furniture=parent.n_furniture + (is_boilerplate or hint == STRONG_HINT),
            doubt=ambiguous_id,
            article_from=(
                min(parent.article_from, len(self.blocks))
                if tag == "article"
                else parent.article_from
            ),
            hidden=hidden
            or parent.hidden
            or tag in _WIDGET_TAGS
            or _is_inline_advert(tag, hint, words),
        )


def _parse_attributes(attributes: str) -> tuple[list[set[str]], bool]:
    """Return the words in each of an element's class, id and role names, and whether the element is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = _LAYOUT_CLASS.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    hidden = "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", ""))
    )
    return [
        {word.lower() for word in _NAME_WORD.findall(name)} for name in names.split()
    ], hidden


def _boilerplate_hint(words: set[str]) -> int:
    """How clearly a name marks furniture: "comment-list" does, and "related-work" or "discussion" may."""
    if (
        words & _BOILERPLATE_WORDS
        and not words - _BOILERPLATE_WORDS - _AMBIGUOUS_WORDS - _FILLER_WORDS
    ):
        return STRONG_HINT
    return (
        WEAK_HINT if words & _BOILERPLATE_WORDS or words & _AMBIGUOUS_WORDS else NO_HINT
    )


def _is_inline_advert(tag: str, hint: int, words: set[str]) -> bool:
    """Check for an inline advert. These have no block of their own to classify, so they are dropped during parsing."""
    return (
        hint == STRONG_HINT
        and tag not in _BLOCK_TAGS
        and not words.isdisjoint(_ADVERT_WORDS)
    )


def extract_text_blocks(page: str) -> list[Block]:
    """Return a page's visible text blocks, with character references decoded and whitespace collapsed.

    A single ``<br>`` becomes a space, and two consecutive ones end a block.
    """
    parser = _BlockParser()
    position = 0
    is_unclosed = {}
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            parser.text(page[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if closing_slash:
            parser.end(tag)
        elif attributes.endswith("/") and (
            tag in _RAW_TEXT_TAGS or tag in _WIDGET_TAGS
        ):
            continue
        elif tag in _RAW_TEXT_TAGS:
            position = _END_TAG_PATTERNS[tag].search(page, position).end()
        elif tag in _WIDGET_TAGS:
            parser.close(tag)
            parser.start(tag, attributes)
            is_unclosed[tag] = not _WIDGET_TAG_PATTERNS[tag].search(page, position)[1]
        elif tag:
            for widget in filter(
                is_unclosed.get, parser.open_widgets() if tag in _PROSE_TAGS else ()
            ):
                parser.close(widget)
            parser.start(tag, attributes)
    parser.text(page[position:])
    parser.end_block()
    return _clear_wrapper_flags(parser.blocks, parser.outer_doubts)


def _mass(block: Block) -> float:
    return block.n_words * (1 - block.link_density)


def _clear_wrapper_flags(
    blocks: list[Block], ambiguous_parents: dict[int, int]
) -> list[Block]:
    """Clear the boilerplate flags of elements that only wrap the main content.

    A boilerplate element is a wrapper if it encloses all marked content, including the title, or the whole page. An
    ambiguous element is a wrapper if it holds most of the page's unlinked words, in three or more blocks. Forms that
    are not wrappers are flagged as boilerplate.
    """
    content_elements = [block.element for block in blocks if block.element.content]
    has_title = any(
        element.heading == _HEADING_WEIGHTS["h1"] for element in content_elements
    )
    n_wrappers = min(
        (
            e.n_furniture
            for e in (content_elements if has_title else [b.element for b in blocks])
        ),
        default=0,
    )
    word_counts, block_counts = Counter(), Counter()
    for block in (block for block in blocks if block.element.n_furniture <= n_wrappers):
        word_counts[block.element.doubt] += _mass(block)
        block_counts[block.element.doubt] += 1
    for child, parent in reversed(ambiguous_parents.items()):
        word_counts[parent] += word_counts[child]
        block_counts[parent] += block_counts[child]
    wrappers = {
        element_id
        for element_id in ambiguous_parents
        if 2 * word_counts[element_id] > word_counts[0]
        and block_counts[element_id] >= 3
    }

    def resolve_flags(element: _Element) -> _Element:
        ambiguous_id = 0 if element.doubt in wrappers else element.doubt
        return element._replace(
            n_furniture=max(element.n_furniture - n_wrappers, 0) + (ambiguous_id < 0),
            doubt=ambiguous_id,
        )

    return (
        [b._replace(element=resolve_flags(b.element)) for b in blocks]
        if ambiguous_parents or n_wrappers
        else blocks
    )


def _assign_containers(blocks: list[Block]) -> list[int]:
    """Return each block's container id. Single-block sibling containers act as paragraphs and share one id."""
    elements = [block.element for block in blocks]
    block_counts = Counter(
        container for e in elements for container in (e.container, e.outer_container)
    )
    return [
        e.container if block_counts[e.container] > 1 else ~e.outer_container
        for e in elements
    ]


def _previous_block_values(
    blocks: Iterable[Block], values: Iterable[tuple]
) -> list[tuple]:
    """For each block, return the value of the nearest preceding non-boilerplate block, or zeros if there is none."""
    lagged, previous = [], (0, 0.0, 0.0)
    for block, value in zip(blocks, values):
        lagged.append(previous)
        previous = previous if block.element.n_furniture else value
    return lagged


def block_features(blocks: list[Block]) -> list[tuple]:
    """Compute the ``FEATURES`` of each block of a page. Tags and names are only features: the decision tree classifies.

    A block's neighbours are the nearest non-boilerplate blocks, so an advert does not separate two paragraphs.
    ``in_titled_section`` means an ambiguous element starts with a heading and holds the block directly, not nested.
    ``content_mark`` is 2 in an article and 1 in a main section; ``below_best_mark`` is its gap to the page's maximum.
    ``container_share`` is the unlinked word count of the block's container relative to that of the largest container.
    ``with_title`` is the share of the largest container with a top heading: positive inside it, negative elsewhere.
    """
    containers = _assign_containers(blocks)
    word_counts = Counter()
    first_elements = {}
    candidates = [
        (block, container)
        for block, container in zip(blocks, containers)
        if not block.element.n_furniture
    ]
    for block, container in candidates:
        word_counts[container] += max(
            _mass(block), block.element.heading > _HEADING_WEIGHTS["h3"]
        )
        first_elements.setdefault(block.element.doubt, block.element)
    max_words = max(word_counts.values(), default=0) or 1
    # Round up so that a title next to a very long text is not mistaken for an empty container.
    container_shares = Counter(
        {
            container: math.ceil(100 * n_words / max_words) / 100
            for container, n_words in word_counts.items()
        }
    )
    max_content_mark = max(
        (block.element.content for block, _ in candidates if block.link_density < 0.5),
        default=0,
    )
    top_heading = max(
        [_HEADING_WEIGHTS["h2"], *(block.element.heading for block, _ in candidates)]
    )
    titled_containers = (
        container
        for block, container in candidates
        if block.element.heading == top_heading
    )
    title_container = max(titled_containers, key=word_counts.get, default=None)

    shares = [
        0.0 if block.element.n_furniture else container_shares[container]
        for block, container in zip(blocks, containers)
    ]
    stats = [
        (block.n_words, block.link_density, share)
        for block, share in zip(blocks, shares)
    ]
    prev_stats = _previous_block_values(blocks, stats)
    next_stats = _previous_block_values(blocks[::-1], stats[::-1])[::-1]
    rows = []
    for i, element in enumerate(block.element for block in blocks):
        hint = (
            STRONG_HINT
            if element.n_furniture
            else WEAK_HINT if element.doubt else NO_HINT
        )
        first_element = (
            first_elements[element.doubt] if hint == WEAK_HINT else _Element()
        )
        in_section = bool(first_element.heading) and first_element.container in (
            element.container,
            ~containers[i],
        )
        markup_features = (
            element.heading,
            hint,
            in_section,
            element.content,
            max_content_mark - element.content,
        )
        with_title = container_shares[title_container] * (
            1 if containers[i] == title_container else -1
        )
        rows.append(
            (
                *stats[i][:2],
                *prev_stats[i][:2],
                *next_stats[i][:2],
                *markup_features,
                shares[i],
                next_stats[i][2],
                with_title,
            )
        )
    return rows
