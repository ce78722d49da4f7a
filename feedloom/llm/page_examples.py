"""Generate a small set of synthetic labelled pages from common layouts, for users without training data.

Each part of a page is rendered in one of three styles: a semantic tag, a ``div`` with a class, or a bare ``div``.
This trains a classifier to use tag and class names when present, and word counts and link density otherwise.
Some pages have no structure and some names are misleading, so those blocks can only be classified by their neighbours.
"""

from random import Random

_WORDS = "the a of and to in river market winter council garden report people opened quietly between several".split()
# Maps each page part to its semantic tag and common class names.
_BOILERPLATE_PARTS = {
    "header": ("header", ["header", "site-header", "masthead"]),
    "menu": ("nav", ["nav", "main-menu", "breadcrumbs"]),
    "main": ("main", ["main", "content", "page-content"]),
    "article": ("article", ["article", "post", "entry-content", "story"]),
    "sidebar": ("aside", ["sidebar", "widget", "related", "side", "social-icons"]),
    "advert": ("div", ["ad", "sponsored", "promo", "ad-leaderboard"]),
    "notice": ("div", ["cookie-notice", "banner"]),
    "comments": ("section", ["comments", "comment-list", "discussion"]),
    "footer": ("footer", ["footer", "site-footer"]),
}
# Section ids and wrappers that look like boilerplate but contain article content.
_SECTION_NAMES = [
    "results",
    "legal-background",
    "cookie-dough",
    "navigation",
    "social-history",
]
_WRAPPER_TEMPLATES = ["<form>{}</form>", '<div class="sidebar-layout">{}</div>']
# Sampling weights for article parts, and (tag, min words, max words) for plain text blocks.
_ARTICLE_PART_WEIGHTS = {
    "long": 6,
    "short": 4,
    "heading": 2,
    "list": 1,
    "section": 2,
    "cited": 1,
    "link": 1,
    "furniture": 2,
}
_TEXT_BLOCKS = {"long": ("p", 15, 150), "short": ("p", 1, 14)}


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._style = ("semantic", "named", "bare")[seed % 3]
        self._paragraph_tag = "div" if self._random.random() < 0.15 else "p"
        self._main_blocks: list[str] = []

    def build(self) -> tuple[str, str]:
        """Return the page's HTML and its main text."""
        if self._style == "bare" and self._random.random() < 0.3:
            return self._flat(), "\n".join(self._main_blocks)
        site_title = f"<h1>{self._words(1, 4)}</h1>"
        has_site_title = self._style != "bare" and self._random.random() < 0.5
        header = (
            f"<header>{site_title}</header>"
            if has_site_title
            else self._part("header", self._paragraph(1, 6))
        )
        header += self._part("menu", self._links())
        header += self._maybe(
            self._part("notice", self._paragraph(8, 30, linked=True))
        ) + self._maybe(self._advert())
        content = (
            self._part("article", self._article())
            + self._maybe(self._comments())
            + self._maybe(self._form())
        )
        content = (
            self._part("main", content) if self._random.random() < 0.5 else content
        )
        sidebar = f"<h3>{self._words(1, 3)}</h3>{self._links()}{self._maybe(self._paragraph(8, 30))}"
        sidebar = self._part("sidebar", sidebar)
        footer = self._part(
            "footer", self._maybe(self._links()) + self._paragraph(3, 20)
        )
        is_wrapped = len(self._main_blocks) > 2 and self._random.random() < 0.1
        content = (
            self._random.choice(_WRAPPER_TEMPLATES) if is_wrapped else "{}"
        ).format(content + self._maybe(sidebar))
        return f"<html><body>{header}{content}{footer}</body></html>", "\n".join(
            self._main_blocks
        )

    def _flat(self) -> str:
        """Generate a page whose blocks are all siblings. Short blocks are content only when next to long ones."""
        parts = [
            self._paragraph(1, 9),
            self._links(),
            self._maybe(self._paragraph(1, 9) + self._links()),
        ]
        parts.append(self._title())
        for _ in range(self._random.randint(1, 4)):
            parts += [
                self._kept("p", 25, 120),
                self._kept(self._random.choice(["p", "h3"]), 1, 9),
            ]
        footer = f"<h3>{self._words(1, 4)}</h3>{self._links()}{self._maybe(self._paragraph(2, 12))}"
        return "".join([*parts, self._kept("p", 25, 120), self._maybe(footer)])

    def _title(self) -> str:
        return self._kept(
            self._random.choice(["h1", "h1", "h2"]),
            1,
            12,
            linked=self._random.random() < 0.2,
        )

    def _article(self) -> str:
        title = self._title() if self._random.random() < 0.9 else ""
        title = (
            f"<header>{title}</header>"
            if self._style == "semantic" and self._random.random() < 0.3
            else title
        )
        parts = []
        is_wrapped = self._random.random() < 0.25
        # Without markup or an adjacent title, an article can only be identified by its length.
        if self._style == "bare" and (
            is_wrapped or not title or self._paragraph_tag != "p"
        ):
            parts += [self._kept("p", 50, 120) for _ in range(2)]
        for _ in range(self._random.choice([1, 1, 2, 4, 8, 12])):
            (kind,) = self._random.choices(
                list(_ARTICLE_PART_WEIGHTS), list(_ARTICLE_PART_WEIGHTS.values())
            )
            if kind == "furniture":
                parts.append(
                    self._random.choice(
                        [self._advert, self._form, self._related, self._aside]
                    )()
                )
            elif kind == "section" and self._style != "bare":
                parts.append(self._section())
            elif kind == "heading":
                parts += [
                    self._kept(self._random.choice(["h2", "h3"]), 1, 8),
                    self._kept("p", 5, 80),
                ]
            elif kind == "link":
                parts += [
                    self._kept("p", 20, 80),
                    self._kept("p", 1, 7, linked=True),
                    self._kept("p", 20, 80),
                ]
            elif kind in ("list", "section"):
                parts.append(
                    f"<ul>{self._kept('li', 1, 15)}{self._kept('li', 1, 15)}</ul>"
                )
            elif kind == "cited":
                link_text = self._words(1, 7)
                trailing_text = self._words(5, self._random.choice([8, 40]))
                self._main_blocks.append(f"{link_text} {trailing_text}")
                parts.append(
                    f'<p><a href="/source">{link_text}</a> {trailing_text}</p>'
                )
            else:
                parts.append(self._kept(*_TEXT_BLOCKS[kind]))
        body = "".join([*parts, self._kept("p", 1, 60)])
        return f"{title}<div>{body}</div>" if is_wrapped else title + body

    def _section(self) -> str:
        blocks = [self._kept(self._random.choice(["h2", "h3"]), 1, 8)]
        blocks += [
            self._kept("p", 1, self._random.choice([12, 80]))
            for _ in range(self._random.randint(1, 3))
        ]
        return f'<section id="{self._random.choice(_SECTION_NAMES)}">{"".join(blocks)}</section>'

    def _part(self, name: str, inner_html: str) -> str:
        tag, classes = _BOILERPLATE_PARTS[name]
        # Even well-structured sites leave some boilerplate without a semantic tag or class.
        if self._style == "bare" or (
            name not in ("main", "article", "advert") and self._random.random() < 0.25
        ):
            return f"<div>{inner_html}</div>"
        tag = tag if self._style == "semantic" else "div"
        class_attr = (
            f' class="{self._random.choice(classes)}"'
            if tag in ("div", "section")
            else ""
        )
        return f"<{tag}{class_attr}>{inner_html}</{tag}>"

    def _advert(self) -> str:
        return self._part(
            "advert", self._paragraph(3, 15, linked=self._random.random() < 0.5)
        )

    def _related(self) -> str:
        return self._part("sidebar", self._links())

    def _aside(self) -> str:
        """Generate in-article boilerplate, identifiable by its class or by containing only links."""
        paragraph = f'<p class="{self._random.choice(["byline", "ad", "notice"])}">{self._words(2, 30)}</p>'
        return self._random.choice([paragraph, self._links()])

    def _comments(self) -> str:
        n_comments = self._random.randint(1, 4)
        comments = (
            self._paragraph(1, 3, linked=True) + self._paragraph(3, 70)
            for _ in range(n_comments)
        )
        return self._part(
            "comments",
            f"<h3>{self._words(1, 2)}</h3>"
            + "".join(f"<div>{c}</div>" for c in comments),
        )

    def _form(self) -> str:
        return f"<form><label>{self._words(2, 14)}</label><input name=q><button>{self._words(1, 1)}</button></form>"

    def _links(self) -> str:
        items = (
            f'<li><a href="/{n}">{self._words(1, 7)}</a></li>'
            for n in range(self._random.randint(2, 6))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _paragraph(self, min_words: int, max_words: int, linked: bool = False) -> str:
        link = f' <a href="/more">{self._words(1, 3)}</a>' if linked else ""
        return f"<p>{self._words(min_words, max_words)}{link}</p>"

    def _kept(
        self, tag: str, min_words: int, max_words: int, linked: bool = False
    ) -> str:
        tag = self._paragraph_tag if tag == "p" else tag
        self._main_blocks.append(text := self._words(min_words, max_words))
        return (
            f'<{tag}><a href="/here">{text}</a></{tag}>'
            if linked
            else f"<{tag}>{text}</{tag}>"
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(_WORDS, k=self._random.randint(min_words, max_words))
        )

    def _maybe(self, part: str) -> str:
        return part if self._random.random() < 0.6 else ""


def generate_example_pages(n_pages: int = 2000, seed: int = 0) -> list[tuple[str, str]]:
    """Generate synthetic (``html``, ``main_text``) pairs. The output is deterministic for a given seed."""
    return [_PageGenerator(seed * n_pages + index).build() for index in range(n_pages)]
