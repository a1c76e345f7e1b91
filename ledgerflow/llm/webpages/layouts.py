"""Generate synthetic training pages in common web layouts, for use when no labelled data exists.

Each page region may have a semantic tag, a descriptive class, or neither, so that a model has to
learn from structure as well as from names.
"""

import random
from collections.abc import Callable, Mapping

from ledgerflow.llm.webpages.dom import LABEL_ATTRIBUTE
from ledgerflow.llm.webpages.hints import HINTS

_SEMANTIC_TAGS = {
    "content": ("article", "article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "form": ("form",),
}

# Classes for article wrappers. Some are layout modifiers that only mention another region.
_WRAPPER_CLASSES = (
    "",
    "",
    "container",
    "wrapper",
    "page",
    "content",
    "sidebar-left",
    "ads-on",
)

_GRIDS = (
    "{}<table><tr>{}</tr></table>{}",
    "<table><tr><td>{}</td></tr><tr>{}</tr><tr><td>{}</td></tr></table>",
)
_GROUPINGS = ("<section>{}</section>", "<div>{}</div>", "<div><div>{}</div></div>")
_LISTS = (
    ("<ul>{}</ul>", "<li>{0}</li>"),
    ("<ol>{}</ol>", "<li><p>{0}</p></li>"),
    ("<dl>{}</dl>", "<dt>{1}</dt><dd><p>{0}</p></dd>"),
)
_QUOTATIONS = (
    "<blockquote><p>{}</p></blockquote>",
    "<blockquote>{}</blockquote>",
    "<pre>{}</pre>",
    "<figure><img><figcaption>{}</figcaption></figure>",
)

_MAIN = f' {LABEL_ATTRIBUTE}="1"'
_NOT_MAIN = f' {LABEL_ATTRIBUTE}="0"'

HtmlFactory = Callable[[], str]


def generate_labelled_page(seed: int) -> str:
    """Generate a page with its main content labelled. The output is deterministic per seed."""
    return _PageGenerator(seed).page()


class _PageGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        # Per-page probabilities of using a semantic tag and, failing that, a descriptive class.
        markup_profiles = (0.9, 1), (0.9, 0.5), (0.5, 0.9), (0, 1), (0, 0.7), (0, 0)
        self._semantic, self._named = self.choice(markup_profiles)

    def page(self) -> str:
        top_probs = {
            self._header: 0.6,
            self._menu: 0.7,
            self._notice: 0.3,
            self._advert: 0.4,
        }
        side_probs = {
            self._sidebar: 0.5,
            self._comments: 0.4,
            self._form: 0.2,
            self._advert: 0.2,
        }
        bottom_probs = {self._footer: 0.9, self._notice: 0.2, self._menu: 0.2}
        columns = [
            self._some({self._sidebar: 0.2}),
            self._article(),
            self._some(side_probs),
        ]
        top = self._some(top_probs)
        middle = "".join(columns)
        bottom = self._some(bottom_probs)
        if self._chance(0.08 if self._named else 0.4):
            cells = "".join(f"<td>{cell}</td>" for cell in columns)
            top, middle, bottom = "", self.choice(_GRIDS).format(top, cells, bottom), ""
        elif self._chance(0.4 * self._semantic):
            middle = f"<main>{middle}</main>"
        body = self._wrapped(top + self._wrapped(middle) + bottom)
        return self.choices((body, f"<form>{body}</form>", columns[1]), (88, 4, 8))[0]

    def _article(self) -> str:
        scale = self.choice((4, 15, 40, 40, 90))
        paragraph_template = self.choices(
            ("<p>{}</p>", "<div>{}</div>", "{}<br><br>"), (8, 1, 1)
        )[0]
        block_probs = {
            self._subheading: 0.15,
            self._list: 0.08,
            self._quote: 0.08,
            self._table: 0.03,
        }
        block_probs |= (
            {self._advert: 0.06, self._sidebar: 0.04} if self._named > 0.8 else {}
        )
        block_probs |= {
            self._form: 0.02 * self._named,
            self._notice: 0.02 * self._named,
        }
        section_template = self.choice(_GROUPINGS)
        block_factor = self.choice((0, 1, 2))

        def paragraph() -> str:
            return paragraph_template.format(self._prose(scale)) + self._some(
                block_probs, block_factor
            )

        def section(depth: int = 0) -> str:
            inner = self._some({self._subheading: 0.7}) + self._several(paragraph, 1, 4)
            if depth:
                inner += self._several(
                    lambda: section(depth - 1), 0, self.choice((1, 3, 6))
                )
            return section_template.format(inner) + self._some(
                block_probs, block_factor
            )

        max_paragraphs = self.choice((1, 3, 6, 12, 20))
        outlines = (
            (paragraph, 1, max_paragraphs),
            (section, 1, 4),
            (lambda: section(2), 2, 5),
        )
        body = self._several(*self.choices(outlines, (75, 20, 5))[0])
        if self._chance(0.3):
            body = self._part("content", body, _MAIN, may_be_semantic=False)
        if self._chance(0.1):
            body = self.choice((paragraph() + body, body + section()))
        headline = self.choices(("<h1>{}</h1>", "<h2>{}</h2>", ""), (8, 1, 1))[0]
        title = self._sentences(self.randint(1, 14))
        headline = headline.format(f"<a>{title}</a>" if self._chance(0.15) else title)
        if self._chance(0.2):
            headline = self._part("header", headline, _MAIN)
        elif self._chance(0.15):
            headline = section_template.format(
                headline + self._remark(15) * self._chance(0.4)
            )
        trailing_probs = (
            {self._comments: 0.25, self._footer: 0.15} if self._named > 0.8 else {}
        )
        body += self._some(trailing_probs | {self._extras: 0.2})
        if self._named > 0.8 and self._chance(0.1):
            intro = self._part(
                "content", headline + self._several(paragraph, 1, 3), _MAIN
            )
            return intro + self._advert() + self._part("content", body, _MAIN)
        if headline.startswith("<h1>") and self._named > 0.8 and self._chance(0.12):
            header = headline.replace("<h1>", f"<h1{_MAIN}>") + self._links(
                2
            ) * self._chance(0.4)
            return header + self._part("content", body, _MAIN)
        return self._part("content", headline + body, _MAIN)

    def _subheading(self) -> str:
        return "<h{0}>{1}</h{0}>".format(self.choice("223"), self._words(1, 8))

    def _list(self) -> str:
        (wrapper, item), scale = self.choice(_LISTS), self.choice((7, 7, 30))
        items = self._several(
            lambda: item.format(self._prose(scale), self._words(1, 3)), 2, 5
        )
        return wrapper.format(items)

    def _quote(self) -> str:
        return self.choice(_QUOTATIONS).format(self._prose(self.choice((15, 15, 100))))

    def _table(self) -> str:
        def row() -> str:
            return f"<tr>{self._several(lambda: f'<td>{self._words(1, 4)}</td>', 2, 3)}</tr>"

        return f"<table>{self._several(row, 1, 4)}</table>"

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _extras(self) -> str:
        return self._part("extras", self._links(2))

    def _header(self) -> str:
        templates = "<h1>{}</h1>", "<h1><a>{}</a></h1>", "<div>{}</div>", "<a>{}</a>"
        site_name = self.choice(templates).format(self._words(1, 4))
        tagline = self.choices(
            (f"<p>{self._prose(8)}</p>", self._subheading(), ""), (3, 2, 5)
        )[0]
        return self._part("header", site_name + tagline + self._some({self._menu: 0.5}))

    def _footer(self) -> str:
        return self._part(
            "footer", self._remark(12) + self._links(3) * self._chance(0.4)
        )

    def _notice(self) -> str:
        return self._part("notice", self._remark(20) + self.choice(("", "<a>ok</a>")))

    def _advert(self) -> str:
        return self._part(
            "advert", self.choice(("{}", "{}", "<a>{}</a>")).format(self._remark(10))
        )

    def _form(self) -> str:
        fields = f"{self._remark(10)}<label>{self._words(1, 3)}</label><input>"
        return self._part(
            "form", f"<form>{fields}</form>" if self._chance(0.7) else fields
        )

    def _sidebar(self) -> str:
        def teaser() -> str:
            inner = f"<h3><a>{self._words(3, 8)}</a></h3><p>{self._prose(12)}</p>"
            return (
                self._part("content", inner)
                if self._chance(0.3)
                else f"<div>{inner}</div>"
            )

        variants = [self._links(8), self._links(3), self._several(teaser, 1, 4)]
        variants += [self._remark(40)] * self._chance(self._named)
        return self._part(
            "sidebar", self._some({self._subheading: 0.6}) + self.choice(variants)
        )

    def _comments(self) -> str:
        scale = self.choice((8, 25, 70))
        tag = self.choice(("div", "div", "li", "article", ""))
        author = self.choice(("<div><a>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", ""))
        css_class = self.choice(("comment", "comment-body", "text", "")) * self._chance(
            self._named
        )

        def comment() -> str:
            inner = f"{author.format(self._words(1, 2))}<p>{self._prose(scale)}</p>"
            return f'<{tag} class="{css_class}">{inner}</{tag}>' if tag else inner

        heading = self._some({self._subheading: 0.6})
        inner = heading + self._several(comment, 1, 6)
        if tag and css_class.startswith("comment") and self._chance(0.4):
            return f"<section{_NOT_MAIN}>{inner}</section>"
        return self._part("comments", inner)

    def _part(
        self,
        region: str,
        inner: str,
        label: str = _NOT_MAIN,
        may_be_semantic: bool = True,
    ) -> str:
        """Render a page region, sampling its tag and class from this page's markup profile."""
        is_semantic = (
            may_be_semantic
            and region in _SEMANTIC_TAGS
            and self._chance(self._semantic)
        )
        tag = self.choice(_SEMANTIC_TAGS[region]) if is_semantic else "div"
        has_class = self._chance(0.3 if is_semantic else self._named)
        css_class = self.choice(HINTS[region].split()) if has_class else ""
        if has_class and self._chance(0.15):
            css_class += "-" + self.choice(HINTS["content"].split())
        return f'<{tag} class="{css_class}"{label}>{inner}</{tag}>'

    def _wrapped(self, inner: str) -> str:
        for _ in range(self.choice((0, 0, 0, 1, 1, 3))):
            css_class = (
                self.choice(_WRAPPER_CLASSES) if self._chance(self._named) else ""
            )
            inner = f'<div class="{css_class}">{inner}</div>'
        return inner

    def _links(self, max_words: int) -> str:
        item, wrapper = (
            ("<li>{}</li>", "<ul>{}</ul>") if self._chance(0.65) else ("{} | ", "{}")
        )
        return wrapper.format(
            self._several(
                lambda: item.format(f"<a>{self._words(1, max_words)}</a>"), 2, 6
            )
        )

    def _remark(self, scale: int) -> str:
        return self.choice(("{}", "<p>{}</p>")).format(self._prose(scale))

    def _prose(self, scale: int) -> str:
        text = self._sentences(1 + int(self.expovariate(1 / scale)))
        if self._chance(0.15):
            text += f" <a>{self._words(1, 5)}</a> {self._sentences(self.randint(1, 4))}"
        return text

    def _sentences(self, num_words: int) -> str:
        suffixes = self.choices(("", ",", "."), (85, 7, 8), k=num_words - 1)
        suffixes.append("." * self._chance(0.7))
        return " ".join(self._words(1, 1) + suffix for suffix in suffixes)

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            "x" * self.randint(1, 10) for _ in range(self.randint(min_words, max_words))
        )

    def _several(self, factory: HtmlFactory, min_count: int, max_count: int) -> str:
        return "".join(factory() for _ in range(self.randint(min_count, max_count)))

    def _some(self, probs: Mapping[HtmlFactory, float], factor: float = 1) -> str:
        fragments = [
            factory() for factory, prob in probs.items() if self._chance(prob * factor)
        ]
        return "".join(self.sample(fragments, len(fragments)))

    def _chance(self, probability: float) -> bool:
        return self.random() < probability
