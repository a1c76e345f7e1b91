"""Model features for DOM nodes, derived from each node's subtree, hints, depth and siblings."""

from collections.abc import Sequence

import numpy as np

from ledgerflow.llm.webpages.dom import TEXT, Node
from ledgerflow.llm.webpages.hints import HINT_BITS, HINTS

# Tags grouped by structural role. A text node takes the group of its parent element.
_TAG_GROUPS = (
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl li dt dd",
    "table tr td th",
    "blockquote pre",
)
_TAG_TO_GROUP = {
    tag: group for group, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}

_CONTENT = HINT_BITS["content"]
_HEADER = HINT_BITS["header"]


def node_features(pages: Sequence[list[Node]]) -> np.ndarray:
    """Return a feature matrix with one row per node, in order. No row depends on another page."""
    metrics = _NodeMetrics(pages)
    columns = [
        *metrics.markup(),
        *metrics.density(),
        *metrics.place(),
        *metrics.siblings(),
    ]
    return np.column_stack([np.asarray(values, np.float32) for values in columns])


class _Forest:
    """The DOM trees of several pages, stored as flat arrays. A root is its own parent."""

    def __init__(self, pages: Sequence[list[Node]]) -> None:
        self.nodes = [node for page in pages for node in page]
        sizes = [len(page) for page in pages]
        self.position = np.arange(len(self.nodes))
        self.root = np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.parent = self.root + [node.parent for node in self.nodes]
        depths: list[int] = []
        for index, parent in enumerate(self.parent.tolist()):
            depths.append(0 if parent == index else depths[parent] + 1)
        self.depth = np.array(depths)
        by_depth = self.depth.argsort(kind="stable")
        self._levels = np.split(by_depth, np.cumsum(np.bincount(self.depth))[:-1])[1:]

    def sums(self, values: Sequence[float]) -> np.ndarray:
        """Sum the values over each node's subtree."""
        totals = np.array(values, float)
        for level in reversed(self._levels):
            np.add.at(totals, self.parent[level], totals[level])
        return totals

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return the bitwise OR of each node's flags and those of its ancestors."""
        combined = flags.copy()
        for level in self._levels:
            combined[level] |= combined[self.parent[level]]
        return combined


class _NodeMetrics(_Forest):
    """Per-node metrics. *Prose* is non-link text; *plain* is prose under no boilerplate hint."""

    def __init__(self, pages: Sequence[list[Node]]) -> None:
        super().__init__(pages)
        self.is_text = np.array([node.tag == TEXT for node in self.nodes])
        self.is_article = np.array([node.tag == "article" for node in self.nodes])
        self.holder = np.where(self.is_text, self.parent, self.position)
        self.hints = np.array([node.hints for node in self.nodes])
        self.part = np.array([_TAG_TO_GROUP.get(node.tag, -1) for node in self.nodes])[
            self.holder
        ]
        self.is_headline = self.is_text & (self.part == _TAG_TO_GROUP["h1"])

        node_prose = np.array([len(node.text) - node.link_chars for node in self.nodes])
        subtree_prose = self.sums(node_prose)
        self.size = self.sums(np.ones(len(self.nodes)))
        self.chars = self.sums([len(node.text) for node in self.nodes])
        self.headlines = self.sums(self.is_headline)
        self.link_density = _ratio(self.chars - subtree_prose, self.chars)
        self.page_share = _ratio(subtree_prose, subtree_prose[self.root])

        is_heading = np.isin(self.part, (_TAG_TO_GROUP["h1"], _TAG_TO_GROUP["h2"]))
        self.follows_story, self.is_sequel = self._beyond_story(node_prose, is_heading)
        # A hint on the article itself, or on its wrappers, only describes the layout or the topic.
        is_primary = (self.page_share > 0.5) | self.is_article
        is_layout = (self.headlines > 0) & is_primary & ~self.follows_story
        is_layout |= (self.chars == self.chars[self.root]) & (subtree_prose > 0)
        self.clutter = self.inherited(np.where(is_layout, 0, self.hints & ~_CONTENT))
        self.own_plain = node_prose * (self.clutter == 0)
        subtree_plain = self.sums(self.own_plain)
        self.plain_share = _ratio(subtree_plain, subtree_plain[self.root])
        # Exclude headings, as they also introduce comments and lists of links.
        self.body_density = _ratio(self.sums(self.own_plain * ~is_heading), self.chars)

    def markup(self) -> list[np.ndarray]:
        """Return features for each node's tag group, own hints and inherited hints."""
        return [
            self.is_text,
            *(self.part == group for group in range(len(_TAG_GROUPS))),
            *(self.hints[self.holder] >> bit & 1 for bit in range(len(HINTS))),
            self.clutter & _HEADER > 0,
            self.clutter & ~_HEADER > 0,
            self.inherited(self.hints & ~_CONTENT) > 0,
        ]

    def density(self) -> list[np.ndarray]:
        """Return text length and density features for each node's subtree."""
        punctuation = self.sums(
            [node.text.count(".") + node.text.count(",") for node in self.nodes]
        )
        return [
            self.chars,
            self.chars / self.size,
            _ratio(punctuation, self.chars),
            self.sums(self.is_text),
            self.headlines,
            self.link_density,
            self.body_density,
            self.page_share,
            self.plain_share,
        ]

    def place(self) -> list[np.ndarray]:
        """Return features for depth, document order and position relative to each landmark."""
        is_title = self.is_headline & (self.clutter & ~_HEADER == 0)
        cumulative_titles = np.cumsum(is_title) - np.cumsum(is_title)[self.root]
        titles = self.sums(is_title)
        order = (self.position - self.root) / self.size[self.root]
        columns = [
            self.depth,
            order,
            cumulative_titles,
            titles[self.root] - cumulative_titles,
        ]
        columns += [self.is_sequel, self.follows_story & ~self.is_sequel]

        is_candidate = (self.clutter == 0) & (self.plain_share > 0)
        is_content = self.hints & _CONTENT > 0
        # A title with only a tagline or an abstract does not count as the main article.
        has_body = (self.body_density > 0) & (self.plain_share > 0.1)
        is_main_article = self._innermost((titles > 0) & has_body)
        has_most_text = self._innermost(
            (self.plain_share > 0.8) & (self.sums(self.is_text) > 1)
        )
        for is_landmark in (
            self.is_article,
            is_content,
            is_main_article,
            has_most_text,
            self._core(),
        ):
            is_landmark = is_landmark & is_candidate
            has_landmark = self.sums(is_landmark) > 0
            in_landmark = self.inherited(is_landmark)
            columns += [
                in_landmark,
                has_landmark,
                has_landmark[self.root] & ~in_landmark & ~has_landmark,
            ]
        return columns

    def siblings(self) -> list[np.ndarray]:
        """Return sibling comparison features, plus parent and grandparent metrics."""
        parent = self.parent[self.holder]
        sibling_count = np.bincount(
            self.parent, self.position != self.root, len(parent)
        )[parent]
        metrics = self.link_density, self.body_density, self.plain_share, self.headlines
        group_key = parent * (len(_TAG_GROUPS) + 1) + self.part + 1
        return [
            sibling_count,
            _ratio(np.bincount(group_key, ~self.is_text)[group_key], sibling_count),
            (self.holder - parent) / self.size[parent],
            _ratio(self.chars[self.holder] * sibling_count, self.chars[parent]),
            *(
                metric[ancestor]
                for metric in metrics
                for ancestor in (parent, self.parent[parent])
            ),
        ]

    def _beyond_story(
        self, node_prose: np.ndarray, is_heading: np.ndarray
    ) -> list[np.ndarray]:
        """Return masks of the nodes that follow the page's first article and that continue it.

        An article is a content element with a heading and a body, under no other hint. Later
        sibling content elements count as its continuation.
        """
        unhinted = node_prose * (self.inherited(self.hints & ~_CONTENT) == 0)
        has_both = (self.sums(unhinted * is_heading) > 0) & (
            self.sums(unhinted * ~is_heading) > 0
        )
        is_content = self.hints == _CONTENT
        articles = np.flatnonzero(
            self._innermost(has_both & is_content & (self.page_share > 0.03))
        )
        first_by_root = np.full(len(self.nodes), len(self.nodes) - 1)
        np.minimum.at(first_by_root, self.root[articles], articles)
        article = first_by_root[self.root]
        is_after = self.position >= article + self.size[article]
        return [
            is_after,
            self.inherited(
                is_after & is_content & (self.parent == self.parent[article])
            ),
        ]

    def _innermost(self, mask: np.ndarray) -> np.ndarray:
        return mask & (self.sums(mask) == 1)

    def _core(self) -> np.ndarray:
        """Flag the element in each page whose direct paragraphs contain the most plain text."""
        child_counts = np.bincount(self.parent, minlength=len(self.nodes))
        container = np.where(
            child_counts[self.holder] > 1, self.holder, self.parent[self.holder]
        )
        plain_chars = np.bincount(container, self.own_plain, len(self.nodes))
        max_chars = np.zeros(len(self.nodes))
        np.maximum.at(max_chars, self.root, plain_chars)
        return plain_chars == max_chars[self.root]


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
