"""Parse HTML into a tree of block elements with visible text nodes as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from ledgerflow.llm.webpages.hints import (
    HINT_BITS,
    caption_hints,
    element_hints,
    name_hints,
    tokenize_names,
)

TEXT = "#text"

# In training pages, this attribute is "1" on the main content and "0" on boilerplate within it.
LABEL_ATTRIBUTE = "data-main"

# Maximum number of text nodes in a container that can take on a caption or form field's hint.
_BOX_RUNS = 3

_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Groups of HTML elements.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section
    summary table td th tr ul
""".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset("""
    audio button canvas iframe noframes noscript object script select style svg template textarea
    title video
""".split())
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WRAPPER_TAGS = frozenset("center div table td tr".split())
_SECTION_TAGS = frozenset("article body main section".split())
_TEXT_INPUT_TYPES = frozenset("email password search tel text".split())

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(slots=True)
class Node:
    """A block element, or a text node with a count of its characters that are inside links."""

    tag: str
    parent: int
    hints: int = 0
    is_labelled_main: bool = False
    text: str = ""
    link_chars: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML, however malformed, into nodes in document order. Node 0 is the root."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    builder.close()
    if builder.signs:
        _propagate_hints(
            builder.nodes, _drop_topic_headings(builder.nodes, builder.signs)
        )
    return _collapse_wrappers(builder.nodes)


def _drop_topic_headings(
    nodes: list[Node], pending_hints: dict[int, int]
) -> dict[int, int]:
    """Drop hints of headings followed by an unhinted one of the same level, as they name topics."""

    def group_keys(node: Node) -> tuple[tuple, tuple]:
        parent = nodes[node.parent]
        return (node.tag, node.parent), (
            node.tag,
            parent.tag,
            parent.hints,
            parent.parent,
        )

    headings = (
        i
        for i, node in enumerate(nodes)
        if node.tag in _HEADING_TAGS and i not in pending_hints
    )
    last_heading = {
        key: index for index in headings for key in group_keys(nodes[index])
    }
    return {
        index: hint
        for index, hint in pending_hints.items()
        if all(last_heading.get(key, 0) <= index for key in group_keys(nodes[index]))
    }


def _propagate_hints(nodes: list[Node], pending_hints: dict[int, int]) -> None:
    """Apply each caption or form field hint to its element and the ancestors that start with it.

    Propagation stops at elements that have a content hint or contain the headline. Only comment
    sections have no size limit, and they need no container: the siblings after a comments heading
    are marked as comments too.
    """
    text_counts = [int(node.tag == TEXT) for node in nodes]
    has_headline = [node.tag == "h1" for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        text_counts[nodes[index].parent] += text_counts[index]
        has_headline[nodes[index].parent] |= has_headline[index]
    comments_bit = HINT_BITS["comments"]
    comment_headings = {
        i
        for i in pending_hints
        if pending_hints[i] == comments_bit and nodes[i].tag in _HEADING_TAGS
    }
    for target, hint in pending_hints.items():
        max_text_nodes = text_counts[0] if target in comment_headings else _BOX_RUNS
        while (
            target
            and not has_headline[target]
            and not nodes[target].hints & (HINT_BITS["content"] | hint)
        ):
            if text_counts[target] > max_text_nodes:
                break
            nodes[target].hints |= hint
            target = target - 1 if nodes[target].parent == target - 1 else 0

    comment_parents = set()
    for index, node in enumerate(nodes):
        if has_headline[index]:
            comment_parents.discard(node.parent)
        elif node.parent in comment_parents:
            node.hints |= comments_bit
        elif index in comment_headings:
            comment_parents.add(node.parent)


def _collapse_wrappers(nodes: list[Node]) -> list[Node]:
    """Remove unhinted wrappers around a single element so that nesting does not skew scores."""
    child_counts = Counter(node.parent for node in nodes[1:])
    retained_nodes, new_indices = [], []
    for index, node in enumerate(nodes):
        node.parent = new_indices[node.parent] if index else 0
        is_unhinted_wrapper = node.tag in _WRAPPER_TAGS and not node.hints
        if (
            is_unhinted_wrapper
            and child_counts[index] == 1
            and nodes[index + 1].tag != TEXT
        ):
            new_indices.append(node.parent)
        else:
            new_indices.append(len(retained_nodes))
            retained_nodes.append(node)
    return retained_nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", 0)]
        # Pending hints by node index, for elements that start with a caption or hold a form field.
        self.signs: dict[int, int] = {}
        # Stack of open elements: (tag, index of the node that receives its text, is hidden).
        self._open = [("body", 0, False)]
        self._open_count: Counter[str] = Counter()
        self._run: list[str] = []
        self._run_link_chars = 0
        # Elements whose id may be a heading slug: node index -> (id tokens, hints without the id).
        self._anchors: dict[int, tuple[list[str], int]] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        is_named_anchor = (
            tag == "a" and "name" in attributes and "href" not in attributes
        )
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS or is_named_anchor:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            elif (
                tag == "input"
                and attributes.get("type") in _TEXT_INPUT_TYPES
                and not self._open[-1][2]
            ):
                self.signs[self._open[-1][1]] = HINT_BITS["form"]
            return
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        non_id_hints = element_hints(tag, attributes)
        hints = non_id_hints | name_hints(attributes.get("id", ""))
        _, index, hidden = self._open[-1]
        hidden = hidden or tag in _IGNORED_TAGS or "hidden" in attributes
        hidden = hidden or bool(_HIDING_STYLE.search(attributes.get("style", "")))
        if not hidden and (
            tag in _BLOCK_TAGS or hints and self._stands_apart(tag, hints)
        ):
            self._end_run()
            label = attributes.get(LABEL_ATTRIBUTE)
            is_main = (
                self.nodes[index].is_labelled_main if label is None else label == "1"
            )
            self.nodes.append(Node(tag, index, hints, is_main))
            index = len(self.nodes) - 1
            if hints != non_id_hints:
                self._anchors[index] = tokenize_names(attributes["id"]), non_id_hints
        self._open.append((tag, index, hidden))
        self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADING_TAGS and not self._open_count[tag]:
            tag = next(
                (other for other in sorted(_HEADING_TAGS) if self._open_count[other]),
                tag,
            )
        if not self._open_count[tag]:
            if tag in ("p", "br"):
                self.handle_data(" ")
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][1] != self._open[-2][1]:
                self._end_run()
            closed_tag = self._open.pop()[0]
            self._open_count[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._run.append(data)
            self._run_link_chars += len(data.strip()) if self._open_count["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_run()

    def _stands_apart(self, tag: str, hints: int) -> bool:
        """Return whether an inline or custom element should be treated as its own block."""
        if hints & HINT_BITS["advert"]:
            return True
        parent_tag = self.nodes[self._open[-1][1]].tag
        is_between_blocks = parent_tag in _SECTION_TAGS and not (
            self._run and self._run[-1].strip()
        )
        return "-" in tag or (is_between_blocks and hints != HINT_BITS["content"])

    def _end_run(self) -> None:
        """Flush the text buffered since the last block boundary to a text node, unless blank."""
        if text := " ".join("".join(self._run).split()):
            parent = self._open[-1][1]
            is_main = self.nodes[parent].is_labelled_main
            link_chars = self._run_link_chars
            is_caption = (
                parent == len(self.nodes) - 1
                and self.nodes[parent].tag not in _IMPLIED_END_TAGS
            )
            if is_caption and not link_chars and (hint := caption_hints(text)):
                self.signs[parent] = hint
            self.nodes.append(
                Node(TEXT, parent, 0, is_main, text, min(link_chars, len(text)))
            )
            if self.nodes[parent].tag in _HEADING_TAGS:
                self._forget_anchor(parent, tokenize_names(text.lower()))
        self._run, self._run_link_chars = [], 0

    def _forget_anchor(self, heading_index: int, tokens: list[str]) -> None:
        """Drop hints from an id that is a long heading's slug: "the-file-menu" is only a topic."""
        for index in (heading_index, self.nodes[heading_index].parent):
            if (
                len(tokens) > 2
                and index in self._anchors
                and self._anchors[index][0] == tokens
            ):
                self.nodes[index].hints = self._anchors[index][1]

    def _end_implied(self, tag: str) -> None:
        """Close any paragraph, list item or table cell implicitly ended by a new block."""
        while not self._open[-1][2]:
            current_tag = self.nodes[self._open[-1][1]].tag
            if current_tag != "p" and current_tag not in _IMPLIED_END_TAGS.get(tag, ()):
                return
            self.handle_endtag(current_tag)
