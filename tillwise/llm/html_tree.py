"""Parse possibly malformed HTML into a tree of block elements and text runs."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

from tillwise.llm.furniture import FURNITURE, NEUTRAL, classify_element

TEXT, LINK = "#text", "#link"

# HTML tag names, grouped by layout behaviour.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Open elements that each start tag implicitly closes. Other block tags only close a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_CODE_TAGS = ("code", "pre")

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <(?:[!?]|/(?![a-zA-Z]))[^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|hidden|id|role|style", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_END_TAGS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile("&#[0-9]{12,};?")


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a ``text`` run tagged `TEXT` (`LINK` if it is mostly link text).

    ``names`` holds an element's classes and id, and ``mark`` its boilerplate classification from
    `classify_element`. A masked run retains the length and ``digest`` of its original text.
    """

    tag: str
    names: tuple[str, ...] = ()
    mark: str = NEUTRAL
    text: str = ""
    digest: str = ""
    children: list[Node] = field(default_factory=list)

    def below(self, stop_at: str | None = None) -> Iterator[tuple[Node, Node]]:
        """Yield descendants as (parent, node) in document order, not entering ``stop_at`` tags."""
        stack = [(self, iter(self.children))]
        while stack:
            parent, children = stack[-1]
            for child in children:
                yield parent, child
                if child.children and child.tag != stop_at:
                    stack.append((child, iter(child.children)))
                    break
            else:
                stack.pop()

    def outermost(self, tag: str) -> Iterator[Node]:
        """Yield descendants with this tag that are not nested in another match."""
        return (node for _, node in self.below(stop_at=tag) if node.tag == tag)

    def runs(self) -> Iterator[tuple[Node, Node]]:
        """Yield descendant text runs as (parent, run) in document order."""
        return ((parent, node) for parent, node in self.below() if node.text)


def parse_page(page_html: str) -> Node:
    """Parse HTML into a block tree, excluding scripts, styles, controls and hidden elements.

    Inline markup is flattened to text, and ``br`` ends a run. Character references are decoded
    and whitespace is collapsed. Blocks may nest to any depth.
    """
    builder, position = _TreeBuilder(), 0
    while token := _TOKEN.search(page_html, position):
        if token.start() > position:
            builder.add_text(page_html[position : token.start()])
        position = token.end()
        closing_slash, name, attributes = token.groups()
        if not name or (tag := name.lower()) in _DOCUMENT_TAGS:
            continue
        if closing_slash:
            builder.close(tag)
        elif tag not in _RAW_TEXT_TAGS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = _END_TAGS[tag].search(page_html, position)
            position = end_match.start() if end_match else len(page_html)
    builder.add_text(page_html[position:])
    return builder.finish()


class _TreeBuilder:
    """Build the tree using a stack of open elements. Elements with excluded text have no node."""

    def __init__(self) -> None:
        self._root = Node("")
        self._stack: list[tuple[str, Node | None]] = [("", self._root)]
        self._open: dict[str, int] = defaultdict(int)
        self._run: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, raw_text: str) -> None:
        if self._stack[-1][1] is not None:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub("&#0;", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._run.append(text)
            self._link_chars += len(text.strip()) if self._in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            if tag in ("br", "hr"):
                self._end_run()
            return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            if self._run:
                self._end_run()
            while self._stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop()
        elif tag == "a" and "href" in attributes.lower():
            self._in_link = True

        parent = self._stack[-1][1]
        if parent is None or tag in _NON_TEXT_TAGS:
            self._push(tag, None)
        elif is_block or (attributes and _RELEVANT_ATTRIBUTE.search(attributes)):
            node = _create_element(tag, attributes, bool(self._open["article"]))
            if node and node.mark and any(self._open[name] for name in _CODE_TAGS):
                node.mark = NEUTRAL
            if node is None or (node.mark == FURNITURE and not is_block):
                self._push(tag, None)
            elif is_block:
                parent.children.append(node)
                self._push(tag, node)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "a":
            self._in_link = False
        if self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_run()

    def finish(self) -> Node:
        while len(self._stack) > 1:
            self._pop()
        self._end_run()
        return self._root

    def _push(self, tag: str, node: Node | None) -> None:
        self._stack.append((tag, node))
        self._open[tag] += 1

    def _pop(self) -> str:
        if self._run:
            self._end_run()
        tag, node = self._stack.pop()
        self._open[tag] -= 1
        parent = self._stack[-1][1]
        if node is not None and not node.children:
            parent.children.pop()
        return tag

    def _end_run(self) -> None:
        parent = self._stack[-1][1]
        if self._run and parent is not None:
            if text := " ".join("".join(self._run).split()):
                run_tag = LINK if 3 * self._link_chars >= 2 * len(text) else TEXT
                parent.children.append(Node(run_tag, text=text))
            self._run, self._link_chars = [], 0


def _create_element(tag: str, attributes: str, in_article: bool) -> Node | None:
    """Create the node for a start tag, or return None if the element is hidden."""
    if not attributes:
        return Node(tag, mark=classify_element(tag, "", "", in_article))
    attr_values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in attr_values or _HIDDEN_STYLE.search(attr_values.get("style", "")):
        return None
    classes = attr_values.get("class", "")
    role = attr_values.get("role", "")
    element_id = "" if tag in HEADINGS else attr_values.get("id", "")
    classification = classify_element(
        tag, f"{classes} {role}", element_id, in_article or tag in HEADINGS
    )
    names = tuple(f"{classes} {element_id}".split())
    return Node(role if role in ("article", "main") else tag, names, classification)
