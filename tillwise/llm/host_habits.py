"""Per-host profiles of recurring template element names and boilerplate texts.

Both are counted exactly over all pages before alignment. Names found on only a page or two, such as
section ids, therefore never reach the wrapper, and slots count only texts shared by many pages.
Requiring a minimum fraction of pages bounds the profile size relative to the average page size.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from typing import NamedTuple

from tillwise.llm.furniture import FURNITURE
from tillwise.llm.html_tree import LINK, TEXT, Node


class HostProfile(NamedTuple):
    """A host's recurring ``names`` with page counts, and boilerplate text digests (``stock``)."""

    names: Mapping[str, int] = {}
    stock: frozenset[str] = frozenset()

    @classmethod
    def from_json(cls, json_str: str | None) -> HostProfile:
        fields = json.loads(json_str or "{}")
        return cls(fields.get("names", {}), frozenset(fields.get("stock", ())))

    def label_of(self, element: Node) -> str:
        """Build an element's label from its tag, most frequent name and boilerplate mark."""
        top_name = max(
            filter(self.names.get, element.names), key=self.names.get, default=None
        )
        return (
            f"{element.tag}.{top_name}{element.mark}"
            if top_name
            else element.tag + element.mark
        )


class PageFeatures(NamedTuple):
    """A page's distinct element names, text digests and ``outline`` (block structure without text).

    ``story`` is a content hash shared by duplicates of the same article.
    """

    story: str
    names: list[str]
    texts: list[str]
    outline: str


def hash_text(text: str) -> str:
    """Return a 16-character hex digest of the text."""
    return hashlib.blake2b(text.encode(), digest_size=8).hexdigest()


def traits_of(page: Node) -> PageFeatures:
    """Extract the page features used to learn a `HostProfile` and wrappers."""
    names = set()
    digests = set()
    content_digests = []
    outline = []
    boilerplate_nodes = set()
    for parent, node in page.below():
        if node.text:
            digests.add(digest := hash_text(node.text))
            outline.append((node.tag, len(node.text), digest))
            if node.tag == TEXT and parent not in boilerplate_nodes:
                content_digests.append(digest)
        else:
            names.update(node.names)
            outline.append((node.tag, len(node.children), node.mark, *node.names))
            if node.mark == FURNITURE or parent in boilerplate_nodes:
                boilerplate_nodes.add(node)
    outline_json = json.dumps(outline, separators=(",", ":"))
    return PageFeatures(
        hash_text("".join(content_digests or sorted(digests))),
        list(names),
        list(digests),
        outline_json,
    )


def page_from_outline(outline: str) -> Node:
    """Rebuild a page tree from its outline, using spaces as placeholder text."""
    stack: list[Node] = []
    for tag, size, digest_or_mark, *names in reversed(json.loads(outline)):
        if tag in (TEXT, LINK):
            stack.append(Node(tag, text=" " * size, digest=digest_or_mark))
        else:
            stack[-size:] = [
                Node(
                    tag, tuple(names), digest_or_mark, children=stack[: -size - 1 : -1]
                )
            ]
    return Node("", children=stack[::-1])
