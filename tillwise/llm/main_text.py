"""Extract a page's article using the slot statistics of its host's wrapper.

Matching the page against the wrapper assigns each text run to a slot. Text that appears in a slot
on most of its pages is *template*; the rest is page-specific *content*. A slot's weight is its
average content length per page. The article is the element containing most of that weight, so its
position is determined by the wrapper and is the same on all pages of a layout, however short an
individual article is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import takewhile

from tillwise.llm.furniture import SUSPECT, words_of
from tillwise.llm.host_habits import HostProfile, hash_text
from tillwise.llm.html_tree import HEADINGS, LINK, TEXT, Node
from tillwise.llm.wrappers import Slot, Term, align, build_page_expression

TextRun = tuple[Node, Node]

_PARAGRAPH_TAGS = HEADINGS | {"p", "pre", "blockquote"}
_LAYOUT_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_GENERIC_CONTAINER_TAGS = frozenset(
    {"", "article", "center", "div", "form", "main", "section"}
)
_RECORD_TAGS = frozenset({"article", "div", "li"})
_BYLINE_TAGS = frozenset({"address", "div", "li", "p"})
# Keywords in an element's tag, classes or id that indicate an article's title and lead, its body,
# or a comment thread.
_HEADER_WORDS = frozenset(
    "head header heading headline hero hgroup intro lead title".split()
)
_BODY_WORDS = frozenset("article body content entry main story".split())
_THREAD_WORDS = frozenset("discussion feedback reactions responses thread".split())
# Prose shorter than this next to a title is treated as a byline or date, not a post.
_BYLINE_CHARS = 48

# Minimum share of the weight for a landmark (``article`` or ``main``) and for a plain container.
_LANDMARK_SHARE = 0.25
_CONTAINER_SHARE = 0.6
# Probability of recurring on the next page above which a text is template or a definite notice.
_TEMPLATE_PROBABILITY_THRESHOLD = 0.5
_NOTICE_PROBABILITY_THRESHOLD = 0.79


def extract_article_text(
    page: Node, wrapper: Term, profile: HostProfile = HostProfile()
) -> str:
    """Return the article's text blocks joined by line breaks. Prunes ``page`` in place."""
    analysis = _PageAnalysis(
        page, align(wrapper, build_page_expression(page, profile, as_evidence=False))
    )
    analysis.remove_furniture()
    analysis.find_title()
    analysis.remove_comments()
    return "\n".join(run.text for _, run in analysis.runs_of(analysis.article()))


def settled(slot: Sequence) -> Slot:
    """Return the slot with only template texts as recurring, counting the others as content.

    A few recurring texts that rotate in a dedicated slot, such as adverts, all count as template.
    """
    num_pages, num_values, content_chars, recurring_texts = slot
    total_hits = sum(hits for hits, _ in recurring_texts.values())
    template = {}
    is_rotating = (
        num_values == num_pages
        and _laplace_probability(total_hits - len(recurring_texts), num_pages)
        > _NOTICE_PROBABILITY_THRESHOLD
    )
    for digest, (hits, length) in recurring_texts.items():
        if is_rotating or (
            hits > 1
            and _laplace_probability(hits, num_pages) > _TEMPLATE_PROBABILITY_THRESHOLD
        ):
            template[digest] = hits, length
        else:
            content_chars += hits * length
    return Slot(num_pages, num_values, content_chars, template)


def _laplace_probability(hits: int, num_pages: int) -> float:
    """Apply Laplace's rule of succession, so the same thresholds suit hosts of any size."""
    return (hits + 1) / (num_pages + 2)


def _get_element_words(element: Node) -> set[str]:
    return {element.tag}.union(*map(words_of, element.names))


class _PageAnalysis:
    """A page whose text runs are annotated with statistics from the wrapper."""

    def __init__(self, page: Node, aligned_wrapper: Term) -> None:
        self._page = page
        self._parents = {node: parent for parent, node in page.below()}
        self._template: dict[Node, float] = {}
        self._run_weights: dict[Node, float] = {}
        self._slots: dict[Node, Slot] = {}
        self._title: Node | None = None
        self._post: Node | None = None
        for term in aligned_wrapper.terms():
            if term.runs:
                self._read_slot(term)
        self._weigh()

    def _read_slot(self, term: Term) -> None:
        """Classify and weight a term's runs, using only this page if the wrapper has no slot."""
        slot = term.slot or Slot(
            1, len(term.runs), sum(len(run.text) for run in term.runs), {}
        )
        num_pages, num_values, content_chars, template = settled(slot)
        # If a single-valued slot usually holds template text, treat its variants as template too.
        default_hits = (
            sum(hits for hits, _ in template.values()) if num_values == num_pages else 0
        )
        for run in term.runs if template else ():
            if hits := template.get(hash_text(run.text), (default_hits,))[0]:
                self._template[run] = _laplace_probability(hits, num_pages)
        content_runs = [
            run for run in term.runs if run.tag == TEXT and run not in self._template
        ]
        self._run_weights |= {
            run: max(content_chars / num_pages, 1) / len(content_runs)
            for run in content_runs
        }
        self._slots |= dict.fromkeys(term.runs, slot)

    def _weigh(self) -> None:
        """Compute each node's total weight and its prose weight, which excludes headings."""
        self._weights, self._prose = {}, {}
        for node in reversed([self._page, *(node for _, node in self._page.below())]):
            if node.text:
                self._weights[node] = self._prose[node] = self._run_weights.get(node, 0)
            else:
                self._weights[node] = sum(map(self._weights.get, node.children))
                prose_children = () if node.tag in HEADINGS else node.children
                self._prose[node] = sum(map(self._prose.get, prose_children))

    def remove_furniture(self) -> None:
        """Remove elements flagged as boilerplate, except the article, its parts and its ancestors.

        Flagged elements are compared with the prose found outside them, `SUSPECT` ones first.
        """
        accepted, flagged, accepted_prose = [self._page], [], 0.0
        while accepted or flagged:
            while accepted:
                parent = accepted.pop()
                for child in parent.children:
                    if not child.text:
                        (flagged if child.mark else accepted).append(child)
                    elif parent.tag not in HEADINGS:
                        accepted_prose += self._prose[child]
            candidates = {node for node in flagged if node.mark == SUSPECT} or {
                *flagged
            }
            accepted = [
                n
                for n in flagged
                if n in candidates and self._holds_article(n, accepted_prose)
            ]
            flagged = [node for node in flagged if node not in candidates]
            self._remove(candidates - {*accepted})
        self._weigh()

    def _holds_article(self, node: Node, accepted_prose: float) -> bool:
        if node.tag not in _LAYOUT_TAGS or not self._prose[node]:
            return node.tag == "main" or any(node.outermost("main"))
        tags = {node.tag, *(descendant.tag for _, descendant in node.below())}
        if "main" in tags or ("h1" in tags and self._prose[node] > accepted_prose):
            return True
        if node.mark != SUSPECT:
            return "article" in tags and not accepted_prose
        first_child = node.children[0]
        is_section = node.tag == "section" or (
            first_child.tag in HEADINGS and self._weights[first_child]
        )
        has_most_prose = (
            _LANDMARK_SHARE * self._prose[node] > accepted_prose and "p" in tags
        )
        return (
            "article" in tags or has_most_prose or bool(is_section and LINK not in tags)
        )

    def _remove(self, nodes: set[Node]) -> None:
        for parent in {self._parents[node] for node in nodes}:
            parent.children = [child for child in parent.children if child not in nodes]

    def find_title(self) -> None:
        """Find the title (first ``h1`` with content) and the post (its nearest ancestor with prose).

        If the title is template and few of its paragraphs vary, or the landmarks have no content,
        the host mostly serves duplicates. Repetition then does not indicate template, so the
        affected runs are reclassified as content.
        """
        page = self._page
        headings = list(page.outermost("h1"))
        landmarks = [*page.outermost("article")] or [*page.outermost("main")] or [page]
        duplicates = [] if any(map(self._weights.get, landmarks)) else landmarks
        if not any(map(self._weights.get, headings)):
            duplicates += filter(self._is_near_copy, map(self._parents.get, headings))
        for run in (run for element in duplicates for _, run in element.runs()):
            if self._template.pop(run, None) and run.tag == TEXT:
                self._run_weights[run] = len(run.text)
        if duplicates:
            self._weigh()
        self._title = next(filter(self._weights.get, headings), None)
        self._post = next(filter(self._is_post, self._around(self._title)), None)

    def _is_near_copy(self, node: Node) -> bool:
        content_flags = [
            bool(self._weights[child]) for child in node.children if child.tag == "p"
        ]
        return 0 < 2 * sum(content_flags) <= len(content_flags)

    def _around(self, node: Node | None) -> Iterator[Node]:
        """Yield the node and its ancestors, innermost first."""
        while node is not None:
            yield node
            node = self._parents.get(node)

    def _is_post(self, node: Node) -> bool:
        """Return whether an ancestor of the title has enough prose and is not just a header."""
        return (
            self._prose[node] >= _BYLINE_CHARS
            and not _get_element_words(node) & _HEADER_WORDS
        )

    def remove_comments(self) -> None:
        """Remove comment threads: lists of similar records that follow the post."""
        if (post := self._post) is None:
            return
        ancestors = list(self._around(post))
        article_indices = [
            index for index, node in enumerate(ancestors) if node.tag == "article"
        ]
        following_nodes: list[Node] = []
        for node in ancestors[article_indices[0] if article_indices else 0 : -1]:
            siblings = self._parents[node].children
            following_nodes += siblings[siblings.index(node) + 1 :]
        threads = {
            n
            for n in following_nodes
            if self._records_in(n) or self._is_surely_thread(n, False)
        }
        _, *remaining_children = filter(self._prose.get, post.children)
        is_thread = partial(self._is_surely_thread, in_article=bool(article_indices))
        if threads := threads | {*takewhile(is_thread, reversed(remaining_children))}:
            self._remove(threads)
            self._weigh()

    def _is_surely_thread(self, node: Node, in_article: bool) -> bool:
        """Detect threads conservatively, as a post may include steps or end with a discussion."""
        if node.text or node.tag in _PARAGRAPH_TAGS:
            return False
        records = self._records_in(node)
        if _get_element_words(node) & _THREAD_WORDS:
            return bool(records) or not (in_article or self._is_headed(node))
        if records and records[0].tag == "article":
            return True
        return not in_article and all(map(self._is_signed, records or [node]))

    def _records_in(self, node: Node) -> list[Node]:
        """Find two or more same-tag elements without subheadings that hold all the node's prose."""
        containers = [node]
        while (
            len(containers) == 1 and not _get_element_words(containers[0]) & _BODY_WORDS
        ):
            containers = [*filter(self._prose.get, containers[0].children)]
        tags = {container.tag for container in containers}
        if len(containers) < 2 or len(tags) > 1 or not tags <= _RECORD_TAGS:
            return []
        has_subheading = any(
            descendant.tag in ("h2", "h3")
            for element in containers
            for _, descendant in element.below()
        )
        return [] if has_subheading else containers

    def _is_signed(self, record: Node) -> bool:
        """Return whether the record starts with a non-template byline in a repeating slot."""
        content_runs = [
            (parent, run) for parent, run in record.runs() if run not in self._template
        ]
        if (
            len(content_runs) < 2
            or record.tag not in _RECORD_TAGS
            or _get_element_words(record) & _BODY_WORDS
        ):
            return False
        (parent, first_run), longest_run = content_runs[0], max(
            (run for _, run in content_runs), key=lambda r: len(r.text)
        )
        byline_slot = self._slots[first_run]
        if parent.tag not in _BYLINE_TAGS or byline_slot is self._slots[longest_run]:
            return False
        return (
            byline_slot.values > byline_slot.pages
            and len(first_run.text) < _BYLINE_CHARS
        )

    def article(self) -> Node:
        """Return the article element.

        Descends from a landmark or the root until paragraphs begin or no child dominates by weight.
        """
        node, weights, title_path = (
            self._page,
            self._weights,
            {*self._around(self._title)},
        )
        for tag in ("main", "article"):
            landmarks = [*filter(weights.get, node.outermost(tag))]
            best = max(
                landmarks,
                key=lambda landmark: (landmark in title_path, weights[landmark]),
                default=node,
            )
            if best in title_path or weights[best] >= _LANDMARK_SHARE * weights[node]:
                node = best
        while node.tag != "article" and weights[node]:
            heaviest_child = max(node.children, key=weights.get)
            title_container = next(
                (child for child in node.children if child in title_path),
                heaviest_child,
            )
            is_dominant = weights[heaviest_child] >= _CONTAINER_SHARE * weights[node]
            if self._is_whole_article(title_container):
                node = title_container
            elif heaviest_child.tag not in _LAYOUT_TAGS or not is_dominant:
                break
            elif heaviest_child not in title_path and self._goes_on_beside(
                heaviest_child
            ):
                break
            else:
                node = heaviest_child
        return node

    def _is_whole_article(self, title_container: Node) -> bool:
        """Return whether the container has repeating paragraphs and only standalone boxes follow."""

        def has_repeating_slot(node: Node) -> bool:
            content_runs = (
                run
                for parent, run in node.runs()
                if self._prose[parent] and self._prose[run]
            )
            return any(
                self._slots[run].values > self._slots[run].pages for run in content_runs
            )

        def is_standalone_box(node: Node) -> bool:
            is_continuation = (
                self._are_twins(title_container, node)
                or _get_element_words(node) & _BODY_WORDS
            )
            return (
                node.tag in _LAYOUT_TAGS
                and not is_continuation
                and not has_repeating_slot(node)
            )

        if title_container is not self._post or not has_repeating_slot(title_container):
            return False
        siblings = self._parents[title_container].children
        return all(
            map(
                is_standalone_box,
                filter(
                    self._weights.get, siblings[siblings.index(title_container) + 1 :]
                ),
            )
        )

    def _are_twins(self, node: Node, sibling: Node) -> bool:
        is_same_kind = {*node.names} & {*sibling.names} or node.tag in ("section", "tr")
        both_have_headings = all(
            n.children and n.children[0].tag in HEADINGS for n in (node, sibling)
        )
        return node.tag == sibling.tag and bool(
            (is_same_kind or both_have_headings) and self._weights[sibling]
        )

    def _goes_on_beside(self, child: Node) -> bool:
        """Return whether the article continues in paragraphs, similar siblings or unclosed tags."""
        parent = self._parents[child]
        siblings = [
            sibling
            for sibling in parent.children
            if sibling is not child and self._weights[sibling]
        ]
        if any(
            sibling.tag in _PARAGRAPH_TAGS or self._are_twins(child, sibling)
            for sibling in siblings
        ):
            return True
        current = parent
        for _ in range(3):
            has_text = any(run.text and self._weights[run] for run in current.children)
            if (current.tag, current.names) != (
                parent.tag,
                parent.names,
            ) or not has_text:
                return False
            current = current.children[-1]
        return True

    def runs_of(self, article: Node) -> list[TextRun]:
        """Return the article's text runs, prepending its title and lead if they are outside it.

        Headings, cells and list items are kept even if they appear in every article. So are
        paragraphs, except for a few definite notices before or after all of the content.
        """

        def should_include(parent: Node, run: Node) -> bool:
            if run in self._template and parent.tag in _GENERIC_CONTAINER_TAGS:
                return False
            return (
                run.tag == TEXT
                or parent.tag in _PARAGRAPH_TAGS
                or article.tag == "article"
            )

        runs = [entry for entry in article.runs() if should_include(*entry)]
        notices = self._notices(article) if self._template else set()
        if len(notices) > sum(run not in self._template for _, run in runs):
            notices = {
                run
                for run in notices
                if run.tag == LINK or not self._is_beside_own(run)
            }
        return [
            *self._opening(article),
            *(entry for entry in runs if entry[1] not in notices),
        ]

    def _notices(self, article: Node) -> set[Node]:
        """Return the runs of the article's leading and trailing template-only blocks."""
        # A constant ``h1`` outside an ``article`` element is the site name.
        notices = set()
        heading_tags = HEADINGS if article.tag == "article" else HEADINGS - {"h1"}
        for blocks in (article.children, reversed(article.children)):
            for block in blocks:
                runs = [block] if block.text else [run for _, run in block.runs()]
                is_leading_heading = (
                    blocks is article.children and block.tag in heading_tags
                )
                if is_leading_heading or any(
                    self._template.get(r, 0) <= _NOTICE_PROBABILITY_THRESHOLD
                    for r in runs
                ):
                    break
                notices.update(runs)
        return notices

    def _is_beside_own(self, run: Node) -> bool:
        """Return whether the run's slot also holds page-specific content."""
        return self._slots[run].chars > 0

    def _opening(self, article: Node) -> Iterator[TextRun]:
        """Yield content headings and paragraphs from a title outside the article up to its start."""
        title = self._title
        if (
            title is None
            or article in self._around(title)
            or any(article.outermost("h1"))
        ):
            return
        lead_runs: list[TextRun] = []
        for parent, node in self._page.below():
            if node is article:
                break
            is_content = (
                node.text and self._weights[node] and parent.tag in _PARAGRAPH_TAGS
            )
            if is_content and (lead_runs or title in self._around(node)):
                lead_runs.append((parent, node))
        # An ``h1`` seen on only one page, before the article's own heading, may be the site name.
        if lead_runs and (
            self._slots[lead_runs[0][1]].pages > 1 or not self._is_headed(article)
        ):
            yield from lead_runs

    def _is_headed(self, article: Node) -> bool:
        return any(parent.tag in HEADINGS for parent, _ in [*article.runs()][:1])
