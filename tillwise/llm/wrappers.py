"""Wrapper induction: infer union-free regular expressions over page tokens by alignment.

Based on Crescenzi, Mecca and Merialdo (VLDB 2001). Each page starts as the most specific expression
that matches it. Aligning two expressions gives one that generalises both: text becomes a slot, and
unmatched elements become a repeated group if they repeat their neighbours, or optional otherwise.

Elements that are unmatched at several positions, such as the blocks of an article, have no fixed
position. They become a *mix*, ``(a? b? c?)+``, which matches them in any order. A wrapper therefore
contains each kind of element a bounded number of times, regardless of the number of pages aligned.

Page nesting can exceed Python's recursion limit, so recursive steps are generators that yield their
calls to `_run_trampoline`.
"""

from __future__ import annotations

import heapq
import json
from collections import Counter
from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from difflib import Match, SequenceMatcher
from itertools import groupby
from operator import add, attrgetter
from typing import Any, NamedTuple, TypeVar

from tillwise.llm.host_habits import HostProfile, hash_text
from tillwise.llm.html_tree import LINK, TEXT, Node

GROUP, MIX = "#group", "#mix"

# Adjacent siblings with these labels form a list in any template, so merge them before alignment.
_REPEATABLE_LABELS = frozenset({TEXT, LINK, "p", "li", "tr", "section"})

_Result = TypeVar("_Result")
_Step = Generator[Generator, Any, _Result]


class Slot(NamedTuple):
    """Statistics for one text position, including the number of ``pages`` and ``values`` observed.

    ``stock`` maps the digest of each host boilerplate text seen here to its page count and length.
    ``chars`` is the total length of all other texts.
    """

    pages: int
    values: int
    chars: int
    stock: Mapping[str, Sequence[int]]


class Term(NamedTuple):
    """An element, `GROUP` or `MIX` with a ``body``, or a leaf holding a page's text ``runs``."""

    label: str
    body: tuple[Term, ...] = ()
    repeated: bool = False
    optional: bool = False
    slot: Slot | None = None
    runs: tuple[Node, ...] = ()

    @property
    def opening(self) -> str:
        """The tokens up to the first text, used as the key for matching equivalent terms."""
        if self.label == GROUP:
            return f"({', '.join(_get_openings(self.body))})"
        term, opening = self, self.label
        while term.body and term.label != MIX:
            term = term.body[0]
            opening += "" if term.label == GROUP else f" {term.label}"
        return opening

    @property
    def members(self) -> tuple[Term, ...]:
        """The body of a group or mix, or just the term itself for any other label."""
        return self.body if self.label in (GROUP, MIX) else (self,)

    def terms(self) -> Iterator[Term]:
        """Yield this term and all of its descendants."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack.extend(term.body)

    def __str__(self) -> str:
        tokens: list[str] = []
        stack: list[Term | str] = [self]
        while stack:
            if isinstance(term := stack.pop(), str):
                tokens.append(term)
                continue
            name = "" if term.label in (GROUP, MIX) else term.label
            quantifier = ("", "?", "+", "*")[term.optional + 2 * term.repeated]
            tokens.append(name + ("(" if term.body else quantifier))
            for index, child in enumerate(reversed(term.body)):
                stack += " " if index else f"){quantifier}", child
        return "".join(tokens)


def build_page_expression(
    page: Node, profile: HostProfile = HostProfile(), as_evidence: bool = True
) -> Term:
    """Build a page's expression, with slot statistics if ``as_evidence`` and text runs otherwise."""
    return _run_trampoline(_build_expression(page, profile, as_evidence))


def align(one: Term, other: Term) -> Term:
    """Align two expressions with the same label into one that generalises both."""
    return _run_trampoline(_align_terms(one, other, False))


def to_json(wrapper: Term) -> str:
    """Serialise a wrapper as a flat JSON list of its terms, each with its number of children."""
    records = [
        (t.label, len(t.body), t.repeated, t.optional, t.slot) for t in wrapper.terms()
    ]
    return json.dumps(records, separators=(",", ":"))


def from_json(payload: str, slot_factory: Callable[[list], Slot] = Slot._make) -> Term:
    """Deserialise a wrapper produced by `to_json`."""
    stack: list[Term] = []
    for label, num_children, repeated, optional, slot in reversed(json.loads(payload)):
        body_slice = slice(len(stack) - num_children, None)
        term = Term(
            label,
            tuple(stack[body_slice]),
            repeated,
            optional,
            slot and slot_factory(slot),
        )
        stack[body_slice] = [term]
    return stack[0]


def _run_trampoline(step: _Step[_Result]) -> _Result:
    """Run a generator on an explicit stack, sending it the result of each generator it yields."""
    stack, result = [step], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _build_expression(
    node: Node, profile: HostProfile, as_evidence: bool
) -> _Step[Term]:
    terms = []
    for child in node.children:
        if not child.text:
            term = yield _build_expression(child, profile, as_evidence)
        elif as_evidence:
            term = Term(child.tag, slot=_build_slot(child, profile))
        else:
            term = Term(child.tag, runs=(child,))
        terms.append((child.tag in _REPEATABLE_LABELS, term))
    if len(terms) == 1:
        return Term(profile.label_of(node), (term,))
    body: list[Term] = []
    for repeat_key, group in groupby(
        terms, lambda entry: entry[0] and entry[1].opening
    ):
        siblings = [term for _, term in group]
        body += (
            [(yield _build_repetition(siblings))]
            if repeat_key and len(siblings) > 1
            else siblings
        )
    return Term(profile.label_of(node), tuple(body))


def _build_slot(text_run: Node, profile: HostProfile) -> Slot:
    if (digest := text_run.digest or hash_text(text_run.text)) in profile.stock:
        return Slot(1, 1, 0, {digest: (1, len(text_run.text))})
    return Slot(1, 1, len(text_run.text), {})


def _align_terms(one: Term, other: Term, same_pages: bool) -> _Step[Term]:
    if one.label == MIX:
        body = yield _align_mixes(one.body, other.body, same_pages)
    elif _labels(one.body) == _labels(other.body):
        body = []
        for left, right in zip(one.body, other.body):
            if left.body or right.body:
                body.append((yield _align_terms(left, right, same_pages)))
            else:
                body.append(_combine_terms(left, right, (), same_pages))
    else:
        body = yield _align_bodies(one.body, other.body, same_pages)
    return _combine_terms(one, other, body, same_pages)


def _combine_terms(
    one: Term, other: Term, body: Sequence[Term], same_pages: bool
) -> Term:
    return Term(
        one.label,
        tuple(body),
        one.repeated or other.repeated,
        one.optional or other.optional,
        _combine_slots(one.slot, other.slot, same_pages),
        one.runs + other.runs,
    )


def _combine_slots(
    one: Slot | None, other: Slot | None, same_pages: bool
) -> Slot | None:
    if one is None or other is None:
        return one or other
    merge_page_counts = max if same_pages else add
    boilerplate = one.stock or other.stock
    if one.stock and other.stock:
        boilerplate = {**one.stock, **other.stock}
        for digest in one.stock.keys() & other.stock.keys():
            (page_count, length), (other_page_count, _) = (
                one.stock[digest],
                other.stock[digest],
            )
            boilerplate[digest] = (
                merge_page_counts(page_count, other_page_count),
                length,
            )
    totals = one.values + other.values, one.chars + other.chars
    return Slot(merge_page_counts(one.pages, other.pages), *totals, boilerplate)


def _merge_copies(copies: Sequence[Term]) -> _Step[Term]:
    """Merge matching terms from the same pages. Divide and conquer keeps long lists cheap."""
    if len(copies) > 2:
        mid = len(copies) // 2
        copies = [
            (yield _merge_copies(copies[:mid])),
            (yield _merge_copies(copies[mid:])),
        ]
    return (yield _align_terms(*copies, True)) if len(copies) == 2 else copies[0]


def _build_repetition(copies: Sequence[Term]) -> _Step[Term]:
    term = yield _merge_copies(copies)
    return term._replace(repeated=True, optional=all(copy.optional for copy in copies))


def _build_mix(terms: Sequence[Term]) -> _Step[Term]:
    """Build a mix with one merged member per distinct opening, sorted by opening."""
    members_by_opening: dict[str, list[Term]] = {}
    for term in terms:
        for member in term.members:
            members_by_opening.setdefault(member.opening, []).append(member)
    body = []
    for opening in sorted(members_by_opening):
        body.append(
            (yield _merge_copies(members_by_opening[opening]))._replace(
                repeated=False, optional=True
            )
        )
    return Term(MIX, tuple(body), repeated=True)


def _get_openings(terms: Sequence[Term]) -> list[str]:
    return [term.opening for term in terms]


def _labels(terms: Sequence[Term]) -> list[str]:
    """Return each term's label, identifying a group by the openings of all its members."""
    return [term.opening if term.label == GROUP else term.label for term in terms]


def _align_bodies(
    left: Sequence[Term], right: Sequence[Term], same_pages: bool
) -> _Step[list[Term]]:
    left, right = (yield _group_known_patterns(left, right)), (
        yield _group_known_patterns(right, left)
    )
    merged: list[tuple[Term, bool]] = []
    next_left = next_right = 0
    for left_index, right_index in [
        *_match_positions(left, right),
        (len(left), len(right)),
    ]:
        # No page defines the relative order of the two sides' unmatched terms. Merging by label
        # orders alternative layouts consistently across wrappers, so they match in later alignments
        # instead of accumulating.
        unmatched = left[next_left:left_index], right[next_right:right_index]
        merged += (
            (term, True) for term in heapq.merge(*unmatched, key=attrgetter("label"))
        )
        if left_index < len(left):
            merged.append(
                (
                    (
                        yield _align_terms(
                            left[left_index], right[right_index], same_pages
                        )
                    ),
                    False,
                )
            )
        next_left = left_index + 1
        next_right = right_index + 1
    return (yield _consolidate_mix((yield _resolve_mismatches(merged))))


def _align_mixes(
    left: Sequence[Term], right: Sequence[Term], same_pages: bool
) -> _Step[tuple]:
    merged = list(left)
    unmatched = dict(enumerate(right))
    for left_index, right_index in _match_positions(left, right):
        merged[left_index] = yield _align_terms(
            left[left_index], unmatched.pop(right_index), same_pages
        )
    return (yield _build_mix([*merged, *unmatched.values()])).body


class _Matcher(SequenceMatcher):
    """A sequence matcher that handles frequently repeated names efficiently.

    For sequences of 200 or more names, the base class either skips frequent names or compares every
    pair of them. Encoding each name as one character lets substring search find the longest match.
    """

    def __init__(self, left: Sequence[str], right: Sequence[str]) -> None:
        char_by_name = {
            name: chr(code) for code, name in enumerate({*left} & {*right}, 2)
        }
        left_encoded = "".join(char_by_name.get(name, "\0") for name in left)
        right_encoded = "".join(char_by_name.get(name, "\1") for name in right)
        super().__init__(None, left_encoded, right_encoded, autojunk=False)

    def find_longest_match(self, alo: int, ahi: int, blo: int, bhi: int) -> Match:
        best, i = Match(alo, blo, 0), alo
        while i + (size := best.size + 1) <= ahi:
            if (j := self.b.find(self.a[i : i + size], blo, bhi)) < 0:
                i += 1
                continue
            while (
                i + size < ahi
                and j + size < bhi
                and self.a[i + size] == self.b[j + size]
            ):
                size += 1
            best = Match(i, j, size)
        return best


def _match_positions(
    left: Sequence[Term], right: Sequence[Term]
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of terms matched by opening, falling back to labels between those matches."""
    opcodes = _Matcher(_get_openings(left), _get_openings(right)).get_opcodes()
    for operation, left_start, left_end, right_start, right_end in opcodes:
        if operation == "equal":
            yield from zip(range(left_start, left_end), range(right_start, right_end))
        elif operation == "replace":
            unmatched = left[left_start:left_end], right[right_start:right_end]
            for i, j, size in _Matcher(*map(_labels, unmatched)).get_matching_blocks():
                yield from (
                    (left_start + i + offset, right_start + j + offset)
                    for offset in range(size)
                )


def _group_known_patterns(
    terms: Sequence[Term], known_terms: Sequence[Term]
) -> _Step[list[Term]]:
    """Group the spans of ``terms`` that match an existing mix or group in ``known_terms``."""
    if mix := next((term for term in known_terms if term.label == MIX), None):
        mix_openings = set(_get_openings(mix.body))
        mix_labels = {MIX, *{*_labels(mix.body)} - {*_labels(known_terms)}}
        mix_indices = [
            index
            for index, term in enumerate(terms)
            if any(
                member.label in mix_labels or member.opening in mix_openings
                for member in (term, *term.members)
            )
        ]
        terms = yield _collapse_range_to_mix(terms, mix_indices)

    group_patterns = {
        tuple(_get_openings(term.body)) for term in known_terms if term.label == GROUP
    }
    sizes = sorted({len(pattern) for pattern in group_patterns}, reverse=True)
    openings, result, index = tuple(_get_openings(terms)), [], 0
    while index < len(terms):
        size = next(
            (
                size
                for size in sizes
                if openings[index : index + size] in group_patterns
            ),
            0,
        )
        result.append(
            Term(GROUP, tuple(terms[index : index + size])) if size else terms[index]
        )
        index += size or 1
    return result


def _collapse_range_to_mix(
    terms: Sequence[Term], indices: Sequence[int]
) -> _Step[list[Term]]:
    """Replace the terms from the first through the last of ``indices`` with a single mix."""
    if not indices:
        return list(terms)
    start, end = indices[0], indices[-1] + 1
    return [*terms[:start], (yield _build_mix(terms[start:end])), *terms[end:]]


def _consolidate_mix(terms: Sequence[Term]) -> _Step[list[Term]]:
    """Merge elements that are optional or grouped at several positions into the body's single mix."""
    candidates = {
        index: set(_get_openings(term.members))
        for index, term in enumerate(terms)
        if term.optional or term.label in (GROUP, MIX)
    }
    counts = Counter(
        opening for openings in candidates.values() for opening in openings
    )
    recurring = {
        index
        for index, openings in candidates.items()
        if any(counts[opening] > 1 for opening in openings)
    }
    mix_indices = {
        index for index in candidates if recurring and terms[index].label == MIX
    }
    return (yield _collapse_range_to_mix(terms, sorted(recurring | mix_indices)))


def _resolve_mismatches(merged: Sequence[tuple[Term, bool]]) -> _Step[list[Term]]:
    """Merge unmatched terms into repetitions with matching neighbours, or mark them optional."""
    terms = [
        term._replace(optional=True) if is_unmatched else term
        for term, is_unmatched in merged
    ]
    openings = _get_openings(terms)
    resolved = []
    resolved_end = 0
    for index, (_, is_unmatched) in enumerate(merged):
        if (
            is_unmatched
            and index >= resolved_end
            and (period := _find_repeat_period(openings, merged, index, resolved_end))
        ):
            start, end = _find_repeat_bounds(openings, index, period, resolved_end)
            records = (
                terms[offset : offset + period] for offset in range(start, end, period)
            )
            repetition = yield _build_repetition(
                [_build_record(record) for record in records]
            )
            resolved += [*terms[resolved_end:start], repetition]
            resolved_end = end
    return resolved + terms[resolved_end:]


def _build_record(terms: Sequence[Term]) -> Term:
    """Wrap multiple terms in a group, which is optional as a whole only if every term is optional."""
    if len(terms) == 1:
        return terms[0]
    if all(term.optional for term in terms):
        return Term(
            GROUP, tuple(term._replace(optional=False) for term in terms), optional=True
        )
    return Term(GROUP, tuple(terms))


def _find_repeat_period(
    openings: list[str],
    merged: Sequence[tuple[Term, bool]],
    index: int,
    resolved_end: int,
) -> int:
    """Return the length of the shortest unmatched span at ``index`` that repeats an adjacent span.

    Returns 0 if there is no such span.
    """

    def matches_at(other: int) -> bool:
        in_range = resolved_end <= other <= len(openings) - period
        return in_range and all(
            openings[index + offset] == openings[other + offset]
            for offset in range(period)
        )

    for period in range(1, len(merged) - index + 1):
        term, is_unmatched = merged[index + period - 1]
        is_group_or_mix = term.label in (GROUP, MIX)
        if is_unmatched and (period == 1 or not is_group_or_mix):
            if matches_at(index - period) or matches_at(index + period):
                return period
        if is_group_or_mix or not is_unmatched:
            break
    return 0


def _find_repeat_bounds(
    openings: list[str], index: int, period: int, resolved_end: int
) -> tuple[int, int]:
    """Return the half-open range of complete repeated records of length ``period`` around ``index``."""
    start, end = index, index + period
    while start > resolved_end and openings[start - 1] == openings[start - 1 + period]:
        start -= 1
    while end < len(openings) and openings[end] == openings[end - period]:
        end += 1
    return start, end - (end - start) % period
