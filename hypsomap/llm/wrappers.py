"""Wrapper induction: infer union-free regular expressions over a site's tags and text (Crescenzi et al., 2001).

The first page serves as the initial wrapper. Aligning the wrapper with another page generalises it at each
mismatch: differing text becomes a slot, runs of similar terms become a repeated group, and terms found on only one
side become optional. The expressions have no alternation, so alignment needs no backtracking.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from difflib import SequenceMatcher
from operator import attrgetter
from typing import NamedTuple

TEXT, LINK, GROUP = "#text", "#link", "()"

_MAX_GROUP_WIDTH = 4

_label = attrgetter("label")
_shape = attrgetter("shape")


class Term(NamedTuple):
    """A wrapper node: a text node, an element containing ``parts``, or a group of parts that repeat together.

    ``shape`` is the term's token signature up to its first text node, used to tell repeats from similar terms.
    ``pages`` counts the pages containing the term, and ``repeating`` the pages where it repeats consecutively.
    ``prose`` counts a text node's non-link characters across those pages.
    ``content`` is the checksum of the majority text, if there is one, and ``lead`` is its margin in a streaming
    majority vote. ``is_usual`` indicates whether the current page has that same text.
    ``blocks`` is None if the current page lacks the term; for a text node it holds that page's block indices.
    """

    label: str
    shape: str
    role: str | None = None
    parts: tuple["Term", ...] = ()
    optional: bool = False
    repeating: int = 0
    pages: int = 1
    prose: int = 0
    content: int = 0
    lead: int = 1
    is_usual: bool = False
    blocks: tuple[int, ...] | None = ()

    @property
    def is_text(self) -> bool:
        return self.label in (TEXT, LINK)

    @property
    def usually_repeats(self) -> bool:
        return 2 * self.repeating > self.pages

    @property
    def is_slot(self) -> bool:
        """Whether the text varies between pages rather than being part of the template."""
        return self.pages == 1 or 2 * self.lead <= self.pages


def build_element_term(label: str, role: str | None, children: Sequence[Term]) -> Term:
    """Build the term for an element of a single page, collapsing repeated children."""
    parts = _fold_repeats(children) if len(children) > 1 else tuple(children)
    return Term(
        label, f"{label}>{children[0].shape}" if children else label, role, parts
    )


def generalise(wrapper: Term, page: Term) -> Term:
    """Return the most specific wrapper found that covers both ``wrapper`` and ``page``, which may be a wrapper too."""
    return _merged(wrapper, page, same_page=False)


def prune_wrapper(wrapper: Term, max_terms: int) -> Term:
    """Drop the rarest terms until at most ``max_terms`` remain. Aligning a page with a dropped term restores it."""

    def count_terms(term: Term) -> int:
        return 1 + sum(map(count_terms, term.parts))

    def drop_rare(term: Term, min_pages: int) -> Term:
        return term._replace(
            parts=tuple(
                drop_rare(part, min_pages)
                for part in term.parts
                if part.pages >= min_pages
            )
        )

    min_pages = 2
    while count_terms(wrapper) > max_terms:
        wrapper, min_pages = drop_rare(wrapper, min_pages), 2 * min_pages
    return wrapper


def describe(term: Term) -> str:
    """Format a term as a readable expression, e.g. ``<ul>(<li>#link</li>)+</ul>``. Template text is ``#fixed``."""
    inner = "".join(map(describe, term.parts))
    if term.is_text:
        inner = term.label if term.is_slot else "#fixed"
    elif term.label != GROUP:
        inner = f"<{term.label}>{inner}</{tag_of(term)}>"
    quantifier = (
        ("*" if term.optional else "+")
        if term.repeating
        else ("?" if term.optional else "")
    )
    return f"({inner}){quantifier}" if quantifier else inner


def tag_of(term: Term) -> str:
    return term.label.partition(" ")[0]


def to_json(wrapper: Term) -> str:
    def encode_term(term: Term) -> tuple:
        return term._replace(
            parts=[encode_term(part) for part in term.parts], blocks=None
        )

    return json.dumps(encode_term(wrapper), separators=(",", ":"))


def from_json(text: str) -> Term:
    def decode_term(fields: list) -> Term:
        term = Term(*fields)
        return term._replace(parts=tuple(map(decode_term, term.parts)))

    return decode_term(json.loads(text))


def _fold_repeats(terms: Sequence[Term]) -> tuple[Term, ...]:
    """Collapse consecutive repeats of one term, then of two terms and so on, into a repeated term or group."""
    for width in range(1, _MAX_GROUP_WIDTH + 1):
        shapes = list(map(_shape, terms))
        if len(set(shapes)) > len(shapes) - width:
            break
        folded, start = [], 0
        while start < len(terms):
            end = start + width
            while shapes[end : end + width] == shapes[start : start + width]:
                end += width
            if end == start + width:
                folded.append(terms[start])
                start += 1
                continue
            repeats = [
                _build_group(terms[i : i + width]) for i in range(start, end, width)
            ]
            folded.append(_merge_repeats(repeats)._replace(repeating=1))
            start = end
        terms = folded
    return tuple(terms)


def _build_group(terms: Sequence[Term]) -> Term:
    if len(terms) == 1:
        return terms[0]
    blocks = None if all(term.blocks is None for term in terms) else ()
    shape = f"({','.join(map(_shape, terms))})"
    pages = max(term.pages for term in terms)
    return Term(GROUP, shape, parts=tuple(terms), pages=pages, blocks=blocks)


def _merge_repeats(repeats: Sequence[Term]) -> Term:
    """Merge repeats by divide and conquer, which avoids quadratic cost on long runs of paragraphs."""
    if len(repeats) == 1:
        return repeats[0]
    mid = len(repeats) // 2
    return _merged(
        _merge_repeats(repeats[:mid]), _merge_repeats(repeats[mid:]), same_page=True
    )


def _merged(old: Term, new: Term, same_page: bool) -> Term:
    if same_page:
        content, lead = old.content + new.content, 1
    elif old.content == new.content:
        content, lead = old.content, old.lead + new.lead
    else:
        content = (old if old.lead > new.lead else new).content
        lead = abs(old.lead - new.lead)
    return Term(
        old.label,
        old.shape,
        new.role or old.role,
        _align_terms(old.parts, new.parts, same_page),
        old.optional or new.optional,
        (
            max(old.repeating, new.repeating)
            if same_page
            else old.repeating + new.repeating
        ),
        1 if same_page else old.pages + new.pages,
        old.prose + new.prose,
        content,
        lead,
        old.content == new.content,
        old.blocks + new.blocks if same_page else new.blocks,
    )


def _align_terms(
    old: Sequence[Term], new: Sequence[Term], same_page: bool
) -> tuple[Term, ...]:
    if len(old) == len(new) and list(map(_label, old)) == list(map(_label, new)):
        return tuple([_merged(left, right, same_page) for left, right in zip(old, new)])
    return tuple(
        (
            _merged(left, right, same_page)
            if left and right
            else (left or right)._replace(optional=True)
        )
        for left, right in _pair_terms(
            _apply_matching_groups(new, old),
            _apply_matching_groups(old, new),
            _shape,
            _label,
        )
    )


def _apply_matching_groups(
    reference: Sequence[Term], terms: Sequence[Term]
) -> list[Term]:
    """Group each ungrouped sequence in ``terms`` whose labels match a repeated group in ``reference``."""
    terms = list(terms)
    for labels in (
        list(map(_label, term.parts)) for term in reference if term.label == GROUP
    ):
        for start in reversed(range(len(terms))):
            if list(map(_label, terms[start : start + len(labels)])) == labels:
                terms[start : start + len(labels)] = [
                    _build_group(terms[start : start + len(labels)])
                ]
    return terms


def _pair_terms(
    old: list[Term], new: list[Term], *keys: Callable
) -> Iterator[tuple[Term | None, Term | None]]:
    """Pair terms in order by the first key, using later keys for the gaps. Unmatched terms are paired with None."""
    if not (old and new and keys):
        yield from ((term, None) for term in old)
        yield from ((None, term) for term in new)
        return
    matcher = SequenceMatcher(None, list(map(keys[0], old)), list(map(keys[0], new)))
    for opcode, old_start, old_end, new_start, new_end in matcher.get_opcodes():
        segments = old[old_start:old_end], new[new_start:new_end]
        yield from (
            zip(*segments) if opcode == "equal" else _pair_terms(*segments, *keys[1:])
        )
