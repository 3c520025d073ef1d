"""Extract the main text of web pages using per-host wrapper induction.

A wrapper records which text nodes are fixed across most pages and the average amount of prose in each slot. The
article is the element where the variable prose is concentrated, so a page with a short article and a long
sidebar is extracted the same way as the other pages of its host.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypsomap.llm import wrappers
from hypsomap.llm.batches import slice_batches_by_size
from hypsomap.llm.markup import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    MAIN,
    SUSPECT,
    parse_page,
)
from hypsomap.llm.wrappers import GROUP, LINK, Term, tag_of
from hypsomap.operators.skew import Lookup
from hypsomap.runtime.storage import checkpoint_and_aggregate
from hypsomap.runtime.tasks import (
    Record,
    map_batches,
    map_groups,
    map_partitions,
    derive_schema,
)

_HOST_BATCH_SIZE = 256
_TASKS_PER_MERGE = 256

# Tags for article content, as opposed to containers that may wrap an article.
_PROSE_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "figure",
    "th",
    "caption",
}

# An element is treated as the article container if it has this share of the total weight of itself and its
# siblings, and its sibling paragraphs have negligible weight.
_DOMINANT_SHARE = 0.6
_NEGLIGIBLE_SHARE = 0.05

# Weight per character of prose in fixed text, in repeated records such as reader comments,
# and in elements marked up as the article or main content.
_FIXED_WEIGHT = 0.02
_RECORD_WEIGHT = 0.2
_ROLE_WEIGHTS = {ARTICLE: 8, MAIN: 3}


def infer_wrappers(pages: DataFrame, max_terms: int = 2000) -> DataFrame:
    """Return one row per host with multiple pages: ``host``, ``n_pages``, ``wrapper`` and a readable ``expression``.

    ``pages`` must have ``url`` and ``html``. Each page is aligned with its host's wrapper in the task that reads it.
    The partial wrappers are then merged by tree aggregation, so pages are never shuffled and group size does not
    grow with the size of a host. Each wrapper is pruned to at most its ``max_terms`` most frequent terms.
    """

    def merge_wrappers(wrapper: Term | None, other: Term) -> Term:
        return wrappers.prune_wrapper(
            wrappers.generalise(wrapper, other) if wrapper else other, max_terms
        )

    def to_record(host: str, wrapper: Term) -> Record:
        serialised = {
            "wrapper": wrappers.to_json(wrapper),
            "expression": wrappers.describe(wrapper),
        }
        return {"host": host, "n_pages": wrapper.pages, **serialised}

    def align_pages(rows: Iterator[Record]) -> Iterator[Record]:
        wrapper_cache: dict[str, Term] = {}
        for row in rows:
            wrapper_cache[row["host"]] = merge_wrappers(
                wrapper_cache.pop(row["host"], None), parse_page(row["html"]).term
            )
            if len(wrapper_cache) > _HOST_BATCH_SIZE:
                yield to_record(
                    lru_host := next(iter(wrapper_cache)), wrapper_cache.pop(lru_host)
                )
        yield from itertools.starmap(to_record, wrapper_cache.items())

    def align_wrappers(key: Record, group: pa.Table) -> Iterator[Record]:
        partial_wrappers = map(wrappers.from_json, sorted(group["wrapper"].to_pylist()))
        yield {
            **key,
            **to_record(
                key["host"], functools.reduce(merge_wrappers, partial_wrappers)
            ),
        }

    pages_with_host = pages.select(_url_host().alias("host"), "html").filter(
        "host <> '' AND html <> ''"
    )
    task_wrappers = map_partitions(
        pages_with_host,
        align_pages,
        "host string, n_pages long, wrapper string, expression string",
    )
    merged, stats = checkpoint_and_aggregate(
        task_wrappers.withColumn("task", F.spark_partition_id()), last=F.max("task")
    )
    for _ in range(math.ceil(math.log((stats["last"] or 0) + 2, _TASKS_PER_MERGE))):
        bucketed = merged.withColumn(
            "task", F.expr(f"int(task div {_TASKS_PER_MERGE})")
        ).drop("expression")
        merged = map_groups(
            bucketed, ["host", "task"], align_wrappers, derive_schema(merged)
        )
    return merged.filter("n_pages > 1").drop("task")


def extract_articles(
    pages: DataFrame, host_wrappers: DataFrame | None = None, id_column: str = "page_id"
) -> DataFrame:
    """Return one row per row of ``pages``, with its id, its ``url`` and the main ``text`` of its full ``html``.

    Each page is aligned with its host's row in ``host_wrappers``, which is inferred from ``pages`` by default.
    Elements missing from the wrapper are treated as optional, so every page matches. Menus, headers, footers,
    sidebars, notices, adverts, forms and comments are removed. Blocks are joined with newlines in page order, with
    character references decoded and whitespace collapsed to single spaces.

    Null or empty HTML and pages without an article produce empty text. A page with no URL or no host wrapper is
    used as its own wrapper. Ids may be null or duplicated, and extra columns are ignored.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        load_wrapper = functools.lru_cache(_HOST_BATCH_SIZE)(wrappers.from_json)
        for batch in slice_batches_by_size(batches, "html"):
            inputs = zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist())
            yield [
                batch["id"],
                batch["url"],
                [
                    extract_main_text(
                        html or "", wrapper_json and load_wrapper(wrapper_json)
                    )
                    for html, wrapper_json in inputs
                ],
            ]

    host_wrappers = infer_wrappers(pages) if host_wrappers is None else host_wrappers
    pages_with_host = pages.select(
        F.col(id_column).alias("id"), "url", "html", _url_host().alias("host")
    )
    pages_with_wrapper = Lookup.of(
        host_wrappers.select("host", "wrapper"), ["host"]
    ).join(pages_with_host, spread_by="id, url")
    schema = derive_schema(pages_with_host, ["html", "host"], "text string")
    return map_batches(
        pages_with_wrapper.drop("host"), extract_batches, schema
    ).withColumnRenamed("id", id_column)


def extract_main_text(html: str, wrapper: Term | None) -> str:
    """Extract the article text of a single page, using its host's stored wrapper if there is one."""
    page = parse_page(html)
    aligned = wrappers.generalise(wrapper, page.term) if wrapper else page.term
    return "\n".join(
        page.blocks[index]
        for index in sorted(set(_SlotSelector(aligned).article_blocks()))
    )


class _SlotSelector:
    """Selects the article's slots from a wrapper that has been aligned with a page."""

    def __init__(self, root: Term):
        self._root = root
        self._all_prose = _total_prose(root)
        # The wrapper may already include the current page, so three occurrences are needed to guarantee two pages.
        self._pages_to_be_fixed = max(3, min(root.pages, 4))
        # If the host only has duplicates of this page, its template cannot be distinguished from its article.
        if all(map(self._is_fixed, _iter_text_terms(root))):
            self._pages_to_be_fixed = math.inf

    def article_blocks(self) -> Iterator[int]:
        """Yield the block indices of the article body, the last headline before it and any content in between."""
        term, lead_blocks = self._root, []
        while term.role != ARTICLE:
            parts = [part for part in term.parts if part.blocks is not None]
            if (
                index := _find_dominant_part(parts, list(map(self._weight, parts)))
            ) is None:
                break
            lead_blocks = self._opening(term, parts[:index]) or lead_blocks
            term = parts[index]
        if not _contains_tag(term, "h1"):
            yield from lead_blocks
        yield from self._kept(
            term, term, drop_fixed=not all(map(self._is_fixed, _iter_text_terms(term)))
        )

    def _opening(self, parent: Term, preceding_parts: list[Term]) -> list[int]:
        for index, part in reversed(list(enumerate(preceding_parts))):
            if (part.role != HEADER or parent.role == MAIN) and (
                headline := list(self._headline(part))
            ):
                return [
                    *headline,
                    *self._kept(
                        parent._replace(parts=preceding_parts[index + 1 :]),
                        parent,
                        drop_fixed=True,
                    ),
                ]
        return []

    def _is_fixed(self, text: Term) -> bool:
        return (
            text.is_usual and not text.is_slot and text.pages >= self._pages_to_be_fixed
        )

    def _is_furniture(self, term: Term) -> bool:
        if term.role != SUSPECT:
            return term.role in (FURNITURE, HEADER)
        return not (
            _contains_tag(term, "main")
            or (_contains_tag(term, "h1") and 2 * _total_prose(term) > self._all_prose)
        )

    def _weight(self, term: Term) -> float:
        """Return the weighted prose length of a term's subtree, averaged over the pages that contain it."""
        if term.is_text:
            return (
                term.prose / term.pages * (_FIXED_WEIGHT if self._is_fixed(term) else 1)
            )
        if self._is_furniture(term):
            return 0.0
        weight = (
            sum(self._weight(part) * part.pages for part in term.parts) / term.pages
        )
        return weight * (
            _RECORD_WEIGHT if _is_record(term) else _ROLE_WEIGHTS.get(term.role, 1)
        )

    def _headline(self, term: Term) -> Iterator[int]:
        if tag_of(term) == "h1":
            yield from (
                index
                for text in _iter_text_terms(term)
                if not self._is_fixed(text)
                for index in text.blocks
            )
        elif term.role not in (FURNITURE, SUSPECT):
            yield from (index for part in term.parts for index in self._headline(part))

    def _kept(self, term: Term, parent: Term, drop_fixed: bool) -> Iterator[int]:
        """Yield the article's block indices, skipping boilerplate, link lists and fixed text in non-prose elements."""
        for part in term.parts:
            if part.blocks is None:
                continue
            if part.is_text:
                is_menu = part.label == LINK and parent.label not in ("p", "td", "th")
                is_template = (
                    drop_fixed
                    and self._is_fixed(part)
                    and parent.label not in _PROSE_TAGS
                )
                if tag_of(parent) in HEADING_TAGS or not (is_menu or is_template):
                    yield from part.blocks
            elif part.role == HEADER:
                yield from self._headline(part)
            elif not self._is_furniture(part):
                yield from self._kept(
                    part, parent if part.label == GROUP else part, drop_fixed
                )


def _find_dominant_part(parts: list[Term], weights: list[float]) -> int | None:
    """Return the index of the part that contains the article, or ``None`` if no single part does."""
    if not any(weights):
        return None
    index = weights.index(max(weights))
    best = parts[index]
    siblings = [
        (part, weight)
        for part, weight in zip(parts, weights)
        if part is not parts[index]
    ]
    sibling_weight = sum(
        weight
        for part, weight in siblings
        if _is_prose(part) or _is_continuation(best, part)
    )
    is_container = (
        not _is_prose(best) and tag_of(best) != "h1" and not best.usually_repeats
    )
    is_standalone = best.role == ARTICLE or (
        is_container and sibling_weight < _NEGLIGIBLE_SHARE * weights[index]
    )
    return (
        index
        if is_standalone and weights[index] >= _DOMINANT_SHARE * sum(weights)
        else None
    )


def _is_continuation(term: Term, sibling: Term) -> bool:
    """Check whether two elements look like parts of one body. A bare ``div`` or ``td`` is generic, so compare shapes."""
    return (
        term.shape == sibling.shape
        if term.label in ("div", "td")
        else term.label == sibling.label
    )


def _is_prose(term: Term) -> bool:
    return (
        term.is_text
        or term.label == GROUP
        or (tag_of(term) in _PROSE_TAGS and tag_of(term) != "h1")
    )


def _is_record(term: Term) -> bool:
    """Check whether a term is a repeated container with several fields and no heading, such as author and comment."""
    return (
        term.usually_repeats
        and len(term.parts) > 1
        and term.label != GROUP
        and not any(tag_of(part) in ("h1", "h2", "h3") for part in term.parts)
    )


def _iter_text_terms(term: Term) -> Iterator[Term]:
    """Yield the text terms in a subtree that are present on the current page."""
    if term.blocks is not None:
        yield from (
            [term]
            if term.is_text
            else (text for part in term.parts for text in _iter_text_terms(part))
        )


def _total_prose(term: Term) -> int:
    return term.prose + sum(map(_total_prose, term.parts))


def _contains_tag(term: Term, tag: str) -> bool:
    return any(
        tag_of(part) == tag or _contains_tag(part, tag)
        for part in term.parts
        if part.blocks is not None
    )


def _url_host() -> Column:
    return F.lower(
        F.regexp_extract(
            "url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
        )
    )
