"""Main text extraction from web pages, using a wrapper inferred for each host from all of its pages.

A wrapper captures what a single page cannot reveal: which text belongs to the template, which slots contain
links, and where the host's variable content usually appears. Each task infers partial wrappers from its own
partition. These are merged in two stages, so pages never need to be shuffled by host.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    get_json_object,
    lower,
    regexp_extract,
    spark_partition_id,
)

from flowsift.llm.corpus import (
    split_batches_by_bytes,
    prepare_for_arrow_tasks,
    sanitize_text,
)
from flowsift.llm.html_tokens import CONTAINERS, HEADINGS, LANDMARKS
from flowsift.llm.wrappers import (
    MAX_LINK_SHARE,
    SLOT,
    WrapperNode,
    parse_page_expression,
    text_key,
    text_length,
)
from flowsift.operators.joins import lookup_join_materialized
from flowsift.sources.tables import stage

HOSTS_PER_BATCH = 256
TASKS_PER_MERGE = 256
# Minimum fraction of its parent's text that a container needs to be the main region, indexed by landmark count.
REGION_SHARES = (0.7, 0.3, 0.0, 0.0)

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:(?=//))?/*(?:[^/?#@]*@)?([^/?#:\s]*)"
_WRAPPER_SCHEMA = "host string, wrapper string"


def _prepare_pages(pages: DataFrame) -> DataFrame:
    host = lower(regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)).alias("host")
    page_id = col("page_id").cast("bigint")
    html = sanitize_text("html").alias("html")
    return prepare_for_arrow_tasks(pages.select(page_id, "url", host, html))


def _iter_host_values(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[str, str]]:
    for batch in split_batches_by_bytes(batches, column):
        yield from zip(
            batch["host"].to_pylist(), batch[column].to_pylist(), strict=True
        )


def _wrappers_to_batches(
    wrappers: Iterable[tuple[str, WrapperNode]],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(
        ((host, wrapper.to_json()) for host, wrapper in wrappers), HOSTS_PER_BATCH
    ):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk, strict=True))), ["host", "wrapper"]
        )


def _generalise_wrapper(
    wrapper: WrapperNode | None, expression: WrapperNode
) -> WrapperNode:
    if wrapper:
        wrapper.absorb(expression)
    (wrapper or expression).prune()
    return wrapper or expression


def _infer_partition_wrappers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, WrapperNode] = {}
    for host, html in _iter_host_values(batches, "html"):
        wrappers[host] = _generalise_wrapper(
            wrappers.get(host), parse_page_expression(html)
        )
        if len(wrappers) >= HOSTS_PER_BATCH:
            yield from _wrappers_to_batches(wrappers.items())
            wrappers.clear()
    yield from _wrappers_to_batches(wrappers.items())


def _merge_sorted_wrappers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_by_host() -> Iterator[tuple[str, WrapperNode]]:
        for host, rows in groupby(_iter_host_values(batches, "wrapper"), itemgetter(0)):
            wrapper = None
            for _, wrapper_json in rows:
                wrapper = _generalise_wrapper(
                    wrapper, WrapperNode.from_json(wrapper_json)
                )
            yield host, wrapper

    return _wrappers_to_batches(merge_by_host())


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a ``wrapper`` for each ``host`` with more than one page, as JSON readable by ``WrapperNode.from_json``."""
    pages_with_host = (
        _prepare_pages(pages).filter(col("host") != "").select("host", "html")
    )
    partial_wrappers = pages_with_host.mapInArrow(
        _infer_partition_wrappers, _WRAPPER_SCHEMA
    )
    wrappers = partial_wrappers.withColumn(
        "branch", floor(spark_partition_id() / TASKS_PER_MERGE)
    )
    for partition_keys in (["host", "branch"], ["host"]):
        sorted_wrappers = wrappers.repartition(*partition_keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = sorted_wrappers.mapInArrow(_merge_sorted_wrappers, _WRAPPER_SCHEMA)
    return wrappers.filter(get_json_object("wrapper", "$.pages") != "1")


class _WrapperMatch:
    """A page node aligned with its host's wrapper, with its text blocks and expected text length (``weight``)."""

    def __init__(
        self, part: WrapperNode, known: WrapperNode, in_heading: bool = False
    ) -> None:
        self.tag = part.tag
        self.children = [
            _WrapperMatch(child, wrapper_child or child, part.tag in HEADINGS)
            for wrapper_child, child in known.align(part)
            if child and not child.is_furniture
        ]
        self.weight = sum(child.weight for child in self.children)
        self._blocks: list[tuple[int, str]] = []
        if part.tag == SLOT and (
            in_heading or known.link_chars <= MAX_LINK_SHARE * known.chars
        ):
            template_keys = known.template_keys
            self._blocks = [
                block
                for block in part.blocks
                if text_key(block[1]) not in template_keys
            ]
            self.weight = (
                max(known.chars / known.pages - sum(map(text_length, template_keys)), 1)
                if self._blocks
                else 0
            )
        self.landmarks = LANDMARKS & {part.tag} if self.weight else frozenset()
        self.landmarks = self.landmarks.union(
            *(child.landmarks for child in self.children)
        )

    def blocks(self) -> Iterator[tuple[int, str]]:
        yield from self._blocks
        for child in self.children:
            yield from child.blocks()

    def main_region(self) -> _WrapperMatch:
        """Descend while one container has enough of the text, stopping at an article or before losing the title."""
        containers = [
            child for child in self.children if child.tag in CONTAINERS and child.weight
        ]
        if self.tag == "article" or not containers:
            return self
        candidate = max(
            containers, key=lambda child: (len(child.landmarks), child.weight)
        )
        loses_title = (
            "h1" in self.landmarks - candidate.landmarks
            and "article" not in candidate.landmarks
        )
        if (
            loses_title
            or candidate.weight < REGION_SHARES[len(candidate.landmarks)] * self.weight
        ):
            return self
        return candidate.main_region()


def extract_page_text(html: str, wrapper: WrapperNode | None = None) -> str:
    """Extract the main text of one page. If no wrapper is given, use the page itself as the wrapper."""
    page = parse_page_expression(html, with_blocks=True)
    return "\n".join(
        text
        for _, text in sorted(
            _WrapperMatch(page, wrapper or page).main_region().blocks()
        )
    )


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    load_wrapper = lru_cache(HOSTS_PER_BATCH)(WrapperNode.from_json)
    for batch in split_batches_by_bytes(batches, "html"):
        rows = zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist(), strict=True)
        texts = pa.array(
            [
                extract_page_text(html, wrapper and load_wrapper(wrapper))
                for html, wrapper in rows
            ],
            pa.string(),
        )
        yield batch.select(["page_id", "url"]).append_column("text", texts)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` per row. ``wrappers`` may be saved ``infer_wrappers`` output.

    The text consists of the main region's blocks in document order, one per line, with character references
    decoded and whitespace collapsed. Pages are never truncated, and malformed markup is repaired. A null or
    empty page produces empty text. A page with no host, or the only page on its host, is used as its own wrapper.
    Duplicate copies of an article do not cause it to be treated as template text. Each input row produces one
    output row, including duplicates and rows with a null id. Other columns are ignored.
    """
    wrappers = (
        stage(infer_wrappers(pages))
        if wrappers is None
        else wrappers.select("host", "wrapper")
    )
    joined = lookup_join_materialized(
        _prepare_pages(pages), wrappers, ["host"], "left", ["page_id", "url"]
    )
    return joined.mapInArrow(
        _extract_text_batches, "page_id bigint, url string, text string"
    )
