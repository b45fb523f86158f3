"""Main-text extraction by wrapper induction.

The DOM trees of a few pages per host are merged into a skeleton, and every page is aligned with that skeleton by
simple tree matching, which assigns its blocks to slots that are comparable across the host. Spark then counts the
texts in each slot over all pages. A text that appears in the same slot on nearly all pages is template. Slots with
varying text are content, and the innermost container that holds most of their text is the host's content region.

Menus, adverts and comments also vary between pages, so elements identified as such by tag, class or role are
removed first. The content region takes precedence on every page that has it; article markup can only narrow it.
"""

import json
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlens.functions.literals import decimal_literal
from spendlens.llm.core.staging import StagingArea, keep
from spendlens.llm.core.tasks import Columns, map_slices, map_partitions, slice_batches
from spendlens.llm.dom import MAX_NESTING
from spendlens.llm.page_slots import Page, shape
from spendlens.llm.tree_matching import Tree, merge
from spendlens.operators.frames import first_per_group, summarise
from spendlens.operators.joins import lookup

# Children beyond this limit stay unmatched and are identified by label, which keeps matching linear in page size.
_SKELETON_WIDTH = 32
_HOSTS_PER_BATCH = 1024
# Minimum number of pages that must share a template text. Higher within content, where text may repeat by chance.
_WITNESSES, _WITNESSES_AMID_CONTENT = 2, 4
# A host's wrapper only lists template nodes for slots on at least this fraction of its pages, which bounds its size
# relative to the average page. Template nodes in rarer slots are joined to their pages instead.
_COMMON_SLOT_SHARE = 0.01
_BLOCK_FIELDS = "text: string, slot: bigint, path: array<bigint>, weight: bigint, in_article: boolean, is_title: boolean"


def _build_host_skeletons(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    pages = (
        page
        for batch in slice_batches(batches)
        for page in zip(*batch.to_pydict().values(), strict=True)
    )
    skeletons = (
        (
            host,
            reduce(
                merge,
                (
                    shape(Page(html).root).narrowed(_SKELETON_WIDTH)
                    for _, html in host_pages
                ),
            ),
        )
        for host, host_pages in groupby(pages, itemgetter(0))
    )
    for chunk in batched(skeletons, _HOSTS_PER_BATCH):
        yield {
            "host": [host for host, _ in chunk],
            "skeleton": [json.dumps(tree) for _, tree in chunk],
        }


@lru_cache(maxsize=256)
def _parse_skeleton(text: str) -> Tree:
    return Tree.from_lists(json.loads(text))


def _align(pages: pa.RecordBatch) -> Columns:
    inputs = zip(pages["html"].to_pylist(), pages["skeleton"].to_pylist(), strict=True)
    blocks = [Page(html).slots(_parse_skeleton(skeleton)) for html, skeleton in inputs]
    digests = [
        xxhash.xxh3_64_intdigest("\n".join(block["text"] for block in page).encode())
        >> 1
        for page in blocks
    ]
    return {name: pages[name] for name in ("page_id", "url", "host")} | {
        "digest": digests,
        "blocks": blocks,
    }


def _build_nodes(aligned: DataFrame) -> DataFrame:
    """Return the blocks of deduplicated pages, each with a ``node`` hash of its slot and text."""
    blocks = aligned.selectExpr("host", "digest", "inline(blocks)").selectExpr(
        "*", "xxhash64(slot, text) AS node"
    )
    return blocks.drop("text", "is_title").distinct()


def _aggregate_slot_texts(
    staging: StagingArea, nodes: DataFrame, constant_share: float
) -> DataFrame:
    """Count the distinct ``pages`` per slot and text, and flag whether the text is ``constant``."""
    slots = summarise(
        nodes,
        "host",
        "slot",
        slot_pages="count(DISTINCT digest)",
        varies="min(node) < max(node)",
    )
    # Don't group by path: it is shorter on pages where the slot is in a run of siblings, which would split the count.
    texts = staging.stage(
        summarise(
            nodes,
            "host",
            "slot",
            "node",
            "in_article",
            path="min(path)",
            pages="count(*)",
            weight="sum(weight)",
        )
    )
    min_pages = f"if(varies OR in_article, {_WITNESSES_AMID_CONTENT}, {_WITNESSES})"
    is_constant = f"pages >= greatest({min_pages}, {decimal_literal(constant_share)} * slot_pages) AS constant"
    with_slot_stats = lookup(
        texts, staging.stage(slots), ["host", "slot"], spread_by="node"
    )
    return staging.stage(
        with_slot_stats.selectExpr("* EXCEPT (slot, varies)", is_constant)
    )


def _find_template_nodes(
    staging: StagingArea, nodes: DataFrame, texts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the constant nodes of common slots per host, and those of rare slots per distinct page that has any.

    If constant nodes make up most of a host's article text, its articles are near-duplicates and are kept intact.
    """
    hosts = summarise(
        texts,
        "host",
        host_pages="max(slot_pages)",
        copied="2 * sum(weight * int(in_article AND constant)) > sum(weight * int(in_article))",
    )
    constants = lookup(
        texts.filter("constant"), staging.stage(hosts), "host", spread_by="node"
    )
    template = constants.filter("NOT (copied AND in_article)")
    is_common = expr(f"slot_pages >= {_COMMON_SLOT_SHARE} * host_pages")
    rare_nodes = staging.stage(template.filter(~is_common).select("host", "node"))
    rare_page_nodes = lookup(
        nodes.select("host", "digest", "node"),
        rare_nodes,
        ["host", "node"],
        "left_semi",
        spread_by="digest",
    )
    return (
        summarise(template.filter(is_common), "host", template="collect_set(node)"),
        summarise(rare_page_nodes, "host", "digest", rare_template="collect_set(node)"),
    )


def _find_content_regions(texts: DataFrame, region_share: float) -> DataFrame:
    """Find each host's innermost container that holds at least ``region_share`` of its varying text."""
    ancestors = texts.filter("NOT constant").selectExpr(
        "host", "weight", "posexplode(path) AS (depth, container)"
    )
    containers = summarise(
        ancestors, "host", "depth", "container", weight="sum(weight)"
    )
    # Containers with more than half of the text are nested, so they are all in the top MAX_NESTING by weight.
    top_containers = first_per_group(
        containers, ["host"], "weight DESC, depth, container", MAX_NESTING
    )
    with_total = top_containers.selectExpr(
        "*", "max(weight) OVER (PARTITION BY host) AS total"
    )
    candidates = with_total.filter(
        f"weight > 0 AND weight >= {decimal_literal(region_share)} * total"
    )
    return summarise(candidates, "host", region="max_by(container, depth)")


def _filter_blocks_if_any_match(
    pages: DataFrame, condition: str, also: str = "false"
) -> DataFrame:
    """On pages where any ``block`` matches ``condition``, keep only blocks matching ``condition`` or ``also``."""
    filtered = f"filter(blocks, block -> {condition} OR {also})"
    return pages.withColumn(
        "blocks", expr(f"if(exists(blocks, block -> {condition}), {filtered}, blocks)")
    )


def extract_main_text(
    pages: DataFrame,
    seed_pages: int = 5,
    constant_share: float = 0.8,
    region_share: float = 0.7,
) -> DataFrame:
    """Extract the main text of each page, one block per line with whitespace collapsed.

    A null or empty ``html`` yields empty text, and malformed markup is parsed on a best-effort basis. A page whose
    ``url`` is null or has no host is treated as its own host. Duplicate pages each get a result, but count once
    towards template detection. Other columns are ignored.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        seed_pages: Number of pages per host merged into its skeleton. The skeleton only identifies slots; template
            and content are distinguished using counts over all pages.
        constant_share: Fraction of the pages with a slot that must share a text there for it to count as template.
        region_share: Fraction of a host's varying text that its content region must hold. Must be above 0.5.

    Returns:
        One row per input row, with ``page_id``, ``url``, ``text`` and its length ``n_chars`` in code points.
    """
    host = r"lower(regexp_extract(url, r'^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)'))"
    with_host = pages.selectExpr(
        "page_id",
        "url",
        f"coalesce(nullif({host}, ''), '/' || xxhash64(html)) AS host",
        "binary(html) AS html",
    )
    seeds = first_per_group(
        with_host, ["host"], "xxhash64(page_id, html)", seed_pages, rank="turn"
    )
    sorted_seeds = seeds.sortWithinPartitions("host", "turn").select("host", "html")
    with StagingArea(pages.sparkSession) as staging:
        skeletons = staging.stage(
            map_partitions(
                sorted_seeds, _build_host_skeletons, "host string, skeleton string"
            )
        )
        schema = f"{with_host.drop('html').schema.toDDL()}, digest bigint, blocks array<struct<{_BLOCK_FIELDS}>>"
        aligned = keep(
            map_slices(
                lookup(with_host, skeletons, "host", spread_by="page_id"),
                _align,
                schema,
            )
        )
        nodes = staging.stage(_build_nodes(aligned))
        texts = _aggregate_slot_texts(staging, nodes, constant_share)
        host_templates, page_templates = _find_template_nodes(staging, nodes, texts)
        wrappers = keep(
            _find_content_regions(texts, region_share).join(
                host_templates.hint("merge"), "host", "full"
            )
        )
        rare_templates = keep(page_templates)

    joined = lookup(aligned, rare_templates, ["host", "digest"], spread_by="page_id")
    joined = lookup(joined, wrappers, "host", spread_by="page_id", sample_from=aligned)
    region_filtered = _filter_blocks_if_any_match(
        joined, "array_contains(block.path, region)", also="block.is_title"
    )
    block_not_in = (
        "array_contains({}, xxhash64(block.slot, block.text)) IS NOT TRUE".format
    )
    content = f"filter(blocks, block -> {block_not_in('template')} AND {block_not_in('rare_template')})"
    text = rf"array_join({content}.text, '\n') AS text"
    extracted = _filter_blocks_if_any_match(
        region_filtered, "block.in_article"
    ).selectExpr("page_id", "url", text)
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")
