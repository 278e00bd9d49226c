"""Main-text extraction with site style trees (Yi, Liu and Li, KDD 2003).

Page outlines are merged per host, so containers with the same path become one node. A node is
important if its presentation or content varies across pages, as measured by entropy. Branches with
little variation are treated as the site template and removed from each page.

The tree is built by aggregation as a table with one row per node, so it scales to any host size.
Entropy cannot detect boilerplate that varies, such as comments and rotating ads, or boilerplate on
hosts with few pages. Containers whose markup identifies them as boilerplate are also removed.
"""

import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    log,
    sort_array,
    struct,
    xxhash64,
)

from lossbook.llm.arrays import make_text_udf
from lossbook.llm.columns import null_to_empty, unique_column_name
from lossbook.llm.html_outline import Outline, parse_outline
from lossbook.llm.joins import materialize_and_join
from lossbook.llm.urls import extract_host
from lossbook.operators.joins import lookup_join
from lossbook.sources.scratch import materialize

# Compare node content by phrase, so that a changing date or count does not make it look unique.
_PHRASE_RE = re.compile(r"[^\s.!?:|·•0-9][^.!?:|·•0-9]*")
_NODE_FIELDS = {
    "number": pa.int32(),
    "parent": pa.int32(),
    "path": pa.int64(),
    "style": pa.int64(),
    "is_main": pa.bool_(),
    "phrases": pa.list_(pa.int32()),
}
_NODES_SCHEMA = (
    "array<struct<number int, parent int, path bigint, style bigint, is_main boolean, "
    "phrases array<int>>>"
)


@dataclass(frozen=True)
class PruningConfig:
    """Settings for classifying a branch as part of the site template."""

    # Nodes below this fraction of the page's maximum content importance are noise.
    min_relative_importance: float = 0.5
    # Nodes that appear on fewer pages than this are never noise.
    min_pages: int = 3
    # Weight of the children in a node's importance, compounded for each of the node's styles.
    attenuation: float = 0.9


def build_site_style_tree(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return one row per ``node`` with its ``pages`` and ``styles`` counts and importance scores.

    ``presentation`` is the entropy of the node's child sequences. ``content`` is one minus the mean
    entropy of its phrases across pages, or null if it has no text. Both range from 0 to 1.
    """
    return _build_style_tree(_extract_page_nodes(pages, url_col, html_col))


def extract_main_text(
    pages: DataFrame,
    config: PruningConfig = PruningConfig(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add or replace ``text`` with the page's blocks in order, excluding template and boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Text directly in ``article`` or ``main`` is never treated as template. Null or
    empty HTML yields an empty string, and pages without a host are grouped as one site. Pages are
    never truncated. Duplicate rows are preserved and do not by themselves mark content as template.
    Nodes exactly at the importance threshold are kept. ``pages`` may be empty.
    """
    nodes = _extract_page_nodes(pages, url_col, html_col)
    layouts = nodes.select("page", "node", "number", "parent", "is_main").distinct()
    node_cols = (
        "number",
        "parent",
        "is_main",
        "pages",
        "styles",
        "presentation",
        "content",
    )

    def find_noise(trees: pa.Array) -> pa.Array:
        noise = (_find_noisy_branches(tree.as_py(), config) for tree in trees)
        return pa.array(noise, pa.list_(pa.int32()))

    def render(html_docs: pa.Array, noise: pa.Array) -> pa.Array:
        outlines = (parse_outline(html_doc.as_py()) for html_doc in html_docs)
        return pa.array(
            map(_render_main_text, outlines, noise.to_pylist()), pa.string()
        )

    key_col, noise_col, salt_col = (
        unique_column_name(pages, name) for name in ("page", "noise", "spread")
    )
    noise_by_page = (
        lookup_join(layouts, materialize(_build_style_tree(nodes)), ["node"], "page")
        .groupBy(col("page").alias(key_col))
        .agg(sort_array(collect_list(struct(*node_cols))).alias("tree"))
        .select(key_col, arrow_udf(find_noise, "array<int>")("tree").alias(noise_col))
    )
    keyed = pages.withColumns(
        {key_col: _page_key(url_col, html_col), salt_col: col(url_col)}
    )
    return (
        materialize_and_join(keyed, noise_by_page, [key_col], "left", salt_col)
        .withColumn(
            "text", arrow_udf(render, "string")(null_to_empty(html_col), noise_col)
        )
        .drop(key_col, noise_col, salt_col)
    )


def _page_key(url_col: str, html_col: str) -> Column:
    return xxhash64(extract_host(url_col), null_to_empty(html_col))


def _extract_page_nodes(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """Materialize one row per container per page, with text replaced by hashes."""

    def parse_nodes(html_docs: pa.Array) -> pa.Array:
        records = (
            _outline_to_records(parse_outline(doc)) for doc in html_docs.to_pylist()
        )
        return pa.array(records, pa.list_(pa.struct(_NODE_FIELDS)))

    parsed_pages = pages.select(
        _page_key(url_col, html_col).alias("page"),
        extract_host(url_col).alias("host"),
        make_text_udf(parse_nodes, _NODES_SCHEMA)(null_to_empty(html_col)).alias(
            "nodes"
        ),
    )
    nodes = parsed_pages.select("page", "host", inline("nodes"))
    return materialize(
        nodes.withColumn("node", xxhash64("host", "path")).drop("host", "path")
    )


def _build_style_tree(nodes: DataFrame) -> DataFrame:
    page_count = col("count")
    mean_log_count = F.sum(page_count * log(page_count)) / F.sum(page_count)
    style_stats = (
        nodes.groupBy("node", "style")
        .count()
        .groupBy("node")
        .agg(
            F.sum(page_count).alias("pages"),
            count("*").alias("styles"),
            mean_log_count.alias("presentation"),
        )
    )
    phrase_stats = (
        nodes.select("node", explode("phrases").alias("phrase"))
        .groupBy("node", "phrase")
        .count()
        .groupBy("node")
        .agg(mean_log_count.alias("content"))
    )
    # Both columns hold mean log page counts here. Entropies use `pages` as the logarithm base.
    log_pages = log(greatest("pages", lit(2)))
    return style_stats.join(phrase_stats, "node", "left").withColumns(
        {
            name: F.round(1 - col(name) / log_pages, 9)
            for name in ("presentation", "content")
        }
    )


def _outline_to_records(outline: Outline) -> list[tuple]:
    paths = []
    children = defaultdict(list)
    phrases = defaultdict(set)
    for node in outline.nodes:
        paths.append(_hash(node.label, paths[node.parent] if paths else 0))
        children[node.parent].append(node.label)
    for node_idx, text in outline.blocks:
        phrases[node_idx].update(_PHRASE_RE.findall(text))
    return [
        (
            node_idx,
            node.parent,
            paths[node_idx],
            _hash("/".join(children[node_idx])),
            node.is_main,
            [
                xxhash.xxh32_intdigest(phrase.encode()) - 2**31
                for phrase in phrases[node_idx]
            ],
        )
        for node_idx, node in enumerate(outline.nodes)
    ]


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode(), seed) >> 1


def _find_noisy_branches(tree: list[dict], config: PruningConfig) -> list[int]:
    """Return the indices of a page's nodes whose entire subtree has low importance."""
    threshold = config.min_relative_importance * max(
        node["content"] or 0 for node in tree
    )
    scores_by_node = [
        [] if node["content"] is None else [node["content"]] for node in tree
    ]
    required, noisy = set(), []
    for node in reversed(tree[1:]):
        node_idx = node["number"]
        scores = scores_by_node[node["number"]]
        if not scores:
            continue
        weight = config.attenuation ** node["styles"] if node["styles"] > 1 else 1
        importance = (1 - weight) * node["presentation"] + weight * sum(scores) / len(
            scores
        )
        scores_by_node[node["parent"]].append(importance)
        is_protected = (
            node["is_main"] or node["pages"] < config.min_pages or node_idx in required
        )
        if is_protected or max(importance, node["content"] or 0) >= threshold:
            required.add(node["parent"])
        else:
            noisy.append(node_idx)
    return noisy


def _render_main_text(outline: Outline, noise: list[int]) -> str:
    removed = outline.branches({*noise, *outline.furniture()})
    return "\n\n".join(
        text for node_idx, text in outline.blocks if node_idx not in removed
    )
