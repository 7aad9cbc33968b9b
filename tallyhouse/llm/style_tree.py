"""Main text extraction with a site style tree (Yi, Liu and Li, "Eliminating noisy information in web pages", 2003).

The DOM trees of all pages from a host are merged node by node. Styles and text that repeat across pages indicate a
template, while those that vary indicate content. A style or text block that appears in a node on k of the site's m
pages has an entropy of log k / log m. A node's presentation importance and content importance are one minus the mean
entropy of its styles and text blocks, respectively.

Each page is then pruned against its host's tree. Entropy cannot distinguish comments or rotating ads from an article,
and gives no signal for single-page hosts, so importance is also weighted by the page's own markup and links.

Building the trees shuffles only hashes and counts, which are pre-aggregated within each task.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.html_pages import Node, Page, parse_page
from tallyhouse.llm.tables import left_join_lookup, unique_column_name, sanitise_text
from tallyhouse.llm.tasks import ColumnBatch, map_text_chunks, with_text_fields
from tallyhouse.session import materialize

# A subtree is pruned if its importance is below this fraction of the main node's importance.
DEFAULT_THRESHOLD = 0.5

# Weights for selecting the main node. Repeated text retains a minimum weight. Nodes marked up as the article get a
# multiplier and a character bonus, so that even an empty article outranks a template.
_MIN_WEIGHT = 0.1
_ARTICLE_BOOST_FACTOR = 10
_ARTICLE_BONUS_CHARACTERS = 20

# A node must appear on at least two pages and this fraction of a site's pages to be in its style tree. This caps the
# tree at 100 times the node count of the site's average page.
MIN_PAGE_FRACTION = 0.01

# How much varied presentation compensates for repeated content.
PRESENTATION_WEIGHT = 0.3

# Elements that may wrap an article, regardless of their class.
_WRAPPER_TAGS = ("div", "form", "section", "article")

_OCCURRENCE_SCHEMA = "host string, node long, parent long, is_style boolean, item long, pages long, weight long"


def extract_host(url: str | Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has no host."""
    host = regexp_extract(
        sanitise_text(url),
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)",
        1,
    )
    return nullif(lower(host), lit(""))


def build_style_trees(pages: DataFrame) -> DataFrame:
    """Build style trees from the ``url`` and ``html`` of ``pages``, returning one row per ``host`` and ``node``.

    Each row has the node's ``parent``, its page count (``pages``) and three scores from 0 to 1: ``presentation``,
    ``content`` and the combined ``importance``. The last two are null for nodes that never directly contain text.
    """
    pages_with_host = pages.select(extract_host("url").alias("host"), "html").filter(
        col("host").isNotNull()
    )
    occurrences = map_text_chunks(
        pages_with_host,
        "html",
        _count_styles_and_blocks,
        _OCCURRENCE_SCHEMA,
        hosts="host",
    )
    item_counts = occurrences.groupBy("host", "node", "parent", "is_style", "item").agg(
        F.sum("pages").alias("pages"), F.sum("weight").alias("weight")
    )

    def weighted_mean_log_pages(condition: Column) -> Column:
        weight = when(condition, col("weight"))
        return F.sum(weight * log("pages")) / F.sum(weight)

    nodes = item_counts.groupBy("host", "node", "parent").agg(
        F.sum(when(col("is_style"), col("pages"))).alias("pages"),
        weighted_mean_log_pages(col("is_style")).alias("presentation"),
        weighted_mean_log_pages(~col("is_style")).alias("content"),
    )
    repeated_nodes = materialize(nodes.filter(col("pages") > 1))
    site_page_counts = repeated_nodes.filter(col("parent").isNull()).select(
        "host", col("pages").alias("site_pages")
    )
    frequent_nodes = left_join_lookup(
        repeated_nodes, site_page_counts, ["host"]
    ).filter(col("pages") >= MIN_PAGE_FRACTION * col("site_pages"))
    # Round to hide floating-point differences caused by summation order.
    importances = {
        name: F.round(1 - col(name) / log("site_pages"), 6)
        for name in ("presentation", "content")
    }
    combined_importance = col("content") + PRESENTATION_WEIGHT * col("presentation") * (
        1 - col("content")
    )
    return (
        frequent_nodes.withColumns(importances)
        .drop("site_pages")
        .withColumn("importance", combined_importance)
    )


def extract_main_text(
    pages: DataFrame,
    trees: DataFrame | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add a ``text`` column extracted from each page's ``html`` after pruning low-importance subtrees.

    By default, ``trees`` are built from ``pages``. Character references are decoded, whitespace within a block is
    collapsed to one space, and blocks are joined with newlines. Null and boilerplate-only pages yield an empty
    string. Pages with a null ``url`` or no tree for their host are pruned using markup alone. The same effectively
    applies to sites whose pages are all identical.
    """
    trees = (build_style_trees(pages) if trees is None else trees).dropna(
        subset="importance"
    )
    host_col, nodes_col, importances_col = (
        unique_column_name(pages, name) for name in ("host", "nodes", "importances")
    )
    trees_by_host = trees.groupBy(col("host").alias(host_col)).agg(
        collect_list(struct("node", "importance")).alias("tree")
    )
    trees_by_host = trees_by_host.select(
        host_col,
        col("tree.node").alias(nodes_col),
        col("tree.importance").alias(importances_col),
    )

    def extract_batch(htmls: pa.Array, keys: pa.Array, values: pa.Array) -> ColumnBatch:
        page_trees = (
            (
                {}
                if node_keys is None
                else dict(zip(node_keys.tolist(), node_importances.tolist()))
            )
            for node_keys, node_importances in zip(np.asarray(keys), np.asarray(values))
        )
        return {
            "text": [
                prune_page(parse_page(html), tree, threshold)
                for html, tree in zip(np.asarray(htmls), page_trees)
            ]
        }

    pages_with_trees = left_join_lookup(
        pages.withColumn(host_col, extract_host("url")), trees_by_host, [host_col]
    )
    extracted = with_text_fields(
        pages_with_trees,
        "html",
        extract_batch,
        "text string",
        keys=nodes_col,
        values=importances_col,
    )
    return extracted.drop(host_col, nodes_col, importances_col)


def prune_page(
    page: Page, tree: dict[int, float], threshold: float = DEFAULT_THRESHOLD
) -> str:
    """Prune ``page`` using the node importances in its site's ``tree`` and return the remaining text.

    Nodes missing from the tree are page-specific and get full importance. A subtree's importance is the mean over its
    text, and is compared with that of the main node, which has the highest-scoring text. If the markup delimits the
    article around that node, everything outside it is discarded. The result is empty if the main node is not marked
    up as an article and is far less important than the site's highest-scoring node.
    """
    boilerplate = _find_boilerplate_nodes(page)
    importances = {
        node: tree.get(node.key, 1.0) * _non_link_ratio(node)
        for node in page.nodes
        if node not in boilerplate
    }
    main_node = max(
        importances,
        key=lambda node: _content_score(node) * (importances[node] + _MIN_WEIGHT),
    )
    main_path = _path_to_root(main_node)
    importances = {
        node: importances[node]
        for node in _find_article_nodes(list(importances), main_path)
    }

    subtree_chars = Counter()
    weighted_chars = Counter()
    for node in reversed(importances):
        subtree_chars[node] += node.characters
        weighted_chars[node] += node.characters * importances[node]
        subtree_chars[node.parent] += subtree_chars[node]
        weighted_chars[node.parent] += weighted_chars[node]

    baseline = (
        importances[main_node]
        if main_node.scope
        else max(importances[main_node], threshold * max(tree.values(), default=1.0))
    )
    min_importance = threshold * baseline
    retained_nodes = set(main_path)
    for node in importances:
        if (
            node.parent in retained_nodes
            and weighted_chars[node] >= min_importance * subtree_chars[node]
        ):
            retained_nodes.add(node)
    return "\n".join(
        text
        for node, text in page.blocks
        if node in retained_nodes and importances.get(node, -1) >= min_importance
    )


def _content_score(node: Node) -> int:
    return (
        _ARTICLE_BOOST_FACTOR * (node.characters + _ARTICLE_BONUS_CHARACTERS)
        if node.scope
        else node.characters
    )


def _non_link_ratio(node: Node) -> float:
    return max(1 - node.link_characters / max(node.characters, 1), 0)


def _path_to_root(node: Node | None) -> list[Node]:
    """Return the node followed by its ancestors."""
    nodes = []
    while node:
        nodes.append(node)
        node = node.parent
    return nodes


def _find_nodes_containing_tag(nodes: list[Node], tag: str) -> set[Node]:
    """Return the ``nodes`` that match ``tag`` or have a descendant that does."""
    matches = set()
    for node in reversed(nodes):
        if node in matches or node.tag == tag or tag in node.style:
            matches.update((node, node.parent))
    return matches


def _find_article_nodes(nodes: list[Node], main_path: list[Node]) -> list[Node]:
    """Return the ``nodes`` in the article enclosing the main node, given its path to the root, ``main_path``.

    The article is the nearest element that is marked up as one, or that contains a title and has no similar sibling.
    """
    nodes_with_h1 = _find_nodes_containing_tag(nodes, "h1")

    def is_article_boundary(node: Node) -> bool:
        if not node.parent:
            return True
        return node in nodes_with_h1 and (
            node.label in ("div", "td") or node.parent.label_counts[node.label] == 1
        )

    scope = main_path[0].scope
    article = next((node for node in main_path if node.tag == "article"), None)
    article_nodes = {
        article
        or next(
            node for node in main_path if node is scope or is_article_boundary(node)
        )
    }
    for node in nodes:
        if node.parent in article_nodes:
            article_nodes.add(node)
    return [node for node in nodes if node in article_nodes]


def _find_boilerplate_nodes(page: Page) -> set[Node]:
    """Return the nodes within elements marked as boilerplate, exempting elements that wrap the page's article.

    A wrapper contains either the ``main`` element, or an ``h1`` and most of the text. If no ``h1`` would remain on
    the page, the generic containers around the first ``article`` with an ``h1`` also count as wrappers.
    """
    subtree_chars = Counter()
    nodes_with_main = _find_nodes_containing_tag(page.nodes, "main")
    nodes_with_h1 = _find_nodes_containing_tag(page.nodes, "h1")
    for node in reversed(page.nodes):
        subtree_chars[node] += node.characters
        subtree_chars[node.parent] += subtree_chars[node]

    def mark_boilerplate(exempt_nodes: set[Node]) -> set[Node]:
        marked = set()
        for node in page.nodes:
            if node.parent in marked or (
                node.is_furniture and node not in exempt_nodes
            ):
                marked.add(node)
        return marked

    h1_containers = [
        node
        for node in page.nodes
        if node in nodes_with_h1 and node.tag in _WRAPPER_TAGS
    ]
    half_page_chars = subtree_chars[page.nodes[0]] / 2
    wrappers = nodes_with_main | {
        node
        for node in h1_containers
        if node.tag in ("div", "form") and subtree_chars[node] > half_page_chars
    }
    boilerplate = mark_boilerplate(wrappers)
    if any(
        "h1" in (node.tag, *node.style)
        for node in page.nodes
        if node not in boilerplate
    ):
        return boilerplate
    article = next((node for node in h1_containers if node.tag == "article"), None)
    return mark_boilerplate(
        wrappers | set(h1_containers).intersection(_path_to_root(article))
    )


def _count_styles_and_blocks(htmls: pa.Array, hosts: pa.Array) -> ColumnBatch:
    """Count the pages on which each node has each style and text block. Digits are ignored when comparing blocks."""
    page_counts, weights = Counter(), Counter()
    for host, html in zip(np.asarray(hosts), np.asarray(htmls)):
        page = parse_page(html)
        styles = [(node, True, " ".join(node.style).encode(), 1) for node in page.nodes]
        blocks = [
            (node, False, text.encode().translate(None, b"0123456789"), len(text))
            for node, text in page.blocks
        ]
        item_weights = {
            (
                host,
                node.key,
                node.parent and node.parent.key,
                is_style,
                xxh3_64_intdigest(item) >> 1,
            ): weight
            for node, is_style, item, weight in styles + blocks
        }
        page_counts.update(item_weights.keys())
        weights.update(item_weights)
    columns = dict(
        zip(("host", "node", "parent", "is_style", "item"), zip(*page_counts))
    )
    return {
        **columns,
        "pages": list(page_counts.values()),
        "weight": [weights[item] for item in page_counts],
    }
