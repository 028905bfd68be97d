"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Articles have many characters per tag and few links. Every node gets a density that rewards both.
The node with the highest sum of child densities is the main content node, and the lowest density on
its path to the body is the threshold that other subtrees must reach to be included.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from seriate.llm.columns import text_or_empty
from seriate.llm.html_tree import HEADING_TAGS, TEXT_TAG, Node, parse_html

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form label menu nav select svg".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice popup promo related replies share sidebar social sponsor "
    "sponsored subscribe".split()
)
_PARAGRAPH_TAGS = {"p", "blockquote", "pre"}
_PROSE_TAGS = HEADING_TAGS | _PARAGRAPH_TAGS

_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_STATE_OR_TOPIC_PATTERN = re.compile(r"(?<![\w-])(?:has|with|no|category|tag)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(
    pages: DataFrame, html: Column | str = "html", min_share: float = 0.5
) -> DataFrame:
    """Add a `text` column with the article's blocks in page order, one per line.

    Character references are decoded. Dense subtrees in the article's container are kept regardless
    of size. A dense subtree elsewhere on the page is included if its density sum is at least
    `min_share` of the main content's. Pages are parsed in full, one at a time, without a shuffle.

    A null or empty page, or one without an article, yields an empty string; malformed HTML is
    parsed on a best-effort basis. All rows and columns are preserved, except that an existing
    `text` column is overwritten.
    """

    @arrow_udf("string")
    def extract_articles(markup: pa.Array) -> pa.Array:
        texts = (
            page.as_py().decode(errors="replace")
            for page in markup.cast(pa.large_binary())
        )
        return pa.array([main_text(text, min_share) for text in texts], pa.string())

    return pages.withColumn("text", extract_articles(text_or_empty(html)))


def main_text(page: str, min_share: float = 0.5) -> str:
    """Extract the article text from a single HTML page."""
    nodes = parse_html(page.removeprefix("\ufeff"))
    density = {node: composite_density(node, nodes[0]) for node in nodes}
    nodes = _remove_boilerplate(nodes)
    asides = _find_asides(nodes)
    selected = _select_dense_subtrees(nodes, density, asides, min_share)
    for node in nodes:
        if node.parent in selected and node not in asides:
            selected.add(node)
    return "\n".join(node.text for node in nodes if node.text and node in selected)


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, weighted in favor of low link density relative to the page."""
    if not node.chars:
        return 0.0
    tags = node.tags or 1
    link_tags = node.link_tags or 1
    link_chars = node.link_chars or 1
    non_link_chars = max(node.chars - node.link_chars, 1)
    link_penalty = (
        node.chars / non_link_chars * link_chars
        + body.link_chars / body.chars * node.chars
    )
    inverse_link_ratio = node.chars / link_chars * tags / link_tags
    return (
        node.chars
        / tags
        * math.log(inverse_link_ratio, math.log(link_penalty + math.e))
    )


def _select_dense_subtrees(
    nodes: list[Node], density: dict[Node, float], asides: set[Node], min_share: float
) -> set[Node]:
    body = nodes[0]
    density_sum = dict.fromkeys(nodes, 0.0)
    for node in nodes[1:]:
        density_sum[node.parent] += density[node] * (node not in asides)
    # Find the node with the highest density sum in each subtree, preferring the outermost on ties.
    subtree_best = {node: node for node in nodes}
    for node in nodes[:0:-1]:
        if density_sum[subtree_best[node]] > density_sum[subtree_best[node.parent]]:
            subtree_best[node.parent] = subtree_best[node]

    main_node = subtree_best[body]
    threshold = min(density[node] for node in _path_to_body(main_node))
    dense_nodes = {body}
    enclosing_article = {body: None}
    for node in nodes[1:]:
        enclosing_article[node] = (
            node if node.tag == "article" else enclosing_article[node.parent]
        )
        if (
            node.parent in dense_nodes
            and density[node] >= threshold
            and node not in asides
        ):
            dense_nodes.add(node)

    # Sibling headings and short paragraphs have low density but are part of the main content.
    selected = {
        main_node,
        *(
            node
            for node in nodes
            if node not in asides and _is_continuation(node, main_node)
        ),
    }
    min_sum = min_share * math.fsum(density_sum[node] for node in selected)
    selected.update(
        subtree_best[node]
        for node in dense_nodes
        if density_sum[subtree_best[node]] >= min_sum
    )
    if enclosing_article[main_node]:
        return {enclosing_article[node] for node in selected} - {None}
    return selected | _find_sibling_content(nodes, main_node, dense_nodes, asides)


def _find_sibling_content(
    nodes: list[Node], main_node: Node, dense_nodes: set[Node], asides: set[Node]
) -> set[Node]:
    """Find the other nodes in the main node's container that are dense or contain paragraphs."""
    path = _path_to_container(
        main_node, with_headline := _find_nodes_containing(nodes, {"h1"}, asides)
    )
    path_nodes = set(path)
    with_paragraphs = _find_nodes_containing(nodes, _PARAGRAPH_TAGS, asides)

    def is_content(node: Node) -> bool:
        if node.parent.tag != "body" or node.tag == "section":
            return node in dense_nodes or node in with_paragraphs
        # A single non-paragraph line under <body> is a notice if the article has its own headline.
        is_notice = (
            path[-2] in with_headline
            and node.blocks == 1
            and node not in with_paragraphs
        )
        return node in dense_nodes and not is_notice

    parents = path_nodes - asides - {main_node}
    siblings = {node for node in nodes if node.parent in parents} - path_nodes - asides
    return set(filter(is_content, siblings))


def _path_to_container(main_node: Node, with_headline: set[Node]) -> list[Node]:
    """Return the path from the main node up to its container.

    The container is the nearest `<main>`, or else the nearest ancestor with additional text and the
    headline (if the page has one), falling back to the body.
    """
    path = list(_path_to_body(main_node))
    containers = [node for node in path if node.tag == "main"] or [
        node
        for node in path
        if (node in with_headline or not with_headline)
        and node.blocks - (node in with_headline)
        > main_node.blocks - (main_node in with_headline)
    ]
    return path[: path.index(containers[0]) + 1] if containers else path


def _find_nodes_containing(
    nodes: list[Node], tags: set[str], asides: set[Node]
) -> set[Node]:
    """Find the elements matching `tags` and their ancestors, without propagating past asides."""
    matches = {node for node in nodes if node.tag in tags}
    for node in nodes[:0:-1]:
        if node in matches and node not in asides:
            matches.add(node.parent)
    return matches


def _is_continuation(node: Node, main_node: Node) -> bool:
    """Check whether `node` is a sibling heading, paragraph or similar section of the main node."""
    if node.parent is not main_node.parent or main_node.has_headline:
        return False
    if node.parent and node.parent.tag == "body":
        return node.tag in HEADING_TAGS
    has_same_markup = (node.tag, node.attributes) == (
        main_node.tag,
        main_node.attributes,
    )
    return node.tag in _PROSE_TAGS or has_same_markup and not node.link_lines


def _path_to_body(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Drop nodes marked up as boilerplate, since comments and notices can be as dense as prose."""
    body = nodes[0]
    in_article, flagged = {body: False}, set()
    for node in nodes[1:]:
        in_article[node] = in_article[node.parent] or node.tag in ("article", "main")
        if _is_boilerplate(node, in_article[node.parent]):
            flagged.add(node)

    # Keep flagged wrappers such as "sidebar-layout" that contain the headline and most of the text.
    prose_chars = {
        node: node.chars - node.link_chars if node.text else 0 for node in nodes
    }
    for node in nodes[:0:-1]:
        if node.has_headline or node not in flagged:
            prose_chars[node.parent] += prose_chars[node]
    dropped = {
        node
        for node in flagged
        if not node.has_headline or 2 * prose_chars[node] <= prose_chars[body]
    }
    dropped.update(node for node in flagged if node.tag == "header")
    for node in nodes:
        if node.parent in dropped:
            dropped.add(node)
    return [node for node in nodes if node not in dropped]


def _is_boilerplate(node: Node, in_article: bool) -> bool:
    words = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(node.attributes):
        name = name.lower()
        if name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value):
            return True
        if name in ("class", "id", "role"):
            words.update(
                map(
                    str.lower,
                    _NAME_PART_PATTERN.findall(_STATE_OR_TOPIC_PATTERN.sub("", value)),
                )
            )
    is_page_header = not in_article and (node.tag == "header" or "header" in words)
    return (
        is_page_header
        or node.tag in _BOILERPLATE_TAGS
        or bool(words & _BOILERPLATE_WORDS)
    )


def _find_asides(nodes: list[Node]) -> set[Node]:
    """Find nodes structured like link lists or threads of short entries with bylines."""
    entry_counts = Counter()
    child_counts = Counter(node.parent for node in nodes)
    for node in nodes:
        if node.link_lines and 2 <= node.blocks <= 5 and not node.has_headline:
            entry_counts[node.parent, node.tag] += 1
    threads = {
        parent
        for (parent, _), n in entry_counts.items()
        if n > max(1, child_counts[parent] / 2)
    }

    def is_aside(node: Node) -> bool:
        element = node.parent if node.tag == TEXT_TAG else node
        if element.tag in HEADING_TAGS or node.has_headline:
            return False
        is_menu = (
            node.link_lines > max(1, node.blocks / 2)
            and 8 * node.link_chars > node.chars
        )
        return node in threads or is_menu or 4 * node.link_chars > 3 * node.chars

    return set(filter(is_aside, nodes))
