"""Extract the main text of web pages by comparing the pages of each site.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). The
DOM trees of a host's pages are merged into a site style tree. A node with the same layout and text
on every page has zero entropy and is boilerplate; a node that varies between pages is content.
Pages with the same story are deduplicated so that a widely copied article is not seen as boilerplate.

The tree is built by aggregation, one row per node, so no task holds a whole site in memory.
"""

from collections import defaultdict
from collections.abc import Container

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from nestflow.llm.arrays import map_text_slices
from nestflow.llm.dom import PROSE_TAGS, TABLE_TAGS, Element, Page
from nestflow.llm.frames import (
    ROW_KEY,
    join_null_safe,
    row_key,
    store,
    materialize_for_join,
)
from nestflow.scratch import temporary_stages

# Nodes on fewer pages than this get maximum entropy, since repetition may be coincidental.
MIN_PAGES = 3

# Pages have the same story if they match on these headings and on the longest blocks that
# together cover this fraction of the text.
STORY_HEADINGS = ("h1", "h2")
STORY_SHARE = 0.8

# Fraction of a non-leaf node's importance that comes from presentation rather than content.
PRESENTATION_SHARE = 0.25

# The highest-weight sibling is treated as the article, and the others as boilerplate, if it exceeds
# this fraction of their total weight. The lower threshold applies if it contains the headline.
DOMINANT_SHARE = 0.5
HEADLINED_SHARE = 0.3

BRANCH_TYPE = pa.struct(
    {
        "story": pa.int64(),
        "node": pa.int64(),
        "parent": pa.int64(),
        "style": pa.int64(),
        "content": pa.int64(),
        "chars": pa.int64(),
        "link_chars": pa.int64(),
        "is_container": pa.bool_(),
        "has_headline": pa.bool_(),
    }
)


def _headings_and_ancestors(page: Page) -> set[Element]:
    """Return the ``h1`` elements and their ancestors."""
    result = set()
    for element in reversed(page.elements):
        if element.tag == "h1" or element in result:
            result.update((element, element.parent))
    return result


def _content_blocks(
    page: Page, pruned: Container[int] = ()
) -> list[tuple[Element, str, int]]:
    """Return the text blocks outside pruned nodes and elements marked up as boilerplate.

    Rotating ads and user comments vary as much as articles, so entropy alone would keep them. An
    element wrapping the headline and most of the text is exempt from the markup check.
    """
    char_counts = defaultdict(int)
    for element, text, _ in page.blocks:
        char_counts[element] += len(text)
    for element in reversed(page.elements):
        char_counts[element.parent] += char_counts[element]
    wrappers = {
        element
        for element in _headings_and_ancestors(page)
        if 2 * char_counts[element] > char_counts[None]
    }
    excluded = set()
    for element in page.elements:
        is_boilerplate = element.is_furniture and element not in wrappers
        if is_boilerplate or element.parent in excluded or element.node in pruned:
            excluded.add(element)
    return [block for block in page.blocks if block[0] not in excluded]


def _story_fingerprint(blocks: list[tuple[Element, str, int]]) -> int:
    """Compute a hash that matches across duplicate pages, even if a timestamp or teaser differs."""
    key_texts = [text for element, text, _ in blocks if element.tag in STORY_HEADINGS]
    texts = sorted((text for _, text, _ in blocks), key=len, reverse=True)
    remaining_chars = STORY_SHARE * sum(map(len, texts))
    for text in texts:
        if remaining_chars <= 0:
            break
        key_texts.append(text)
        remaining_chars -= len(text)
    return xxhash.xxh3_64_intdigest("\n".join(key_texts).encode()) >> 1


def _extract_branches(page: Page) -> list[tuple]:
    """Return a ``BRANCH_TYPE`` row per subtree with text. ``content`` is a sum of text hashes."""
    elements = {element.node: element for element in page.elements}
    totals = defaultdict(lambda: (0, 0, 0))
    parent_nodes = set()

    def add_to_totals(node: int, *amounts: int) -> None:
        totals[node] = tuple(map(sum, zip(totals[node], amounts)))

    blocks = _content_blocks(page)
    for element, text, link_chars in blocks:
        add_to_totals(
            element.node, xxhash.xxh32_intdigest(text.encode()), len(text), link_chars
        )
    headline_nodes = {
        element.node for element in _headings_and_ancestors(page) if element
    }
    prose_nodes = {
        element.parent.node for element in elements.values() if element.tag == "p"
    }
    for node, element in elements.items():
        if element.tag in TABLE_TAGS and element.parent.node in prose_nodes:
            prose_nodes.add(node)
    branches = []
    story_hash = _story_fingerprint(blocks)
    for node, element in reversed(elements.items()):
        if node in totals and (parent := element.parent):
            add_to_totals(parent.node, *totals[node])
            parent_nodes.add(parent.node)
            style = (
                xxhash.xxh32_intdigest(str(element.style))
                if node in parent_nodes
                else None
            )
            is_data_table = element.tag in TABLE_TAGS and parent.node in prose_nodes
            is_container = not (
                element.tag in PROSE_TAGS or is_data_table or parent.in_article
            )
            flags = (is_container, node in headline_nodes)
            branches.append(
                (story_hash, node, parent.node, style, *totals[node], *flags)
            )
    return branches


def _page_branches(markup: pa.Array, sites: pa.Array) -> pa.Array:
    pages = map(Page, sites.to_pylist(), markup.to_pylist())
    return pa.array(list(map(_extract_branches, pages)), pa.list_(BRANCH_TYPE))


def _main_text(markup: pa.Array, sites: pa.Array, pruned: pa.Array) -> pa.Array:
    texts = []
    for page, nodes in zip(
        map(Page, sites.to_pylist(), markup.to_pylist()), pruned.to_pylist()
    ):
        blocks = _content_blocks(page, set(nodes or ()))
        texts.append("\n".join(text for _, text, _ in blocks))
    return pa.array(texts, pa.string())


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without "www.", or an empty string if it has none."""
    host_pattern = r"^(?:[a-z][a-z0-9+.-]*+:)?+//(?:[^/?#@]*+@)?+(?:www\.)?+([^/?#:]*+)"
    return F.regexp_extract(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), host_pattern, 1
    )


def build_style_tree(branches: DataFrame) -> DataFrame:
    """Compute each node's ``variety`` and ``importance`` (both 0 to 1), and its ``weight``.

    Variety is the normalized entropy over the pages containing the node, with equal values
    deduplicated within each ``story``. Importance also penalizes link density. Weight is the
    average number of non-link characters per page, scaled by variety.
    """
    variant_keys = ("node", "is_style", "value")
    size_cols = ("chars", "link_chars")
    unpivoted = branches.selectExpr(
        "*", "stack(2, true, style, false, content) AS (is_style, value)"
    )
    per_story = unpivoted.dropna(subset="value").groupBy(*variant_keys, "story")
    per_story = per_story.agg(*(F.max(name).alias(name) for name in size_cols))
    variants = per_story.groupBy(*variant_keys).agg(
        F.count("*").alias("pages"), *(F.sum(name).alias(name) for name in size_cols)
    )

    def total(amount: Column | str, is_style: bool = False) -> Column:
        amount = F.col(amount) if isinstance(amount, str) else amount
        return F.sum(F.when(F.col("is_style") == is_style, amount))

    def entropy(is_style: bool) -> Column:
        n_pages = total("pages", is_style)
        sum_n_log_n = total(F.col("pages") * F.log("pages"), is_style)
        small_sample_case = F.when(n_pages < MIN_PAGES, 1.0)
        return small_sample_case.otherwise(
            1 - F.try_divide(sum_n_log_n, n_pages * F.log(n_pages))
        )

    content_entropy = entropy(False)
    style_entropy = F.coalesce(entropy(True), entropy(False))
    variety = (
        PRESENTATION_SHARE * style_entropy + (1 - PRESENTATION_SHARE) * content_entropy
    )
    # Link-heavy branches are navigation. Penalize only leaf importance, as leaves are scored separately.
    non_link_ratio = 1 - total("link_chars") / total("chars")
    importance = variety * F.when(F.bool_or("is_style"), 1).otherwise(non_link_ratio)
    weight = variety * non_link_ratio * total("chars") / total("pages")
    return variants.groupBy("node").agg(
        variety.alias("variety"), importance.alias("importance"), weight.alias("weight")
    )


def _find_nodes_to_prune(branches: DataFrame, min_importance: float) -> DataFrame:
    """List each page's low-importance or sibling-dominated nodes, omitting pages with none."""
    scored = branches.join(
        materialize_for_join(build_style_tree(branches)).rows, "node"
    )
    sibling_window = Window.partitionBy(*ROW_KEY, "parent")
    weight = F.col("weight")
    is_candidate = F.isnotnull("style") & F.col("is_container")
    top_sibling = F.max(F.when(is_candidate, F.struct(weight, "has_headline"))).over(
        sibling_window
    )
    min_share = F.when(top_sibling["has_headline"], HEADLINED_SHARE).otherwise(
        DOMINANT_SHARE
    )
    has_dominant_sibling = top_sibling["weight"] > F.greatest(
        min_share * F.sum(weight).over(sibling_window), weight
    )
    is_dominated = has_dominant_sibling & F.col("is_container") & ~F.col("has_headline")
    # Headlines may be links or repeat across revisions. Only a constant one is the site title.
    is_site_title = F.when(F.col("has_headline"), F.col("variety") < 1e-9)
    is_noise = (
        is_site_title.otherwise(F.col("importance") < min_importance) | is_dominated
    )
    noise_nodes = (
        scored.repartition(*ROW_KEY).withColumn("is_noise", is_noise).where("is_noise")
    )
    return noise_nodes.groupBy(*ROW_KEY).agg(F.collect_list("node").alias("pruned"))


def extract_main_text(pages: DataFrame, min_importance: float = 0.35) -> DataFrame:
    """Return ``page_id``, ``url`` and main ``text`` for each page (``page_id``, ``url``, ``html``).

    Removes scripts, styles and forms, along with style tree branches whose importance is below
    ``min_importance`` or whose weight is dominated by a sibling's. The remaining blocks are
    decoded, whitespace-normalized and joined with newlines in document order.

    Null, empty or boilerplate-only HTML yields empty text. A page whose URL has no host is treated
    as its own site. Duplicate rows and copies under other URLs count once in the tree and get the
    same text. Ids may be null. Other columns are ignored, and empty input returns no rows.
    """
    markup = F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("markup")
    site = F.coalesce(
        F.nullif(extract_host(F.col("url")), F.lit("")),
        F.col("row_hash").cast("string"),
    )
    pages = pages.select(*row_key("page_id", "url", "html"), "url", markup).withColumn(
        "site", site
    )

    outline = map_text_slices(
        _page_branches, from_arrow_type(pa.list_(BRANCH_TYPE)), "markup", "site"
    )
    outlines = pages.select(*ROW_KEY, outline.alias("outline")).distinct()
    with temporary_stages(pages.sparkSession) as result:
        branches = store(outlines.select(*ROW_KEY, F.inline("outline"))).rows
        pruned = materialize_for_join(
            _find_nodes_to_prune(branches, min_importance), result
        ).rows
    text = map_text_slices(_main_text, "string", "markup", "site", "pruned")
    return join_null_safe(pages, pruned).select(
        F.col("row_id").alias("page_id"), "url", text.alias("text")
    )
