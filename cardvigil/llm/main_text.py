"""Extract article text from web pages using a site style tree (Yi, Liu and Li, KDD 2003).

The element trees of all pages on a host are merged by path. A template has the same layout and text on
every page, so its nodes, unlike an article's, have low presentation entropy and repeated content. The
tree is a plain aggregation by node, so a host's pages never have to be collected in a single task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    ln,
    lower,
    nullif,
    regexp_extract,
    sha1,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cardvigil.llm.batches import configure_arrow_batch_size
from cardvigil.llm.expressions import (
    ROW_COLUMN,
    wrap_in_struct,
    text_or_empty,
    unwrap_struct,
)
from cardvigil.llm.html_blocks import hash_text, parse_page
from cardvigil.llm.page_pruning import SiteNode, extract_article_text
from cardvigil.primitives.execution import materialize, materialize_and_count
from cardvigil.primitives.skew import MAX_BROADCAST_ROWS, salted_join

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_PAGES_PER_BATCH = 500


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.4,
    trust_markup: bool = True,
    max_broadcast_nodes: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add each page's article as `text`: one line per block, with whitespace collapsed and HTML entities decoded.

    Args:
        pages: A DataFrame with `url` and `html`. Other columns pass through, except `text`, which is overwritten.
        threshold: Prune a subtree if nothing in it reaches this fraction of the page's highest content importance.
        trust_markup: Also drop link lists and elements marked up as menus, adverts, comments or similar.
            Entropy cannot distinguish these from an article if they vary between pages, or if a host
            has only one page.
        max_broadcast_nodes: Larger trees are joined to the pages, which shuffles them. Does not affect the result.

    Null or empty HTML produces empty text. A page whose URL is null or has no host is treated as its own
    site. Duplicate rows get the same text, and entropy pruning removes no text from a site of identical pages.
    """
    configure_arrow_batch_size(pages.sparkSession)
    html = text_or_empty(col(ROW_COLUMN)["html"])
    host = nullif(
        lower(regexp_extract(col(ROW_COLUMN)["url"], _HOST_PATTERN, 1)), lit("")
    )
    df = wrap_in_struct(pages).withColumns(
        {"html": html, "site": coalesce(host, sha1(html))}
    )
    tree, num_nodes = materialize_and_count(build_site_style_tree(df))

    broadcast_nodes = {}
    if num_nodes <= max_broadcast_nodes:
        broadcast_nodes = {node: tuple(fields) for node, *fields in tree.collect()}
        df = df.withColumn(
            "nodes", array().cast(f"array<{tree.schema.simpleString()}>")
        )
    else:
        df = _with_page_nodes(df, tree)

    @arrow_udf("string")
    def extract_articles(sites: pa.Array, htmls: pa.Array, nodes: pa.Array) -> pa.Array:
        def extract_from_page(
            site: pa.Scalar, html: pa.Scalar, page_nodes: pa.Scalar
        ) -> str:
            node_stats = broadcast_nodes or {
                entry.pop("node"): tuple(entry.values())
                for entry in page_nodes.as_py() or ()
            }
            return extract_article_text(
                parse_page(html.as_py(), site.as_py()),
                node_stats,
                threshold,
                trust_markup,
            )

        return pa.array(map(extract_from_page, sites, htmls, nodes), pa.string())

    return unwrap_struct(df, text=extract_articles("site", "html", "nodes"))


def build_site_style_tree(pages: DataFrame) -> DataFrame:
    """Compute the `SiteNode` fields for each `node` that appears in the `html` of multiple pages of a `site`."""
    is_style = col("chars") == 0
    doc_freq = col("count")
    page_count = F.sum(when(is_style, doc_freq))

    def normalised_entropy(weight: Column) -> Column:
        mean_log_freq = try_divide(F.sum(weight * ln(doc_freq)), F.sum(weight))
        return F.round(1 - try_divide(mean_log_freq, ln(page_count)), 9)

    metrics = SiteNode(
        styles=count_if(is_style),
        presentation=normalised_entropy(when(is_style, doc_freq)),
        content=normalised_entropy(col("chars") * doc_freq),
        mean_chars=F.sum(col("chars") * doc_freq) / page_count,
    )
    return (
        _extract_node_features(pages)
        .groupBy("node", "feature", "chars")
        .count()
        .groupBy("node")
        .agg(
            page_count.alias("pages"),
            *(metric.alias(name) for name, metric in metrics._asdict().items()),
        )
        .filter(col("pages") > 1)
        .drop("pages")
    )


def _page_key() -> Column:
    return xxhash64("site", "html").alias("page")


def _extract_node_features(pages: DataFrame) -> DataFrame:
    """For each `page` and `node`, emit one hashed `feature` for its style (`chars` = 0) and one per distinct line."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_PER_BATCH):
                records = []
                for page, site, html in zip(
                    *batch.slice(start, _PAGES_PER_BATCH).to_pydict().values()
                ):
                    for element in parse_page(html, site).elements:
                        records.append(
                            (page, element.node, hash_text(" ".join(element.style)), 0)
                        )
                        records += [
                            (page, element.node, hash_text(line), len(line))
                            for line in set(element.lines)
                        ]
                columns = [pa.array(column, pa.int64()) for column in zip(*records)]
                yield pa.record_batch(columns, ["page", "node", "feature", "chars"])

    schema = "page bigint, node bigint, feature bigint, chars bigint"
    return pages.select(_page_key(), "site", "html").mapInArrow(
        extract_features, schema
    )


def _with_page_nodes(pages: DataFrame, tree: DataFrame) -> DataFrame:
    """Add a `nodes` column holding the site style tree nodes that appear in each page."""
    page_nodes = materialize(
        _extract_node_features(pages)
        .filter(col("chars") == 0)
        .select("page", "node")
        .distinct()
    )
    nodes_by_page = (
        salted_join(page_nodes, tree, ["node"])
        .groupBy("page")
        .agg(collect_list(struct(tree.columns)).alias("nodes"))
    )
    return salted_join(pages.select("*", _page_key()), nodes_by_page, ["page"], "left")
