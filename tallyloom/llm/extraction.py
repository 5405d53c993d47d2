"""Extract the main text of web pages by wrapper induction, treating text shared across a host's pages as boilerplate.

Each layout is aligned with its host's most common layout, which maps nodes from all pages to shared *slots*. Text
hashes are then counted per slot across the host. No task holds more than one batch of pages at a time.
"""

import json
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.articles import article, outline
from tallyloom.llm.corpus import store, store_result
from tallyloom.llm.tree_matching import assign_slots
from tallyloom.operators.joins import join_aggregate

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
_TEXT_SCHEMA = (
    "struct<node: int, hash: bigint, chars: int, prose: double, opens: boolean>"
)


def extract_main_text(pages: DataFrame, constant_share: float = 0.75) -> DataFrame:
    """Return the article ``text`` and ``n_chars`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The article is anchored on the slot whose prose varies most across pages. Ties are broken by the most content on the
    page, then by document order. Class names that suggest menus, adverts or comments penalise a slot but never remove
    the anchor. Within the article, a container is dropped if most of its text also appears on other pages. An
    individual text is dropped if it appears on at least ``constant_share`` of the host's distinct pages, with one added
    to the page count because two articles may legitimately share a paragraph. Character references are decoded,
    whitespace within a block is collapsed to one space, and blocks are joined by newlines.

    Null or empty HTML produces an empty string. Pages without a URL are grouped as one host. Duplicate pages, including
    duplicate rows, do not cause their article to be treated as boilerplate. Extra columns are ignored, pages have no
    limit on length, depth or width, and empty input produces no rows.
    """
    host = F.regexp_extract(
        F.lower(F.coalesce("url", F.lit(""))), _HOST_PATTERN, 1
    ).alias("host")
    host_pages = pages.select(F.col("page_id").cast("bigint"), "url", "html", host)
    host_pages = host_pages.withColumn("page", F.xxhash64("host", "html"))
    wrappers = store_result(
        partial(_induce_page_wrappers, host_pages, constant_share), "page-wrappers"
    )
    text = F.udf(article, "string", useArrow=True)("html", "host", "wrapper").alias(
        "text"
    )
    # Parsing is expensive relative to the data size, so set an explicit partition count to prevent AQE coalescing.
    num_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_wrappers = host_pages.repartition(num_partitions, "page").join(
        wrappers.hint("merge"), "page", "left"
    )
    return with_wrappers.select("page_id", "url", text).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def _induce_page_wrappers(hosted: DataFrame, constant_share: float) -> DataFrame:
    """Build a ``wrapper``, the slot rule for each node, for every distinct ``page`` that contains text."""
    outline_col = F.udf(
        outline, f"struct<tree: string, texts: array<{_TEXT_SCHEMA}>>", useArrow=True
    )("html", "host")
    outlines = store(
        hosted.select("page", "host", outline_col.alias("it")).select(
            "page", "host", "it.*"
        ),
        "outlines",
    )
    outlines = outlines.filter("size(texts) > 0").withColumn(
        "layout", F.xxhash64("host", "tree")
    )
    outlines = outlines.dropDuplicates(["page"])

    layouts = outlines.groupBy("host", "layout", "tree").count()
    base_layouts = layouts.groupBy("host").agg(
        F.expr("max_by(tree, (count, layout)) AS base"), F.expr("sum(count) AS pages")
    )
    align_udf = F.udf(
        lambda *trees: assign_slots(*map(json.loads, trees)),
        "array<bigint>",
        useArrow=True,
    )
    aligned = join_aggregate(layouts, base_layouts, ["host"]).withColumn(
        "slots", align_udf("tree", "base")
    )
    layout_slots = aligned.selectExpr(
        "layout", "pages", "transform(slots, slot -> xxhash64(host, slot)) AS slots"
    )
    layout_slots = store(layout_slots, "aligned-layouts")

    texts = outlines.join(layout_slots, "layout").selectExpr(
        "pages", "slots", "inline(texts)"
    )
    slot_rules = _infer_slot_rules(
        texts.selectExpr("*", "slots[node] AS slot"), constant_share
    )
    node_rules = join_aggregate(
        layout_slots.selectExpr("layout", "posexplode(slots) AS (node, slot)"),
        slot_rules,
        ["slot"],
    )
    wrapper = F.collect_list(
        F.struct("node", "variety", "recurring", "constants")
    ).alias("wrapper")
    return join_aggregate(
        outlines, node_rules.groupBy("layout").agg(wrapper), ["layout"]
    ).select("page", "wrapper")


def _infer_slot_rules(texts: DataFrame, constant_share: float) -> DataFrame:
    """Compute each slot's ``variety`` score, ``recurring`` flag and boilerplate text hashes (``constants``).

    A constant must appear on most pages, so a host cannot have many more constants than its average page has texts.
    """
    # Sum as decimals so the result does not depend on aggregation order.
    prose_sum = (
        F.sum(F.col("prose").cast("decimal(24, 8)")).cast("double").alias("prose")
    )
    text_counts = texts.groupBy("slot", "pages", "hash", "chars").agg(
        F.count("*").alias("holders"), F.count_if("opens").alias("opened"), prose_sum
    )
    return text_counts.groupBy("slot").agg(
        F.expr(
            "double(sum(CAST(prose / holders / holders AS decimal(24, 8)))) / sum(opened) AS variety"
        ),
        F.expr("sum(chars * IF(holders > 1, holders, -1)) >= 0 AS recurring"),
        F.expr(
            f"collect_list(hash) FILTER (WHERE holders >= {constant_share} * (pages + 1)) AS constants"
        ),
    )
