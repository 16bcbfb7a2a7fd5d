"""Dropping lines that a site repeats on many of its pages.

A line's weight is the share of the site's pages that contain it.  Navigation,
notices and other boilerplate have a high share on their own site, however
rare they are elsewhere.  Near copies of a page count as one page: what only
they share is their content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urna.llm.near_dedup import near_duplicates
from urna.llm.store import intermediate_tables, stored, table

#: A line is boilerplate if more than this share of the site's pages has it.  Notices that a site puts on
#: some of its pages reach a twelfth and more, ordinary repeats stay under a twentieth; this lies between,
MAX_SHARE = 1 / 16
#: and more than one page: a line on a single page is not repeated.
MIN_PAGES = 2
#: A site with more than one in so many of all pages is dealt to as many tasks.
PARTS = 64


def _key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line))


def boilerplate_lines(
    docs: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES, site_col: str = "source", text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """Site and line keys of boilerplate; blank lines never are."""
    with intermediate_tables(docs.sparkSession):
        site = F.coalesce(F.col(site_col).cast("string"), F.lit(""))
        lines = F.filter(F.split(F.col(text_col).cast("string"), "\n"), lambda x: F.btrim(x) != "")
        groups = near_duplicates(docs, id_col, text_col).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("class_id").alias("group"))
        rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), site.alias("site"), F.array_distinct(F.transform(lines, _key)).alias("keys"))
        page = F.coalesce("group", F.xxhash64("keys"))
        pages = stored(rows.join(groups, "doc_id", "left").select("site", page.alias("page"), "keys"), "pages")
        totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
        having = pages.select("site", "page", F.explode("keys").alias("line")).distinct().groupBy("site", "line").agg(F.count("*").alias("having"))
        found = (
            having.where(F.col("having") >= min_pages)
            .join(totals, "site")
            .where(F.col("having") > max_share * F.col("pages"))
            .select("site", "line")
        )
        return stored(found, "boilerplate-lines", result=True)


def drop_boilerplate(
    docs: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES, site_col: str = "source", text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of the text; all rows and columns stay.

    A page on which every line is boilerplate ends up empty.  Pages without a site form
    one site.  Rows that share an id are one page to the shares, and each loses its own
    lines.  Null and empty texts stay as they are, and an empty table stays empty.
    """
    lines = boilerplate_lines(docs, max_share, min_pages, site_col, text_col, id_col)
    # At most mean lines a page / max_share for each site, whatever the number of pages.
    by_site = lines.groupBy("site").agg(F.collect_set("line").alias("drop"))

    # Sites with many pages are dealt to several tasks, each with its own copy of the site's few lines.
    pages = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
        F.coalesce(docs[site_col].cast("string"), F.lit("")).alias("site"),
        F.pmod(F.xxhash64(docs[id_col], docs[text_col]), F.lit(PARTS)).alias("part"),
    )
    sizes = stored(pages.groupBy("site").agg(F.count("*").alias("pages")), "site-sizes")
    total = sizes.agg(F.sum("pages")).first()[0] or 0
    large = F.broadcast(sizes.where(F.col("pages") > total / PARTS).select("site", F.lit(PARTS).alias("parts")))  # fewer than PARTS sites
    copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("parts", F.lit(1)).cast("bigint") - 1))
    by_site = by_site.join(large, "site", "left").select("site", "drop", copies.alias("part"))
    dealt = pages.join(large, "site", "left").withColumn("part", F.when(F.col("parts").isNull(), 0).otherwise(F.col("part")))
    joined = dealt.join(by_site, ["site", "part"], "left")

    field = F.col("doc").getField
    kept = F.filter(F.split(field(text_col), "\n"), lambda x: ~F.array_contains("drop", _key(x)))
    cleaned = F.when(F.col("drop").isNull() | field(text_col).isNull(), field(text_col)).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[(cleaned if c == text_col else field(c)).alias(c) for c in docs.columns])


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines taken out that its source repeats on over a sixteenth of its pages."""
    return drop_boilerplate(table(spark, folder, "documents"))
