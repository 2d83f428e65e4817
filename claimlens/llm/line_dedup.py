"""Removal of boilerplate lines by how many pages of their own site carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.joins import join_per_key
from claimlens.sources.scratch import stored

_HIDDEN = r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->"
_BREAKS = r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|body|html)\b[^>]*>"


def visible_lines(html: Column) -> Column:
    """The text lines of a page: block tags break lines, other tags vanish, blank lines are left out."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), _HIDDEN, "\n")
    text = F.regexp_replace(F.regexp_replace(text, _BREAKS, "\n"), "<[^>]*>", "")
    lines = F.transform(F.split(text, r"[\r\n]+"), lambda line: F.trim(F.regexp_replace(line, r"\s+", " ")))
    return F.filter(lines, lambda line: line != "")


def site_of(url: Column) -> Column:
    """Host of ``url`` in lower case; null where there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def drop_site_boilerplate(pages: DataFrame, id_col: str, site_col: str, lines_col: str,
                          most_share: float = 0.3, least_carriers: int = 2) -> DataFrame:
    """``pages`` with ``lines_col`` freed of boilerplate, and the number ``dropped_lines`` (replaced if it exists).

    A line is boilerplate when more than ``most_share`` of its site's pages, and
    at least ``least_carriers`` of them, carry it. So a site's only page keeps
    all lines, as do pages without a site. A line counts once per page however often it stands
    there, and every occurrence is dropped. ``id_col`` is unique and not null;
    null lists stay null with nothing dropped.

    Only 128-bit keys of site and line are counted, after a partial count in
    each task, so a site with most of all pages is no bottleneck.
    """
    key = lambda site, line: F.struct(F.xxhash64(site, line).alias("a"), F.xxhash64(line, F.lit(1), site).alias("b"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.col(lines_col).alias("lines"))
    rows = rows.where(F.col("site").isNotNull())
    totals = rows.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    carried = rows.select("id", "site", F.explode(F.array_distinct("lines")).alias("line")).select(
        "id", "site", key(F.col("site"), F.col("line")).alias("key"))
    counts = carried.groupBy("site", "key").agg(F.count(F.lit(1)).alias("carriers"))
    common = join_per_key(counts, totals, "site").where(
        (F.col("carriers") > most_share * F.col("pages")) & (F.col("carriers") >= least_carriers)).select("key")
    drops = join_per_key(carried, common, "key").groupBy("id").agg(F.collect_set("key").alias("common_keys"))

    marked = pages.drop("dropped_lines").join(drops.withColumnRenamed("id", id_col), id_col, "left")
    kept = F.filter(F.col(lines_col), lambda line: ~F.array_contains("common_keys", key(F.col(site_col), line)))
    marked = marked.withColumn("kept_lines", F.when(F.col("common_keys").isNull(), F.col(lines_col)).otherwise(kept))
    dropped = F.coalesce(F.size(lines_col) - F.size("kept_lines"), F.lit(0))
    return marked.withColumn("dropped_lines", F.when(F.col(lines_col).isNull(), 0).otherwise(dropped)).withColumn(
        lines_col, F.col("kept_lines")).drop("kept_lines", "common_keys")


def page_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's text without the lines that are boilerplate on its site."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    pages = pages.select("page_id", "url", site_of(F.col("url")).alias("site"), visible_lines(F.col("html")).alias("lines"))
    pages = stored(pages, "page-lines")  # read three times: parse the HTML once
    cleaned = drop_site_boilerplate(pages, "page_id", "site", "lines")
    return cleaned.select("page_id", "url", "site", F.array_join("lines", "\n").alias("text"),
                          F.size("lines").alias("kept_lines"), "dropped_lines")
