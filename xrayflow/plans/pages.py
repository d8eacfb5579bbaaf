"""Jobs over stored web pages ``(page_id, url, html)``: visible text and chosen sections."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from xrayflow.functions import html_text
from xrayflow.session import ship_package
from xrayflow.tables import read_table


def visible_text(html):
    """Column of the visible text of an HTML column (an Arrow-batched Python function)."""
    @pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: None if h is None else html_text.visible_text(h))
    return run(html)


def clean_html(spark: SparkSession, tables: str) -> DataFrame:
    """Visible text of each stored page: no scripts, styles, comments or tags, references decoded."""
    ship_package(spark)
    pages = read_table(spark, tables, "pages").select("page_id", "html")
    return pages.select("page_id", visible_text(F.col("html")).alias("text"))


@dataclass(frozen=True)
class SectionRule:
    """Take the text of ``tag`` elements (optionally with ``attribute`` holding ``value``)
    from pages whose host is ``site`` or lies below it ('*' for any) and whose title matches ``title``."""
    section: str
    tag: str
    attribute: str | None = None
    value: str | None = None
    site: str = "*"
    title: str | None = None


# Sections taken from every page unless a caller passes its own rules.
DEFAULT_RULES = (
    SectionRule("headline", "h1"),
    SectionRule("body", "article"),
    SectionRule("navigation", "nav"),
    SectionRule("footer", "footer"),
    SectionRule("advert", "div", "class", "ad"),
)

SECTION_SCHEMA = "array<struct<section:string,selector:string,n:int,text:string>>"


def extract_sections(pages: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """``(page_id, url, site, title, section, selector, n, text)`` for every matched element.

    Rules are configuration (a short list), sent with the function; each page is parsed
    once, and only the rules whose site and title fit it are kept.
    """
    ship_package(pages.sparkSession)
    rules = tuple(rules)
    selectors = [(r.tag, r.attribute, r.value) for r in rules]

    def describe(r):
        return r.tag + ("" if r.attribute is None else f"[{r.attribute}~={r.value}]")

    @pandas_udf(SECTION_SCHEMA)
    def sections(url: pd.Series, html: pd.Series) -> pd.Series:
        out = []
        for u, h in zip(url, html):
            title, found = html_text.page_sections(h, selectors)
            host = html_text.host_of(u)
            counts: dict[int, int] = {}
            rows = []
            for i, text in found:
                r = rules[i]
                if r.site != "*" and host != r.site and not host.endswith(f".{r.site}"):
                    continue
                if r.title is not None and not re.search(r.title, title):
                    continue
                counts[i] = counts.get(i, 0) + 1
                rows.append({"section": r.section, "selector": describe(r), "n": counts[i] - 1, "text": text})
            out.append(rows)
        return pd.Series(out)

    parsed = pages.select("page_id", "url", F.parse_url("url", F.lit("HOST")).alias("site"),
                          sections(F.col("url"), F.col("html")).alias("s"))
    return (parsed.select("page_id", "url", "site", F.explode("s").alias("e"))
            .select("page_id", "url", "site", "e.section", "e.selector", "e.n", "e.text"))


def extract_page_sections(spark: SparkSession, tables: str) -> DataFrame:
    """Headline, body, navigation, footer and advert text of every stored page."""
    return extract_sections(read_table(spark, tables, "pages").select("page_id", "url", "html"))
