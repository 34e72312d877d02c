"""Choose the current weekly report link on fetched landing pages.

Anchors are found with regular expressions after comments and scripts are
removed; anchor text is the tag-free text pieces, each trimmed and joined,
with common entities decoded. All of it runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANCHOR = r"(?is)<a\b[^>]*>.*?</a>"
HREF_DOUBLE = r"""(?is)^<a\b[^>]*?\shref\s*=\s*"([^"]*)\""""
HREF_SINGLE = r"""(?is)^<a\b[^>]*?\shref\s*=\s*'([^']*)'"""
INNER = r"(?is)^<a\b[^>]*>(.*)</a>$"
EXCLUDED_YEARS = ("2013", "2011", "2000")
# Named and numeric entities decoded in anchor text and hrefs.
ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"),
            ("&nbsp;", " "), ("&amp;", "&"))


def decode_entities(c: Column) -> Column:
    for entity, char in ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def _strip_noise(html: Column) -> Column:
    no_comments = F.regexp_replace(html, r"(?s)<!--.*?-->", "")
    return F.regexp_replace(no_comments, r"(?is)<script\b.*?</script\s*>", "")


def anchors(html: Column) -> Column:
    """Array of ``struct(pos, href, text)`` for anchors that have an href."""
    found = F.regexp_extract_all(_strip_noise(html), F.lit(ANCHOR), 0)

    def one(a: Column, i: Column) -> Column:
        dq = F.regexp_extract(a, HREF_DOUBLE, 1)
        sq = F.regexp_extract(a, HREF_SINGLE, 1)
        has_dq = a.rlike(HREF_DOUBLE)
        has_sq = a.rlike(HREF_SINGLE)
        href = F.when(has_dq, dq).when(has_sq, sq)
        pieces = F.split(F.regexp_extract(a, INNER, 1), r"<[^>]*>")
        text = F.array_join(F.filter(F.transform(pieces, lambda p: F.trim(decode_entities(p))), lambda p: p != ""), "")
        return F.struct(i.alias("pos"), decode_entities(href).alias("href"), text.alias("text"))

    return F.filter(F.transform(found, one), lambda s: s["href"].isNotNull())


def select_report_link(pages: DataFrame) -> DataFrame:
    """Per page, the shortest candidate href (ties: first in the document).

    A candidate's href contains ``static-files`` and its text contains
    ``New Report`` but none of the archive years. A relative href gets the
    page's scheme and host. Pages without a candidate give status ``no_match``.
    """
    def candidate(s: Column) -> Column:
        ok = s["href"].contains("static-files") & s["text"].contains("New Report")
        for year in EXCLUDED_YEARS:
            ok = ok & ~s["text"].contains(year)
        return ok

    cands = F.filter(anchors(F.col("html")), candidate)
    best = F.array_min(F.transform(cands, lambda s: F.struct(F.length(s["href"]).alias("n"), s["pos"].alias("pos"),
                                                             s["href"].alias("href"))))
    origin = F.regexp_extract("url", r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)", 1)
    href = F.col("_best.href")
    link = F.when(href.startswith("http"), href).otherwise(F.concat(origin, href))
    out = pages.select("page_id", "url", best.alias("_best"))
    return out.select("page_id", F.when(F.col("_best").isNotNull(), link).alias("link"),
                      F.when(F.col("_best").isNotNull(), F.lit("ok")).otherwise(F.lit("no_match")).alias("status"))
