"""Link extraction and URL resolution as Column expressions.

A link is the value after ``src=`` or ``href=`` (lower case, any character
before it) in double or single quotes, at least one character long.
Anchors (``#``), ``javascript:`` and ``mailto:`` values are dropped.  Nothing
is decoded or trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lower-case src/href attribute with a double- or single-quoted value (group 1 keeps the quotes).
LINK_PATTERN = r"""(?:src|href)=("[^"]+"|'[^']+')"""
# Values that are not links to pages.
SKIPPED_PREFIXES = ("#", "javascript:", "mailto:")
# scheme://host[:port] at the start of an absolute URL.
URL_PARTS = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/:?#]*)(?::([0-9]*))?"


def quoted_links(html: Column) -> Column:
    """Array of the link values in ``html`` (quotes removed, skipped prefixes dropped)."""
    found = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(LINK_PATTERN), 1)
    values = F.transform(found, lambda q: F.substring(q, F.lit(2), F.length(q) - 2))

    def keep(v: Column) -> Column:
        cond = F.lit(True)
        for p in SKIPPED_PREFIXES:
            cond = cond & ~v.startswith(p)
        return cond

    return F.filter(values, keep)


def url_scheme(url: Column) -> Column:
    return F.nullif(F.regexp_extract(url, URL_PARTS, 1), F.lit(""))


def url_host(url: Column) -> Column:
    return F.when(url_scheme(url).isNotNull(), F.regexp_extract(url, URL_PARTS, 2))


def host_base(url: Column) -> Column:
    """``scheme://host`` plus ``:port`` unless the port is absent or 80."""
    port = F.regexp_extract(url, URL_PARTS, 3)
    suffix = F.when((port == "") | (port == "80"), F.lit("")).otherwise(F.concat(F.lit(":"), port))
    return F.when(url_scheme(url).isNotNull(), F.concat(url_scheme(url), F.lit("://"), url_host(url), suffix))


def resolve_link(url: Column, link: Column) -> Column:
    """``link`` made absolute against the page ``url`` it was found on.

    ``//x`` takes the page's scheme; ``/x`` joins the host base; ``http:`` and
    ``https:`` links stay; anything else replaces the text after the url's
    last ``/`` (or follows ``url + '/'`` when the url has no path).
    """
    after_scheme = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(.*)$", 1)
    directory = F.when(after_scheme.contains("/"), F.regexp_replace(url, r"[^/]*$", "")).otherwise(F.concat(url, F.lit("/")))
    return (
        F.when(link.startswith("//"), F.concat(url_scheme(url), F.lit(":"), link))
        .when(link.startswith("/"), F.concat(host_base(url), link))
        .when(link.startswith("http:") | link.startswith("https:"), link)
        .otherwise(F.when(url_scheme(url).isNotNull(), F.concat(directory, link)))
    )


def is_html(headers: Column) -> Column:
    """True when the ``Content-Type`` header holds the whole word ``text/html`` (case-sensitive)."""
    ct = F.try_element_at(headers, F.lit("Content-Type"))
    return F.coalesce(ct.isNotNull() & (ct != "") & ct.rlike(r"\btext/html\b"), F.lit(False))
