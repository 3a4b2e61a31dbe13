"""Column expressions for parsing and canonicalizing URLs and extracting a page's alias links."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Tracking query parameters, which only identify the traffic source.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|$)"

_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"

# One pair of patterns per alias link type: the HTML tag, and the target URL within that tag.
_ALIAS_LINK_PATTERNS = (
    (
        r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*""",
        r"""(?i)\shref\s*=\s*+["']?\s*+([^"'\s]+)""",
    ),
    (
        r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*""",
        r"""(?i)\burl\s*=\s*+["']?([^"'\s]+)""",
    ),
)


def _part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`; empty if there is none."""
    return translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _part(url, 2)


def extract_normalized_host(url: Column) -> Column:
    """Extract the host, stripping any userinfo, default port and trailing dot."""
    return regexp_replace(extract_host(url), r"^.*@|\.?(:(80|443))?$", "")


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of URL variants that typically redirect to each other, or null if there is no host.

    Ignores the scheme, `www.` and `m.` prefixes, empty and dot segments, a trailing index file, tracking parameters,
    the order of the remaining parameters and the fragment.
    """

    def resolve_segment(path: Column, segment: Column) -> Column:
        resolved = when(segment == "..", regexp_replace(path, r"/[^/]*$", "")).when(
            segment.isin("", "."), path
        )
        return resolved.otherwise(concat(path, lit("/"), segment))

    host = nullif(
        regexp_replace(extract_normalized_host(url), r"^(www|m)\.(?=.*\.)", ""), lit("")
    )
    path = regexp_replace(
        aggregate(split(extract_path(url), "/"), lit(""), resolve_segment),
        r"/index\.(html?|php)$",
        "",
    )
    query_params = F.filter(
        split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    return concat(
        host,
        concat_ws(
            "?", path, nullif(array_join(sort_array(query_params), "&"), lit(""))
        ),
    )


def _resolve_link(link: Column, base_url: Column) -> Column:
    """Resolve a link to an absolute URL. Return null if it is empty, or relative to a base URL with no host."""
    origin = concat(lit("https://"), nullif(extract_host(base_url), lit("")))
    path = extract_path(base_url)
    prefix = (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(link.startswith("//"), "https:")
        .when(link.startswith("/"), origin)
        .when(link.startswith("?"), concat(origin, path))
        .when(
            link.rlike("^[^#]"),
            concat(origin, regexp_replace(path, r"/[^/]*$", ""), lit("/")),
        )
    )
    return concat(prefix, replace(link, lit("&amp;"), lit("&")))


def extract_alias_links(html: Column, url: Column) -> Column:
    """Extract the URLs from a page's first canonical link and first meta refresh tag, ignoring comments and scripts."""
    markup = regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")
    links = [
        regexp_extract(regexp_extract(markup, tag_re, 0), url_re, 1)
        for tag_re, url_re in _ALIAS_LINK_PATTERNS
    ]
    return array_compact(
        transform(array(*links), lambda link: _resolve_link(link, url))
    )
