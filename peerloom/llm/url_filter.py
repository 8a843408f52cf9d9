"""URL filtering with a small rule set and a blocklist of any size. Uses only built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    try_url_decode,
    when,
)

from peerloom.functions.scratch import materialize
from peerloom.functions.skew import join_spread
from peerloom.llm.bloom import MAX_FILTER_BYTES, BlockedBloomFilter

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM = r"^(utm_[^=]*|fbclid|gclid|msclkid|ref)(=|$)"


@dataclass(frozen=True)
class Rule:
    """An allow or block `verdict` for URLs with the prefix `path` on `host` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"A rule's verdict is allow or block, not {self.verdict!r}"
            )


def evaluate_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add the `host`, `path` and `canonical_url` of each row's `url`, and an allow or block `verdict`.

    The longest matching rule takes precedence, with ties broken by input order, and is named in `rule`. If none
    matches, a page is blocked when `is_listed` is true: its canonical URL matches that of a `url` in `blocklist`.

    The blocklist is broadcast as a blocked Bloom filter of at most `max_filter_bytes`. Only pages
    flagged as `possible_hit` are shuffled for the exact join, which removes false positives.
    A blocklist too large for the filter increases the shuffle but does not change any verdict.

    A null URL, or one without `://`, has an empty host and path and a null canonical URL; it is allowed as a page
    and ignored as a blocklist entry. Duplicate pages are each evaluated, and duplicate blocklist entries have no
    effect. URLs are never truncated. Empty input returns no rows, and an empty blocklist blocks nothing.
    Existing columns with the same names as the added ones are overwritten.
    """
    blocked_urls = materialize(
        blocklist.select(canonical_url(col("url")).alias("canonical_url"))
        .dropna()
        .distinct()
    )
    bloom = BlockedBloomFilter(
        blocked_urls, "canonical_url", blocked_urls.count(), max_filter_bytes
    )

    url = col("url")
    parsed = pages.withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "canonical_url": canonical_url(url),
        }
    )
    probed = bloom.probe(parsed.drop("is_listed"), "possible_hit")
    checked_candidates = join_spread(
        probed.where("possible_hit"),
        blocked_urls.withColumn("is_listed", lit(True)),
        ["canonical_url"],
        "left",
    )
    all_pages = probed.where("NOT possible_hit").unionByName(
        checked_candidates, allowMissingColumns=True
    )

    is_listed = col("is_listed").isNotNull()
    rule = _match_longest_rule(rules)
    verdict = coalesce(rule["verdict"], when(is_listed, "block").otherwise("allow"))
    return all_pages.withColumns(
        {"is_listed": is_listed, "rule": rule["name"], "verdict": verdict}
    )


def extract_host(url: Column) -> Column:
    """Extract the text from the first `://` to the next `/`, `?` or `#`, lowercasing A-Z; empty if absent."""
    return translate(_part(url, "://([^/?#]*)"), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to a `?` or `#`."""
    return _part(url, "://[^/?#]*([^?#]*)")


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, default port, `www.` or `m.` prefix, trailing dot in the host, duplicate
    and trailing slashes, index file, tracking parameters and fragment. Resolves `.` and `..` segments,
    decodes unnecessary escapes in the path, and sorts the remaining query parameters.
    """
    host = regexp_replace(
        extract_host(url), r"^(.*@)?((www[0-9]*|m)\.(?=.*\..))?|\.?(:80|:443)?$", ""
    )
    path = regexp_replace(
        _remove_dot_segments(_percent_decode(extract_path(url))),
        r"/(index\.(html?|php))?$",
        "",
    )
    parameters = F.filter(
        split(_part(url, r"://[^?#]*+\??([^#]*)"), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(
        url.rlike("^(?s)(?>.*?://)[^/?#]"), concat_ws("?", concat(host, path), query)
    )


def _percent_decode(path: Column) -> Column:
    """Decode percent escapes except for `/`, `?`, `#` and `%`. Paths with invalid UTF-8 escapes are unchanged."""
    escaped = regexp_replace(path, "%(?=2[35]|(?![0-9A-Fa-f]{2}))", "%25")
    escaped = regexp_replace(
        regexp_replace(escaped, "%([23])[Ff]", "%25$1F"), r"\+", "%2B"
    )
    decoded = try_url_decode(escaped)
    return when(
        path.contains("%") & ~decoded.contains("\N{REPLACEMENT CHARACTER}"), decoded
    ).otherwise(path)


def _remove_dot_segments(path: Column) -> Column:
    """Drop empty and `.` segments, and each `..` together with the segment before it."""
    subpaths = split(regexp_replace(path, r"/\.?(?=/|\z)", ""), r"/\.\.(?=/|\z)")
    return aggregate(
        subpaths,
        lit(""),
        lambda acc, subpath: concat(regexp_replace(acc, r"/[^/]*+\z", ""), subpath),
    )


def _part(url: Column, pattern: str) -> Column:
    return regexp_extract(coalesce(url, lit("")), pattern, 1)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest rule matching a row's `host` and `path`, or null."""
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
