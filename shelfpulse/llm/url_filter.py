"""URL filtering with host and path rules and a blocklist of arbitrary size."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from shelfpulse.workspace import stage

ALLOW, BLOCK = "allow", "block"

# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"

# A Bloom filter block is one cache line of eight 64-bit lanes, and a URL sets one bit per lane.
# At 32 URLs per block, the false positive rate is about 0.1%. MAX_BLOCKS caps the filter at 64 MB.
N_LANES = 8
URLS_PER_BLOCK = 32
MAX_BLOCKS = 1 << 20


class UrlRule(NamedTuple):
    """A rule that allows or blocks the path prefix ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``, or ''."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return translate(_extract_url_part(url, r"://([^/?#]*)"), letters.upper(), letters)


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``, or '' if there is none."""
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, ``www.``, default ports, trailing slashes, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = rtrim(url_path(url), lit("/"))
    query_params = F.filter(
        split(_extract_url_part(url, r"://[^?#]*\?([^#]*)"), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


def _extract_url_part(url: Column, pattern: str) -> Column:
    return regexp_extract(coalesce(url, lit("")), pattern, 1)


def flag_bloom_candidates(
    df: DataFrame, blocklist: DataFrame, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Add ``_may_be_listed``, which is false only if ``_canonical`` is not in ``blocklist``.

    The Bloom filter is a broadcast table of at most ``max_blocks`` blocks. Exceeding its capacity
    only raises the false positive rate.
    """
    n_blocks = min(blocklist.count() // URLS_PER_BLOCK + 1, max_blocks)
    block_id = pmod(xxhash64("_canonical"), lit(n_blocks))
    masks = {
        f"_lane{lane}": expr(
            f"shiftleft(1L, int(xxhash64(1, _canonical) >> {6 * lane} & 63))"
        )
        for lane in range(N_LANES)
    }
    lane_aggs = (bit_or(mask).alias(lane) for lane, mask in masks.items())
    bloom_filter = blocklist.groupBy(block_id.alias("_block")).agg(*lane_aggs)
    all_bits_set = reduce(
        and_, (col(lane).bitwiseAND(mask) != 0 for lane, mask in masks.items())
    )
    probed = df.withColumn("_block", block_id).join(
        broadcast(bloom_filter), "_block", "left"
    )
    return probed.withColumn("_may_be_listed", all_bits_set.eqNullSafe(True)).drop(
        "_block", *masks
    )


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``listed``, ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    The longest matching rule sets the verdict, with ties going to the first. If no rule matches, a
    page is blocked when its canonical URL equals that of a ``url`` in ``blocklist``. A blocked
    Bloom filter prefilters the pages, so only candidates are shuffled for the exact join. Both join
    inputs come directly from a scan, which lets adaptive query execution split skewed URLs.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed. Such URLs and
    duplicates are ignored in the blocklist. All pages are retained regardless of id, and either
    input may be empty.
    """
    canonical = canonical_url(col("url"))
    blocked_urls = stage(
        blocklist.select(canonical.alias("_canonical")).dropna().distinct(), "blocklist"
    )
    normalized = pages.drop("listed").withColumn("_canonical", canonical)
    probed = flag_bloom_candidates(normalized, blocked_urls, max_blocks)

    lookup = blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    candidates = probed.filter("_may_be_listed").join(lookup, "_canonical", "left")
    non_candidates = probed.filter("not _may_be_listed").withColumn(
        "listed", lit(False)
    )
    flagged = non_candidates.unionByName(candidates).drop(
        "_canonical", "_may_be_listed"
    )

    url = col("url")
    is_listed = col("listed").eqNullSafe(True)
    parsed = flagged.withColumns(
        {"listed": is_listed, "host": url_host(url), "path": url_path(url)}
    )
    rule = _longest_matching_rule(rules, col("host"), col("path"))
    verdict = coalesce(rule["verdict"], when(is_listed, BLOCK).otherwise(ALLOW))
    return parsed.withColumns({"rule": rule["name"], "verdict": verdict})


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path).alias("name")
        return when(is_match, struct(name, lit(rule.verdict).alias("verdict")))

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    null_rule = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, longest_first), null_rule)
