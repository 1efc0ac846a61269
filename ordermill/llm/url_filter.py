"""Classify URLs using a small set of site rules and a block list of any size.

The list is indexed in a blocked Bloom filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007) at two bytes per URL. Probing a single block rules out most pages, and only possible hits are
checked against the full list with an exact hash join. Only built-in Spark SQL functions are used.

A null or empty URL has an empty host and path and is allowed. Long URLs are not truncated. Duplicate rows and
rows with a null id each get a verdict, and ties between rules go to the first. Extra columns are ignored. An
empty list blocks nothing, and empty input produces empty output.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    translate,
    when,
    xxhash64,
)

from ordermill.functions.logic import all_of
from ordermill.operators.lookup import lookup
from ordermill.scratch import materialize

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking query parameters, which don't affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)\A(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"
# A block is one cache line of eight 64-bit words. Each URL sets one bit per word.
_BLOOM_WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first ``://`` and the path; empty if null or missing ``://``."""
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return _url_part(url, 2)


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(
        coalesce(url.cast("string"), lit("")), _URL_PARTS_PATTERN, group
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    Removes the scheme, user info, ``www.``, default port, fragment, tracking parameters, ``.`` segments and
    redundant slashes, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"(?s)\A(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    segments = F.filter(
        split(url_path(url), "/"), lambda segment: ~segment.isin("", ".")
    )
    parameters = F.filter(
        split(_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(
        host != "",
        concat_ws("?", concat(host, lit("/"), array_join(segments, "/")), query),
    )


@dataclass(frozen=True)
class BlockList:
    """The distinct blocked ``canonical_url`` values and their Bloom filter, stored as one row per non-empty block."""

    urls: DataFrame
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, blocked_urls: DataFrame, bits_per_url: float = 16) -> Self:
        """Build a block list from the ``url`` column, dropping duplicates and entries without a host."""
        urls = materialize(
            blocked_urls.select(canonical_url(col("url")).alias("canonical_url"))
            .distinct()
            .dropna()
        )
        block_count = max(
            math.ceil(urls.count() * bits_per_url / (64 * len(_BLOOM_WORD_COLUMNS))), 1
        )
        blocks = urls.groupBy(_bloom_block_index(block_count)).agg(
            *(bit_or(_bloom_bit_mask(word)).alias(word) for word in _BLOOM_WORD_COLUMNS)
        )
        return cls(urls, materialize(blocks), block_count)

    def probe(self, df: DataFrame) -> DataFrame:
        """Add ``possible_hit``, which is true for every listed ``canonical_url`` and for a few false positives."""
        probed = lookup(
            df.select("*", _bloom_block_index(self.block_count)), self.blocks, ["block"]
        )
        all_bits_set = all_of(
            col(word).bitwiseAND(_bloom_bit_mask(word)) != 0
            for word in _BLOOM_WORD_COLUMNS
        )
        is_possible_hit = (all_bits_set & col("canonical_url").isNotNull()).eqNullSafe(
            True
        )
        return probed.select(*df.columns, is_possible_hit.alias("possible_hit"))

    def confirm(self, candidates: DataFrame) -> DataFrame:
        """Add the exact-match flag ``listed``. URLs are deduplicated first so hot keys don't skew the list join."""
        candidate_urls = (
            candidates.select("canonical_url").distinct().hint("shuffle_hash")
        )
        confirmed = self.urls.join(
            candidate_urls, "canonical_url", "left_semi"
        ).withColumn("listed", lit(True))
        return lookup(candidates, confirmed, ["canonical_url"]).fillna(
            {"listed": False}
        )


def _bloom_block_index(block_count: int) -> Column:
    return pmod(xxhash64("canonical_url"), lit(block_count)).alias("block")


def _bloom_bit_mask(word: str) -> Column:
    position = pmod(xxhash64(xxhash64("canonical_url"), lit(word)), lit(64))
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def classify_urls(
    pages: DataFrame, block_list: BlockList, rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Return an allow or block verdict for each row of ``pages`` (``page_id``, ``url``).

    The longest matching ``rule`` determines the ``verdict``. If no rule matches, it is ``block`` for a ``listed``
    URL and ``allow`` otherwise.
    """
    url = col("url")
    url_columns = (
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    probed = materialize(block_list.probe(pages.select("page_id", *url_columns)))
    bloom_misses = probed.where(~col("possible_hit")).withColumn("listed", lit(False))
    checked = bloom_misses.unionByName(block_list.confirm(probed.where("possible_hit")))

    rule_matches = (
        when(
            rule.fits(col("host"), col("path")),
            array(lit(rule.name), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    decision = coalesce(
        *rule_matches, array(lit(None), when(col("listed"), "block").otherwise("allow"))
    )
    decision_columns = (decision[0].alias("rule"), decision[1].alias("verdict"))
    return checked.select(
        "page_id",
        "host",
        "path",
        *decision_columns,
        "canonical_url",
        "possible_hit",
        "listed",
    )
