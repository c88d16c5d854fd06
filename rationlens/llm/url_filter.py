"""URL filtering in pure Spark SQL, using a small set of host and path rules and a block list of any size."""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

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

from rationlens.functions.columns import with_computed_columns
from rationlens.operators.joins import join_lookup
from rationlens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Each Bloom filter block is a cache line of eight 64-bit words. A URL sets one bit in each word of its block.
WORDS_PER_BLOCK = 8
BITS_PER_URL = 16
# The filter is broadcast, so its bit array is capped at 32 MB. Beyond 16 million listed URLs, more false
# positives reach the exact join, but the results are unchanged.
MAX_BLOCKS = 2**19

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking query parameters, which do not identify the page.
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths starting with ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty without ``://``."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path: everything after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, default port, ``www.``, trailing slash, fragment and tracking parameters, and sorts
    the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(
        host != "", concat_ws("?", concat(host, rtrim(url_path(url), lit("/"))), query)
    )


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter stored as a table of nonzero blocks. Each probe reads one block in a single broadcast lookup."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, df: DataFrame, bits_per_url: float = BITS_PER_URL
    ) -> "BlockedBloomFilter":
        """Build a filter from the ``canonical`` column."""
        num_blocks = min(
            max(1, math.ceil(df.count() * bits_per_url / (64 * WORDS_PER_BLOCK))),
            MAX_BLOCKS,
        )
        words = [bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items()]
        return cls(
            materialize(
                df.groupBy(_bloom_block_index(num_blocks).alias("block")).agg(*words),
                "bloom_filter",
            ),
            num_blocks,
        )

    def probe(self, df: DataFrame) -> DataFrame:
        """Add ``possible_hit``, which is false only if the row's ``canonical`` is definitely not in the filter."""
        all_set = reduce(
            Column.__and__,
            [
                col(word).bitwiseAND(mask) != 0
                for word, mask in _bloom_bit_masks().items()
            ],
        )
        is_hit = col("canonical").isNotNull() & coalesce(all_set, lit(False))
        joined_df = df.join(
            broadcast(self.blocks),
            _bloom_block_index(self.block_count) == col("block"),
            "left",
        )
        return joined_df.select(*df.columns, is_hit.alias("possible_hit"))


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    bits_per_url: float = BITS_PER_URL,
) -> DataFrame:
    """Classify each row by its ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``listed``.

    The longest matching rule applies; ties go to the earlier rule. If none matches, ``rule`` is null and the page is
    blocked if it is ``listed``, meaning its canonical URL matches that of a ``url`` in ``block_list``. A Bloom filter
    rules out most pages map-side, so only candidate matches are shuffled for the exact join.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed; in the block list it is ignored.
    Duplicate pages are preserved, block list entries are deduplicated, and either input may be empty.
    """
    url = col("url")
    listed_df = materialize(
        block_list.select(canonical_url(url).alias("canonical")).dropna().distinct(),
        "block_list",
    )
    nested_df = pages.drop("host", "path", "rule", "verdict", "listed").select(
        struct("*").alias("page"), "url"
    )
    parsed_df = with_computed_columns(
        nested_df,
        {"host": url_host(url), "path": url_path(url), "canonical": canonical_url(url)},
    )
    probed_df = BlockedBloomFilter.of(listed_df, bits_per_url).probe(parsed_df)

    # Look up each distinct URL once so that frequently crawled pages do not skew the join.
    candidates_df = probed_df.where("possible_hit")
    confirmed_df = (
        candidates_df.select("canonical")
        .distinct()
        .join(listed_df.hint("shuffle_hash"), "canonical", "left_semi")
    )
    checked_df = join_lookup(
        candidates_df,
        materialize(confirmed_df.withColumn("listed", lit(True)), "hits"),
        ["canonical"],
        "left",
    )
    combined_df = checked_df.unionByName(
        probed_df.where("NOT possible_hit"), allowMissingColumns=True
    )

    rule = _match_longest_rule(rules, col("host"), col("path"))
    is_listed = col("listed").isNotNull()
    verdict = coalesce(rule["verdict"], when(is_listed, BLOCK).otherwise(ALLOW))
    return combined_df.select(
        "page.*",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        is_listed.alias("listed"),
    )


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    matches = [
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _bloom_block_index(block_count: int) -> Column:
    return pmod(xxhash64("canonical"), block_count)


def _bloom_bit_masks() -> dict[str, Column]:
    """Return a single-bit mask per block word, each selected by six bits of a second hash of ``canonical``."""
    return {
        f"word_{word}": expr(
            f"shiftleft(1L, int(shiftright(xxhash64(1, canonical), {6 * word}) & 63))"
        )
        for word in range(WORDS_PER_BLOCK)
    }
