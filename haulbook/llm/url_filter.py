"""Allow or block URLs by longest-match lookup in a broadcast trie of rules.

The trie is keyed by host labels from right to left, followed by path segments. Lookup cost depends on the number
of URL components rather than the number of rules, and the pages are never shuffled.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    struct,
    translate,
)

from haulbook.functions.columns import require_one_of
from haulbook.llm.blocks import MAX_BROADCAST_BYTES, iter_bounded_blocks
from haulbook.llm.workers import make_text_udf
from haulbook.operators.scratch import materialize

VERDICTS = ("allow", "block")

_URL = r"://([^/?#]*)([^?#]*)"
_RULE_TYPE = "struct<length: int, host_length: int, verdict: string, text: string>"
# Approximate memory per trie node (one host label or path segment).
_NODE_BYTES = 300


class Rule(NamedTuple):
    """A URL rule. Tuple order sets precedence: longer rule, then longer host, then block over allow."""

    length: int
    host_length: int
    verdict: str
    text: str


class RuleTrie:
    """Trie of URL rules with integer node ids (root 0) and edges keyed by host `.label` or path `/segment`."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._children: dict[tuple[int, str], int] = {}
        # A rule's path may end mid-segment, so key each rule by its node and the prefix that segment must match.
        self._rules: dict[tuple[int, str], Rule] = {}
        self._ending_lengths: dict[int, set[int]] = {}
        for host, path, verdict in rules:
            require_one_of("a rule's verdict", verdict, VERDICTS)
            *segments, last_segment = _split_path_segments(path)
            node = 0
            for edge in [*_split_host_labels(host), *segments]:
                node = self._children.setdefault((node, edge), len(self._children) + 1)
            rule = Rule(len(host + path), len(host), verdict, host + path)
            self._rules[node, last_segment] = max(
                rule, self._rules.get((node, last_segment), rule)
            )
            self._ending_lengths.setdefault(node, set()).add(len(last_segment))

    def longest_match(self, address: str) -> Rule | None:
        """Return the highest-precedence rule matching `address` (host plus path), or None."""
        host, slash, rest = address.partition("/")
        segments = _split_path_segments(slash + rest)
        candidates = (
            self._rules.get((node, segment[:length]))
            for host_node in self._walk(0, _split_host_labels(host))
            for node, segment in zip(self._walk(host_node, segments), segments)
            for length in self._ending_lengths.get(node, ())
        )
        return max(filter(None, candidates), default=None)

    def _walk(self, node: int, edges: list[str]) -> Iterator[int]:
        """Yield `node` and its descendants along `edges`, stopping at the first missing edge."""
        yield node
        for edge in edges:
            if (node := self._children.get((node, edge))) is None:
                return
            yield node


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the best matching `rule` (or null), and the `verdict`.

    `rules` has the columns `host`, `path` and `verdict` (allow or block). A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match wins, with ties broken by longer
    host and then block over allow. If no rule matches, the verdict is `default`.

    The host is everything between the first `://` and the next `/`, `?` or `#`, including any port, with ASCII
    letters lowercased. A null URL or one without `://` has an empty host and path. Rules without a host are
    ignored, and a null rule path matches every path. Duplicate pages are preserved, and existing columns with
    any of the four output names are overwritten. Rule sets larger than `max_broadcast_bytes` are split into
    multiple tries and applied sequentially.
    """
    require_one_of("the default verdict", default, VERDICTS)
    host = _ascii_lower(regexp_extract(coalesce("url", lit("")), _URL, 1))
    path = regexp_extract(coalesce("url", lit("")), _URL, 2)
    matched = pages.withColumns({"host": host, "path": path}).select(
        struct("*").alias("page"),
        concat("host", "path").alias("address"),
        lit(None).cast(_RULE_TYPE).alias("best"),
    )
    for index, trie in enumerate(_build_rule_tries(rules, max_broadcast_bytes)):
        df = materialize(matched) if index else matched
        matched = df.withColumn(
            "best",
            greatest("best", _match_rule(pages.sparkSession, trie, col("address"))),
        )
    verdict = coalesce("best.verdict", lit(default))
    page = col("page").withField("rule", col("best.text")).withField("verdict", verdict)
    return matched.select(page.alias("page")).select("page.*")


def _split_host_labels(host: str) -> list[str]:
    return [f".{label}" for label in reversed(host.split("."))]


def _split_path_segments(path: str) -> list[str]:
    return [f"/{segment}" for segment in path.split("/")]


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_rule_tries(rules: DataFrame, max_bytes: int) -> Iterator[RuleTrie]:
    valid_rules = rules.where(col("host") != "").select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    address = concat("host", "path")
    rule_bytes = 2 * octet_length(address) + _NODE_BYTES * (
        regexp_count(address, lit("[./]")) + 2
    )
    for block in iter_bounded_blocks(valid_rules, rule_bytes, max_bytes):
        yield RuleTrie(zip(*block.to_pydict().values()))


def _match_rule(spark: SparkSession, trie: RuleTrie, address: Column) -> Column:
    broadcast_trie = spark.sparkContext.broadcast(trie)

    def match(addresses: pa.Array) -> list[Rule | None]:
        return list(map(broadcast_trie.value.longest_match, addresses.to_pylist()))

    return make_text_udf(spark, match, _RULE_TYPE)(address)
