"""Detect secrets and link the parts of multipart credentials, using only Spark SQL functions.

Strong patterns are always reported. Weak patterns, such as a username, a host or a bare base64 string, are too
common to report alone and require a complementary part nearby in the same scope. Only candidate positions are
shuffled, never the document text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from haulbook.functions.columns import evaluate_once, integer_divide
from haulbook.llm.documents import select_keyed_texts
from haulbook.operators.joins import lookup_join
from haulbook.operators.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A rule that finds the leftmost non-overlapping matches of `pattern` and keeps those that match `required`."""

    kind: str
    part: str
    pattern: str
    required: str = ""
    weak: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

# Detectors for credential parts. Their order breaks ties between findings with the same start offset.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        required=rf"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{6}}",
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, r"[0-9a-f]{24,}"),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?<![A-Za-z0-9])(?:ASIA[A-Z0-9]{{16}}|(?i:user(?:name)?|login|uid|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}[\w.@-]+)",
        weak=True,
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"""(?i)(?<![a-z0-9])(?:pwd|pass(?:word|wd|phrase)?|(?:access|secret|private)_?key){_ASSIGNMENT_PATTERN}[^\s"';,]+""",
        weak=True,
    ),
    Detector(
        "base64",
        SECRET,
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}+={0,2}",
        required=r"^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9+/])",
        weak=True,
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"""(?i)(?<![a-z0-9])(?:[a-z][a-z0-9+]{{1,15}}+://|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN})[^\s"';,<>]+""",
        weak=True,
    ),
)

# A blank line or a section header in square brackets starts a new scope.
_SCOPE_BREAK = Detector(
    "scope", "", r"\n[\x20\t\r]*+(?:\n|\[[^\]\n]{1,80}\][\x20\t\r]*+(?=\n))"
)
_FINDING_TYPE = (
    "struct<kind: string, part: string, start: bigint, end: bigint, weak: boolean>"
)


def scan_secrets(documents: DataFrame, max_distance: int = 300) -> DataFrame:
    """Scan each input row's full text and return its `doc_id` and `findings`, sorted by start, then DETECTORS order.

    Each finding has a `kind`, a credential `part`, `start` and exclusive `end` offsets in code points, and a
    `weak` flag. A weak secret requires an identifier or endpoint in the same scope and within `max_distance`
    characters; a weak identifier or endpoint likewise requires a secret. A weak match that overlaps a strong match
    of the same part is dropped as redundant.

    Null and empty texts have no findings. Duplicate rows get identical findings, and rows with a shared or null id
    are scanned independently. Other columns are ignored.
    """
    if max_distance < 1:
        raise ValueError(f"max_distance must be at least 1; got {max_distance}")
    texts = select_keyed_texts(documents)
    candidates = _candidates(texts)
    strong_df = candidates.where(~col("weak"))
    weak_df = candidates.where("weak")

    gap = greatest("start", "other.start") - least("end", "other.end")
    redundant_df = _filter_by_proximity(
        weak_df, strong_df, max_distance, (gap < 0) & (col("part") == col("other.part"))
    )
    is_complementary = (col("part") == SECRET) != (col("other.part") == SECRET)
    linked_df = _filter_by_proximity(
        weak_df,
        candidates,
        max_distance,
        is_complementary & gap.between(0, max_distance),
    )

    sortable_finding = struct(
        "start", "rank", struct("kind", "part", "start", "end", "weak").alias("finding")
    )
    sorted_findings = sort_array(collect_list(sortable_finding))["finding"].alias(
        "findings"
    )
    findings_df = (
        strong_df.unionByName(linked_df.subtract(redundant_df))
        .groupBy("key")
        .agg(sorted_findings)
    )
    findings = coalesce("findings", array().cast(f"array<{_FINDING_TYPE}>")).alias(
        "findings"
    )
    return lookup_join(texts.select("key"), findings_df, "key").select(
        "key.doc_id", findings
    )


def _find_matches(detector: Detector, rank: int) -> Column:
    """Return the matches in `text`, each with its length and its end offset relative to the previous match's end."""

    def build_match_struct(match: Column, preceding_text: Column) -> Column:
        return struct(
            lit(rank).alias("rank"),
            *(
                lit(getattr(detector, name)).alias(name)
                for name in ("kind", "part", "weak")
            ),
            length(match).alias("length"),
            (length(preceding_text) + length(match)).alias("advance"),
            match.rlike(detector.required).alias("accepted"),
        )

    def annotate_matches(matches: Column) -> Column:
        preceding_texts = F.slice(split("text", detector.pattern), 1, size(matches))
        return when(
            size(matches) > 0, zip_with(matches, preceding_texts, build_match_struct)
        ).otherwise(array())

    return evaluate_once(
        regexp_extract_all("text", lit(detector.pattern), 0), annotate_matches
    )


def _candidates(texts: DataFrame) -> DataFrame:
    """Return one row per accepted match, with its start and end offsets and scope number."""

    def add_scope_breaks(matches: Column) -> Column:
        has_weak_match = exists(matches, lambda match: match["weak"])
        return when(
            has_weak_match, concat(matches, _find_matches(_SCOPE_BREAK, len(DETECTORS)))
        ).otherwise(matches)

    all_matches = concat(
        *(_find_matches(detector, rank) for rank, detector in enumerate(DETECTORS))
    )
    matches_df = (
        texts.select("key", posexplode(evaluate_once(all_matches, add_scope_breaks)))
        .select("key", "pos", "col.*")
        .distinct()
    )
    is_scope_break = col("kind") == _SCOPE_BREAK.kind
    spans_df = (
        matches_df.withColumn(
            "end",
            F.sum("advance").over(Window.partitionBy("key", "rank").orderBy("pos")),
        )
        .withColumn("start", col("end") - col("length"))
        .withColumn(
            "scope",
            count_if(is_scope_break).over(Window.partitionBy("key").orderBy("start")),
        )
    )
    accepted_df = spans_df.where(col("accepted") & ~is_scope_break)
    return materialize(
        accepted_df.select(
            "key", "scope", "rank", "kind", "part", "weak", "start", "end"
        )
    )


def _filter_by_proximity(
    candidates: DataFrame, others: DataFrame, max_distance: int, condition: Column
) -> DataFrame:
    """Return candidates with an `other` match in the same scope and within `max_distance` that satisfies `condition`.

    The range join uses bins of `max_distance` characters, so each candidate is compared only with nearby
    matches, regardless of scope size. The result may contain duplicates.
    """

    def explode_bins(margin: int) -> Column:
        range_start = greatest(col("start") - margin, lit(0))
        range_end = col("end") + margin
        return explode(
            sequence(
                integer_divide(range_start, max_distance),
                integer_divide(range_end, max_distance),
            )
        ).alias("cell")

    join_key = struct("key", "scope", "cell")
    other = struct(join_key.alias("place"), "part", "start", "end").alias("other")
    binned_others = others.select("*", explode_bins(0)).select(other)
    binned_candidates = candidates.select("*", explode_bins(max_distance))
    return binned_candidates.join(
        binned_others, (join_key == col("other.place")) & condition, "left_semi"
    ).drop("cell")
