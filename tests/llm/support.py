"""Synthetic documents and brute-force reference implementations of the corpus operators."""

import random
import re
from collections import Counter
from itertools import combinations, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = "key row copy size id node rank start end kept score place part page best letters closest offset".split()


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def create_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_no_python_udfs(plans: list[str]) -> None:
    assert plans
    assert not [
        plan for plan in plans if re.search("EvalPython|InArrow|InPandas", plan)
    ]


def reference_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[tuple, bytes]]:
    """Remove repeated substrings and return the removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + length]
        for text in encoded
        for start in range(len(text) - length + 1)
    )
    results = []
    for text in encoded:
        removal_mask = [False] * len(text)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = [True] * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append((tuple((run[0], run[-1] + 1) for run in runs), kept_bytes))
    return results


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def are_similar(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def reference_near_duplicates(rows: list[tuple[int | None, str | None]]) -> Counter:
    """Compute the expected (doc_id, n_shingles, component_id, kept) rows by comparing all pairs."""
    shingle_sets = [shingles(text) for _, text in rows]
    components = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        if components[left] != components[right] and are_similar(
            shingle_sets[left], shingle_sets[right]
        ):
            components = [
                components[left] if label == components[right] else label
                for label in components
            ]
    expected = Counter()
    for (doc_id, _), component, shingle_set in zip(rows, components, shingle_sets):
        ids = [
            other_id
            for (other_id, _), label in zip(rows, components)
            if label == component and other_id is not None
        ]
        expected[
            doc_id,
            len(shingle_set),
            min(ids, default=None),
            doc_id == min(ids, default=None),
        ] += 1
    return expected
