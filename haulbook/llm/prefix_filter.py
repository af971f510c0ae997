"""Prefix filtering: candidate pairs for a Jaccard similarity join, with no false negatives.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008). With all sets in one global
order, rarest element first, the overlap of two sets is bounded by the elements each has left from their first
common element onward. Passages shared by many texts sort last, so they do not pair otherwise dissimilar texts.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    posexplode,
    size,
    sort_array,
    struct,
)

from haulbook.functions.columns import integer_divide
from haulbook.llm.steps import checkpoint_step
from haulbook.operators.joins import lookup_join


def find_cross_component_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return distinct (`node`, `other`) candidates, including every pair of similar sets in different components.

    `sets` has the columns `node`, `component`, `size` and `elements`. Each set is first compared with a summary of
    each other component, so members of the same large component are never compared with each other.
    """
    prefixes = _compute_prefixes(sets, threshold)
    # The smaller set of a similar pair could also match a set of its own size.
    index_prefixes = prefixes.where(col("reach") >= col("size")).select(
        "element",
        col("node").alias("other"),
        *(col(name).alias(f"other_{name}") for name in ("component", "size", "reach")),
    )
    summaries = index_prefixes.groupBy("element", "other_component").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    is_cross_component = col("component") != col("other_component")
    candidates = lookup_join(prefixes, summaries, "element", "inner").where(
        is_cross_component & _passes_size_filter()
    )
    pairs = candidates.drop("other_size", "other_reach").join(
        index_prefixes, ["element", "other_component"]
    )
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return pairs.where(_passes_size_filter()).select(*endpoints).distinct()


def _passes_size_filter() -> Column:
    return (col("other_size") <= least("size", "reach")) & (
        col("size") <= col("other_reach")
    )


def _compute_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: the elements that can be its first match with a similar set of size at most `reach`.

    Elements that occur in only one component are treated as the rarest and omitted.
    """
    elements = sets.select(
        "node", "component", "size", explode("elements").alias("element")
    )
    element_stats = elements.groupBy("element").agg(
        count("*").alias("frequency"),
        (F.min("component") != F.max("component")).alias("shared"),
    )
    sorted_sets = (
        lookup_join(elements, element_stats.where("shared"), "element", "inner")
        .groupBy("node", "component", "size")
        .agg(
            sort_array(collect_list(struct("frequency", "element")))["element"].alias(
                "shared"
            )
        )
    )
    exploded = sorted_sets.select(
        "*", size("shared").cast("long").alias("n_shared"), posexplode("shared")
    )
    num_remaining = col("n_shared") - col("pos")
    numerator, denominator = threshold.as_integer_ratio()
    max_other_size = integer_divide(
        num_remaining * (numerator + denominator), numerator
    ) - col("size")
    prefixes = exploded.where(num_remaining * denominator >= col("size") * numerator)
    return checkpoint_step(
        prefixes.select(
            "node",
            "component",
            "size",
            col("col").alias("element"),
            max_other_size.alias("reach"),
        )
    )
