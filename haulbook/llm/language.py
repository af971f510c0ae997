"""Compression-based language identification.

Each language has a Zstandard dictionary of raw sample text. A text is compressed block by block with each
dictionary and assigned the language with the smallest total compressed size. Classification requires no shuffle.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    greatest,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from haulbook.functions.columns import as_map, with_columns_no_pushdown
from haulbook.llm.blocks import MAX_BROADCAST_BYTES
from haulbook.llm.documents import document_text
from haulbook.llm.workers import make_text_udf
from haulbook.operators.scratch import materialize

UNDETERMINED = "und"

_PREDICTION_TYPE = "struct<closest: string, score: double, margin: double>"
# Zstandard leaves a block uncompressed unless it can save several bytes, so short texts would tie in all languages.
# This padding saves enough to force compression, and costs the same with every dictionary.
_BLOCK_PADDING = bytes(32)
# In longer frames the text's own history displaces the dictionary, and all languages compress equally well.
_BLOCK_BYTES = 4096


@dataclass(frozen=True)
class LanguageModel:
    """Languages in descending order of frequency, with their dictionaries and the compression level."""

    languages: tuple[str, ...]
    dictionaries: tuple[bytes, ...]
    level: int

    def guesses(self, texts: pa.Array) -> list[tuple[str, float, float]]:
        compressors = _get_compressors(self)
        return [
            self._guess(text, compressors)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    def _guess(
        self, text: bytes, compressors: list[zstandard.ZstdCompressor]
    ) -> tuple[str, float, float]:
        if not text or not compressors:
            return UNDETERMINED, 0.0, 0.0
        blocks = _split_padded_blocks(text)
        sizes = np.array(
            [
                sum(map(len, map(compressor.compress, blocks)))
                for compressor in compressors
            ]
            + [np.inf]
        )
        smallest, runner_up = np.sort(sizes)[:2]
        return (
            self.languages[sizes.argmin()],
            1 / np.exp2(smallest - sizes).sum(),
            1 - smallest / runner_up,
        )


def fit_languages(
    documents: DataFrame, passages: int = 500, passage_chars: int = 240, level: int = 6
) -> LanguageModel:
    """Build a dictionary for each `lang` from a bounded sample of its texts.

    Extracts a passage of `passage_chars` characters from each text at a hash-derived offset, then keeps the
    `passages` distinct passages with the lowest hashes per language. The model is therefore independent of row
    order and duplicates. Rows with a null language or no letters are ignored. Raises ValueError if there are so
    many languages that their dictionaries could exceed the broadcast limit.
    """
    labelled = documents.select("lang", "text").where(col("lang").isNotNull())
    normalised = with_columns_no_pushdown(
        labelled, letters=_normalise_text(document_text(labelled))
    ).where(col("letters") != "")
    start = pmod(
        xxhash64("letters"), greatest(length("letters") - passage_chars, lit(0)) + 1
    ).cast("int")
    passage = substring("letters", start + 1, passage_chars).alias("passage")
    candidates = materialize(normalised.select("lang", passage).distinct())

    max_languages = MAX_BROADCAST_BYTES // (passages * (4 * passage_chars + 1))
    frequencies = dict(
        candidates.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(frequencies) > max_languages:
        raise ValueError(
            f"dictionaries of this size allow {max_languages} languages; take fewer or shorter passages"
        )
    # Only the lowest hashes are selected, so prefilter each language to about twice its quota before ranking.
    sample_fraction = (
        lit(2 * passages + 50)
        / as_map(frequencies).cast("map<string, bigint>")[col("lang")]
    )
    candidates = candidates.where(
        xxhash64("passage") / 2.0**64 + 0.5 <= sample_fraction
    )
    hash_window = Window.partitionBy("lang").orderBy(xxhash64("passage"), "passage")
    selected = candidates.withColumn("rank", row_number().over(hash_window)).where(
        col("rank") <= passages
    )
    sample_text = array_join(
        sort_array(collect_list(struct("rank", "passage")))["passage"], " "
    )
    samples = dict(selected.groupBy("lang").agg(sample_text).collect())
    languages = tuple(
        sorted(samples, key=lambda language: (-frequencies[language], language))
    )
    return LanguageModel(
        languages, tuple(samples[language].encode() for language in languages), level
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Predict the language from all the letters of each `text`, adding or replacing the following columns.

    - `closest`: the language with the smallest compressed size. Ties go to the more frequent language.
    - `margin`: the size reduction relative to the runner-up.
    - `score`: the closest language's normalised weight, from 0 to 1, where each extra byte halves a weight.
    - `language`: the closest language, or `und` if the margin is below `min_margin`.

    Null texts and texts without letters get `und` with a score of 0, as does every text if the model has no
    languages. Predictions depend only on `text`, so duplicate rows get the same result.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    prediction = make_text_udf(
        spark, lambda texts: broadcast_model.value.guesses(texts), _PREDICTION_TYPE
    )(_normalise_text(document_text(documents)))
    language = when(
        prediction["margin"] >= min_margin, prediction["closest"]
    ).otherwise(UNDETERMINED)
    prediction_columns = {
        name: prediction[name] for name in ("closest", "margin", "score")
    }
    return documents.withColumns(prediction_columns | {"language": language})


def _normalise_text(text: Column) -> Column:
    """Lowercase the text and strip digits and punctuation. Return an empty string if it has no letters."""
    words = trim(lower(regexp_replace(text, r"[^\p{L}\p{M}]+", " ")))
    return when(text.rlike(r"\p{L}"), words).otherwise("")


def _split_padded_blocks(text: bytes) -> list[bytes]:
    """Split the text into evenly sized, padded blocks to be compressed independently."""
    num_blocks = -(-len(text) // _BLOCK_BYTES)
    offsets = [len(text) * index // num_blocks for index in range(num_blocks + 1)]
    return [
        b" %b %b" % (text[start:end], _BLOCK_PADDING)
        for start, end in zip(offsets, offsets[1:])
    ]


@lru_cache(maxsize=1)
def _get_compressors(model: LanguageModel) -> list[zstandard.ZstdCompressor]:
    """Build one compressor per language. Cached so each worker process precomputes the dictionaries once."""
    compressors = []
    for sample in model.dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=model.level)
        compressors.append(
            zstandard.ZstdCompressor(model.level, dictionary, write_content_size=False)
        )
    return compressors
