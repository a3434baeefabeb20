"""Identify a text's language by finding the per-language dictionary that compresses it best.

Each dictionary is plain sample text, which zstandard uses as a raw content dictionary.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    desc,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from simmerpot.functions.arrays import slice_by_size
from simmerpot.functions.columns import with_column_no_pushdown
from simmerpot.llm.rows import hash_sample_filter, pack_row, unpack_row
from simmerpot.llm.words import CHUNK_BYTES, SPACE, byte_lengths, normalize_text_bytes
from simmerpot.operators.ranking import top_per_group

UNDETERMINED = "und"

# In a long text, back-references to earlier content would soon outperform any dictionary. To avoid
# this, blocks are compressed independently and their sizes are summed.
_BLOCK_BYTES = 2_048


def train_dictionaries(
    labelled_df: DataFrame,
    samples_per_language: int = 400,
    sample_chars: int = 300,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Build a compression dictionary for each `lang` from excerpts of hash-sampled rows.

    The three limits bound the data collected to the driver; exceeding `max_languages` raises
    `ValueError`. Rows with a null language or no letters are ignored. Languages are ordered by
    descending row count.
    """
    valid_df = labelled_df.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    counts = (
        valid_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    if not counts:
        return {}

    lang_count = create_map(*(lit(value) for row in counts for value in row))[
        col("lang")
    ]
    sample_key = xxhash64("doc_id", "text")
    start = pmod(xxhash64("text"), greatest(length("text") - sample_chars, lit(1))) + 1
    excerpts_df = valid_df.filter(
        hash_sample_filter(sample_key, samples_per_language, lang_count)
    ).select(
        "lang",
        sample_key.alias("draw"),
        substring("text", start, sample_chars).alias("excerpt"),
    )
    sampled_df = top_per_group(
        excerpts_df, ["lang"], ["draw"], samples_per_language, "place"
    )
    samples = {lang: [] for lang, _ in counts}
    for row in sorted(sampled_df.collect()):
        samples[row.lang].append(row.excerpt)
    return {
        lang: b"".join(dict.fromkeys(_normalize_texts(pa.array(texts, pa.string()))))
        for lang, texts in samples.items()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add `lang_pred`, `score`, `margin` and `rejected` from the full `text`, without a shuffle.

    `margin` is the gap between the two smallest compressed sizes as a fraction of the larger one.
    A text is `rejected` if its margin is below `min_margin`. `score` is the predicted language's
    normalized weight, where each extra compressed byte halves a language's weight. Case and
    punctuation are ignored.

    Null texts and texts with no letters are `UNDETERMINED` and rejected with score 0, as are all
    texts if `dictionaries` is empty. Ties go to the earlier dictionary with margin 0. With a single
    dictionary, the margin is 1. Each input row, including duplicates, produces one output row.
    Other columns are preserved unless they share a name with an output column.
    """

    @arrow_udf("lang_pred string, score double, margin double, rejected boolean")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = pa.array([*dictionaries, UNDETERMINED])
        compressors = [_build_compressor(content) for content in dictionaries.values()]
        for texts in batches:
            best_idx, score, margin = _rank_languages(
                _compressed_sizes(texts, compressors)
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(
                compressors
            )
            columns = {
                "lang_pred": labels.take(
                    np.where(is_classifiable, best_idx, len(compressors))
                ),
                "score": score * is_classifiable,
                "margin": margin * is_classifiable,
                "rejected": ~is_classifiable | (margin < min_margin),
            }
            yield pa.record_batch(columns).to_struct_array()

    scored_df = with_column_no_pushdown(
        docs.select(pack_row(docs), "text"), "verdict", classify("text")
    )
    output_cols = ("lang_pred", "score", "margin", "rejected")
    return unpack_row(scored_df, **{name: col("verdict")[name] for name in output_cols})


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=20,
        hash_log=17,
        chain_log=16,
        search_log=2,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _normalize_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as lowercase words, each followed by a single space."""
    for chunk in slice_by_size(byte_lengths(texts), CHUNK_BYTES):
        data, offsets = normalize_text_bytes(texts[chunk])
        in_word = data != SPACE
        keep_mask = in_word | np.concatenate([[False], in_word[:-1]])
        offsets = (
            offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
        ).tolist()
        normalized = data[keep_mask].tobytes()
        yield from (normalized[start:end] for start, end in zip(offsets, offsets[1:]))


def _compressed_sizes(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    sizes = np.zeros((len(texts), len(compressors)))
    for row, text in enumerate(_normalize_texts(texts)):
        blocks = [
            text[start : start + _BLOCK_BYTES]
            for start in range(0, len(text), _BLOCK_BYTES)
        ]
        sizes[row] = [
            sum(len(cctx.compress(block)) for block in blocks) for cctx in compressors
        ]
    return sizes


def _rank_languages(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index, score and margin of the best language for each row."""
    if sizes.shape[1] < 2:
        return np.zeros(len(sizes), int), np.ones(len(sizes)), np.ones(len(sizes))
    best, second_best = np.sort(sizes, axis=1)[:, :2].T
    total_weight = np.exp2(best[:, None] - sizes).sum(axis=1)
    return (
        sizes.argmin(axis=1),
        1 / total_weight,
        (second_best - best) / np.maximum(second_best, 1),
    )
