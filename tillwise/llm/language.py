"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored with one bit per language in each slot, so a bitwise AND of a few slots
returns all languages that contain an n-gram. A text is assigned the language with the most hits,
after correcting for expected false positives.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    shiftright,
)

from tillwise.llm.blocks import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    count_per_segment,
    mix64,
    sizes_to_segment_ids,
    iter_text_blocks,
)
from tillwise.llm.staging import stage
from tillwise.workspace import create_local_dataframe

Batches = Iterator[pa.RecordBatch]

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# An n-gram's slot indices come from three non-overlapping bit ranges of its 64-bit hash.
_HASH_SHIFTS = (0, 21, 42)
_CACHE_BYTES = 1 << 17


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for n-gram selection and Bloom filter size (``2 ** slot_bits`` slots).

    An n-gram is added to a language's filter if it makes up at least ``min_share`` of that
    language's n-grams and is at most ``dominance`` times as frequent in any other. Both thresholds
    are relative, so quotations and label noise do not saturate the filters as the corpus grows.
    """

    orders: tuple[int, ...] = (2, 3, 4)
    min_share: float = 2e-6
    dominance: float = 4.0
    slot_bits: int = 20

    def __post_init__(self) -> None:
        if not 1 <= self.slot_bits <= _HASH_SHIFTS[1]:
            raise ValueError(f"slot_bits must be from 1 to {_HASH_SHIFTS[1]}")


@dataclass(frozen=True)
class LanguageModel:
    """Fitted filters (max 128 MB). ``planes[p, slot]`` packs languages ``8p`` to ``8p + 7``."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray
    orders: tuple[int, ...]

    def identify(self, documents_df: DataFrame) -> DataFrame:
        """Predict each row's language from its text; return ``doc_id``, ``lang_pred``, ``score``.

        The score is the estimated fraction of the text's n-grams that the language contains. Ties
        go to the language with more training text. The result is ``und`` with score 0 if the text
        is null or has no letters, or if the model has no languages. Texts are not truncated and
        rows are not deduplicated. Other columns are ignored; empty input returns no rows.
        """
        broadcast_model = documents_df.sparkSession.sparkContext.broadcast(vars(self))

        def predict(batches: Batches) -> Batches:
            for block in iter_text_blocks(batches, _CACHE_BYTES):
                predictions, scores = LanguageModel(**broadcast_model.value)._decide(
                    block["text"]
                )
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "lang_pred": predictions,
                        "score": scores,
                    }
                )

        texts_df = documents_df.select(col("doc_id").cast("long"), "text")
        return texts_df.mapInArrow(
            predict, "doc_id long, lang_pred string, score double"
        )

    def _decide(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        code_points, offsets, has_letter = _normalise_code_points(texts)
        hits = np.zeros((len(texts), len(self.languages)))
        totals = np.zeros((len(texts), 1))
        for hashes, is_ngram_start in _hash_ngrams(code_points, self.orders):
            ngram_counts = count_per_segment(is_ngram_start, offsets)
            hits += self._popcounts(hashes, ngram_counts)
            totals[:, 0] += ngram_counts
        hit_rates = hits / np.maximum(totals, 1)
        fp_rates = self.false_positive_rates
        scores = np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)
        lang_indices = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        predictions = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return predictions, scores.max(axis=1) * has_letter

    def _popcounts(self, hashes: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
        """Count the n-grams of each text that match each language's Bloom filter."""
        slots = [
            (hashes >> shift) & (self.planes.shape[1] - 1) for shift in _HASH_SHIFTS
        ]
        mask_to_bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
        bin_offsets = 256 * sizes_to_segment_ids(ngram_counts)
        hit_counts = []
        for plane in self.planes:
            masks = np.bitwise_and.reduce([plane.take(probe) for probe in slots])
            histogram = np.bincount(
                bin_offsets + masks, minlength=256 * len(ngram_counts)
            )
            hit_counts.append(histogram.reshape(-1, 256) @ mask_to_bits)
        return np.hstack(hit_counts)[:, : len(self.languages)]


def fit_language_model(
    documents_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit the Bloom filters on n-gram counts from all rows with non-null ``lang`` and ``text``.

    Every task holds the filters, so more than `MAX_LANGUAGES` values of ``lang`` raise ValueError.
    """
    labelled_df = documents_df.select("lang", "text").dropna()
    count_ngrams = partial(_count_ngrams, orders=settings.orders)
    partial_counts_df = labelled_df.mapInArrow(
        count_ngrams, "lang string, gram long, n long"
    )
    counts_df = stage(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "ngrams"
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("n").alias("total"))
    totals = totals_df.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    planes = np.zeros((-(-len(totals) // 8), 1 << settings.slot_bits), np.uint8)
    false_positive_rates = np.zeros(len(totals))
    for lang_index, words in enumerate(
        _build_bloom_filters(counts_df, totals, settings)
    ):
        bits = np.unpackbits(
            words.view(np.uint8), count=planes.shape[1], bitorder="little"
        )
        planes[lang_index // 8] |= bits << (lang_index % 8)
        false_positive_rates[lang_index] = bits.mean() ** len(_HASH_SHIFTS)
    languages = tuple(row.lang for row in totals)
    return LanguageModel(languages, planes, false_positive_rates, settings.orders)


def _build_bloom_filters(
    counts_df: DataFrame, totals: list, settings: LanguageSettings
) -> np.ndarray:
    """Build the Bloom filters in Spark and return one row of 64-bit words per language."""
    indexed_totals = [(lang_index, *row) for lang_index, row in enumerate(totals)]
    languages_df = create_local_dataframe(
        counts_df.sparkSession, indexed_totals, "number int, lang string, total long"
    )
    num_slots = 1 << settings.slot_bits
    probes = [
        shiftright("gram", shift).bitwiseAND(num_slots - 1) for shift in _HASH_SHIFTS
    ]
    relative_freq = col("n") / col("total")
    words_table = (
        counts_df.join(broadcast(languages_df), "lang")
        .filter(relative_freq >= settings.min_share)
        .withColumn("highest", F.max(relative_freq).over(Window.partitionBy("gram")))
        .filter(relative_freq * settings.dominance >= col("highest"))
        .select("number", explode(array(*probes).cast("array<int>")).alias("slot"))
        .groupBy("number", shiftright("slot", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, slot % 64)")).alias("bits"))
        .toArrow()
    )
    words = np.zeros((len(totals), -(-num_slots // 64)), "<i8")
    words[words_table["number"].to_numpy(), words_table["word"].to_numpy()] = (
        words_table["bits"].to_numpy()
    )
    return words


def _count_ngrams(batches: Batches, orders: tuple[int, ...]) -> Batches:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            partial_counts = [
                np.unique(hashes, return_counts=True)
                for block in iter_text_blocks(
                    [batch.filter(pc.equal(batch["lang"], language))]
                )
                for hashes, _ in _hash_ngrams(
                    _normalise_code_points(block["text"])[0], orders
                )
            ]
            all_hashes, counts = map(np.concatenate, zip(*partial_counts))
            hashes, inverse_indices = np.unique(all_hashes, return_inverse=True)
            totals = np.bincount(inverse_indices, counts).astype(np.int64)
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(hashes)), "gram": hashes, "n": totals}
            )


def _normalise_code_points(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lower-case code points (0 between words), text offsets and a has-letter mask."""
    strings = texts.fill_null("").to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    offsets = sizes_to_offsets(np.array([len(string) + 1 for string in strings]))
    histogram = np.bincount(code_points)
    lowercase_lookup = np.zeros(len(histogram), np.uint64)
    is_letter = np.zeros(len(histogram), bool)
    for code_point in np.flatnonzero(histogram).tolist():
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            lowercase_lookup[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return (
        lowercase_lookup[code_points],
        offsets,
        np.logical_or.reduceat(is_letter[code_points], offsets[:-1]),
    )


def _hash_ngrams(
    code_points: np.ndarray, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield n-gram hashes of boundary-padded words and a start-position mask."""
    in_word = code_points != 0
    hashes = code_points
    has_letter = in_word
    within_one_word = np.ones(len(code_points), bool)
    for order in range(1, max(orders) + 1):
        if order > 1:
            hashes = (hashes[:-1] + np.uint64(1)) * GOLDEN_GAMMA + code_points[
                order - 1 :
            ]
            has_letter = has_letter[:-1] | in_word[order - 1 :]
            within_one_word = within_one_word[:-1] & (
                in_word[order - 2 : -1] if order > 2 else True
            )
        if order in orders:
            is_ngram_start = has_letter & within_one_word
            yield mix64(hashes[is_ngram_start]).view(np.int64), is_ngram_start
