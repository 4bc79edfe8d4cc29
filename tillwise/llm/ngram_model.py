"""Fit a word n-gram model of any size and score documents with its backoff automaton.

The model grows with the corpus, so no task ever loads all of it. It is stored as a table of shards,
range-partitioned by 64-bit n-gram key. Keys are hashes and counts are pre-aggregated per lane (one
row of encoded documents), so even the most frequent n-gram contributes only one entry per lane and
the shards are not skewed.

To score a lane, its n-grams are looked up in the shards. The responses form the part of the
automaton that the lane can reach, and one traversal of that part scores all its documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.llm.backoff_automaton import ROOT, BackoffAutomaton, Ngrams
from tillwise.llm.blocks import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    run_offsets,
    sort_with_indices,
    concat_ranges,
)
from tillwise.llm.packets import pack_fixed, pack_varint, unpack_fixed, unpack_varint
from tillwise.llm.staging import stage, stage_and_release, wide_rows
from tillwise.llm.word_lanes import EMPTY, END, Batches, Lane
from tillwise.sources.files import child_path, read_json, write_json

_COUNT_FIELDS = ("counts", "followed", "followers")
_PARTIAL_COUNTS_SCHEMA = "shard int, keys binary, histories binary, counts binary"
_SHARD_SCHEMA = (
    "shard int, keys binary, counts binary, followed binary, followers binary"
)
_LOOKUP_REQUEST_SCHEMA = "shard int, keys binary, lane string"
_LOOKUP_RESPONSE_SCHEMA = (
    "shard int, lane string, counts binary, followed binary, followers binary"
)
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class NgramSettings:
    """Model hyperparameters and partitioning settings.

    ``discount`` is subtracted from every count. At 1, an n-gram seen once has the same weight as an
    unseen one, so it needs no arc and the model is several times smaller. ``added_count`` is the
    additive smoothing constant for the unigram baseline.

    Each shard is fitted from about ``shard_ngrams`` occurrences. Shards are processed in
    ``passes``, each of which releases its shuffle data. Every shard or lane gets its own task, up
    to ``max_tasks``; beyond that a task processes several sequentially. None of these three
    settings affects the scores.
    """

    order: int = 3
    discount: float = 1.0
    added_count: float = 0.1
    shard_ngrams: int = 3 << 20
    passes: int = 4
    max_tasks: int = 1 << 16

    def __post_init__(self) -> None:
        if self.order < 1 or not 0 < self.discount <= 1:
            raise ValueError(
                "The order must be at least 1, and the discount above 0 and up to 1."
            )
        if min(self.shard_ngrams, self.passes, self.max_tasks) < 1:
            raise ValueError(
                "There must be a pass, a task, and room for an n-gram in a shard."
            )


@dataclass(frozen=True)
class _ShardLayout:
    """Splits the key space into ``passes`` equal ranges of ``width`` consecutive shards each."""

    passes: int
    width: int
    tasks: int

    def in_pass(self, keys: np.ndarray, number: int) -> np.ndarray:
        low, high = (
            -(-(boundary << 32) // self.passes) << 32
            for boundary in (number, number + 1)
        )
        return (keys >= np.uint64(low)) & (keys <= np.uint64(high - 1))

    def deal(self, keys: np.ndarray) -> tuple[dict[str, pa.Array], np.ndarray]:
        """Partition sorted keys into one packet per shard and return the packets and offsets."""
        shard_ids = (keys >> np.uint64(32)) * np.uint64(
            self.passes * self.width
        ) >> np.uint64(32)
        offsets = run_offsets(shard_ids)
        packets = {
            "shard": shard_ids[offsets[:-1]].astype(np.int32),
            "keys": pack_fixed(keys, offsets),
        }
        return packets, offsets

    def by_shard(self, packets: DataFrame) -> GroupedData:
        return packets.repartitionById(self.tasks, col("shard")).groupBy("shard")


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model fitted on ``train_tokens`` tokens and stored as ``shards``."""

    shards: DataFrame
    train_tokens: int
    settings: NgramSettings

    @classmethod
    def fit(
        cls, corpus: DataFrame, settings: NgramSettings = NgramSettings()
    ) -> NgramModel:
        """Count every n-gram in the output of `encode_corpus`. Documents are not deduplicated."""
        num_tokens = corpus.agg(F.sum("n_tokens")).first()[0] or 0
        layout = _plan_shard_layout(num_tokens, settings)

        def aggregate_shard(partial_counts: pa.Table) -> pa.Table:
            return _aggregate_shard_counts(partial_counts, layout, settings.discount)

        def run_count_pass(number: int) -> DataFrame:
            count_ngrams = partial(
                _count_lane_ngrams, order=settings.order, layout=layout, number=number
            )
            partial_counts = corpus.select("words", "codes").mapInArrow(
                count_ngrams, _PARTIAL_COUNTS_SCHEMA
            )
            return layout.by_shard(partial_counts).applyInArrow(
                aggregate_shard, _SHARD_SCHEMA
            )

        def merge_shard(shard_rows: pa.Table) -> pa.Table:
            return _pack_shard_rows(layout, *_sum_by_key(*_read_shard(shard_rows)))

        def build_shards() -> DataFrame:
            return layout.by_shard(_run_passes(layout, run_count_pass)).applyInArrow(
                merge_shard, _SHARD_SCHEMA
            )

        with wide_rows(spark := corpus.sparkSession):
            return cls(
                stage_and_release(spark, build_shards, "ngrams"), num_tokens, settings
            )

    def score(self, corpus: DataFrame) -> DataFrame:
        """Compute the log10 probability of each document in the output of `encode_corpus`.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``
        (the smoothed unigram baseline) and the model's ``score``. A null or empty text consists of
        just the end token. Texts are never truncated, duplicate rows are preserved, and empty input
        returns no rows. A model fitted on an empty corpus scores every text as 0.
        """
        settings = self.settings
        layout = _plan_shard_layout(self.train_tokens, self.settings)

        def run_lookup_pass(number: int) -> DataFrame:
            build_requests = partial(
                _build_lookup_requests,
                order=settings.order,
                layout=layout,
                number=number,
            )
            requests = corpus.select("lane", "words", "codes").mapInArrow(
                build_requests, _LOOKUP_REQUEST_SCHEMA
            )
            first_shard = number * layout.width
            shards = self.shards.filter(
                col("shard").between(first_shard, first_shard + layout.width - 1)
            )
            cogrouped = layout.by_shard(shards).cogroup(layout.by_shard(requests))
            return cogrouped.applyInArrow(_lookup_in_shard, _LOOKUP_RESPONSE_SCHEMA)

        def score_lane(lane: pa.Table, responses: pa.Table) -> pa.Table:
            return _score_lane(lane, responses, settings)

        def compute_scores() -> DataFrame:
            num_tasks = min(max(corpus.count(), 1), settings.max_tasks)
            inputs = corpus, _run_passes(layout, run_lookup_pass)
            left, right = (
                df.repartition(num_tasks, "lane").groupBy("lane") for df in inputs
            )
            return left.cogroup(right).applyInArrow(score_lane, _SCORE_SCHEMA)

        with wide_rows(spark := corpus.sparkSession):
            return stage_and_release(spark, compute_scores, "scores")

    def save(self, folder: str) -> None:
        """Write the model to ``folder``, which must not already contain one."""
        spark = self.shards.sparkSession
        with wide_rows(spark):
            self.shards.write.parquet(child_path(folder, "shards"))
        metadata = {
            "train_tokens": self.train_tokens,
            "settings": asdict(self.settings),
        }
        write_json(spark, folder, "model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        metadata = read_json(spark, folder, "model.json")
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(child_path(folder, "shards"))
        return cls(
            shards, metadata["train_tokens"], NgramSettings(**metadata["settings"])
        )


def _plan_shard_layout(num_tokens: int, settings: NgramSettings) -> _ShardLayout:
    num_shards = max(math.ceil(num_tokens * settings.order / settings.shard_ngrams), 1)
    num_passes = min(settings.passes, num_shards)
    shards_per_pass = math.ceil(num_shards / num_passes)
    return _ShardLayout(
        num_passes, shards_per_pass, min(shards_per_pass, settings.max_tasks)
    )


def _run_passes(
    layout: _ShardLayout, run_pass: Callable[[int], DataFrame]
) -> DataFrame:
    pass_results = [stage(run_pass(number), "pass") for number in range(layout.passes)]
    return reduce(DataFrame.union, pass_results)


def _rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _shift_to_lower_order(
    table: np.ndarray, flat_indices: np.ndarray, words: int
) -> np.ndarray:
    """Read a table shaped like `Lane.ngram_keys` one order lower and ``words`` positions earlier.

    Returns 0 for unigrams, which have no lower order.
    """
    width = table.shape[1]
    row_indices = flat_indices // width
    wraps = flat_indices - row_indices * width < words
    return table.take(flat_indices - words - width * ~wraps, mode="clip") * (
        row_indices > 0
    )


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct keys and the per-key sums of each column."""
    keys, sort_indices = sort_with_indices(keys)
    starts = run_offsets(keys)[:-1]
    return [
        keys[starts],
        *(np.add.reduceat(values[sort_indices], starts) for values in columns),
    ]


def _pack_shard_rows(
    layout: _ShardLayout, keys: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    packets, offsets = layout.deal(keys)
    return pa.table(
        packets | {n: pack_varint(v, offsets) for n, v in zip(_COUNT_FIELDS, columns)}
    )


def _read_shard(rows: pa.Table) -> list[np.ndarray]:
    return [
        unpack_fixed(rows["keys"], np.uint64),
        *(unpack_varint(rows[name]) for name in _COUNT_FIELDS),
    ]


def _count_lane_ngrams(
    batches: Batches, order: int, layout: _ShardLayout, number: int
) -> Batches:
    """Yield each lane's distinct n-grams for pass ``number``, with their histories and counts."""
    for row in _rows(batches):
        keys = Lane.of(row).ngram_keys(order)
        flat_indices = np.flatnonzero(layout.in_pass(keys, number) & (keys != EMPTY))
        sorted_keys, sort_indices = sort_with_indices(keys.take(flat_indices))
        key_offsets = run_offsets(sorted_keys)
        packets, offsets = layout.deal(sorted_keys.take(key_offsets[:-1]))
        histories = _shift_to_lower_order(
            keys, flat_indices.take(sort_indices.take(key_offsets[:-1])), words=1
        )
        packets["histories"] = pack_fixed(histories, offsets)
        yield pa.record_batch(
            packets | {"counts": pack_varint(np.diff(key_offsets), offsets)}
        )


def _aggregate_shard_counts(
    partial_counts: pa.Table, layout: _ShardLayout, discount: float
) -> pa.Table:
    """Sum one shard's n-gram counts and emit their contributions to histories in other shards."""
    keys, histories = (
        unpack_fixed(partial_counts[name], np.uint64) for name in ("keys", "histories")
    )
    keys, sort_indices = sort_with_indices(keys)
    starts = run_offsets(keys)[:-1]
    counts = np.add.reduceat(
        unpack_varint(partial_counts["counts"])[sort_indices], starts
    )
    histories = histories[sort_indices[starts]]
    retained = np.flatnonzero((counts > discount) | (histories == EMPTY))
    keys = keys[starts[retained]]
    histories = histories[retained]
    counts = counts[retained]

    histories, followed, followers = _sum_by_key(
        histories, counts, np.ones_like(counts)
    )
    # The empty n-gram occurs before every token.
    root_counts = np.where(histories == EMPTY, followed, 0)
    return pa.concat_tables(
        [
            _pack_shard_rows(
                layout, keys, counts, np.zeros_like(counts), np.zeros_like(counts)
            ),
            _pack_shard_rows(layout, histories, root_counts, followed, followers),
        ]
    )


def _build_lookup_requests(
    batches: Batches, order: int, layout: _ShardLayout, number: int
) -> Batches:
    for row in _rows(batches):
        keys = Lane.of(row).ngram_keys(order)
        keys = keys.take(np.flatnonzero(layout.in_pass(keys, number)))
        keys = np.sort(keys if number else np.append(keys, EMPTY))
        packets, offsets = layout.deal(keys[run_offsets(keys)[:-1]])
        yield pa.record_batch(
            packets | {"lane": pa.repeat(row["lane"][0], len(offsets) - 1)}
        )


def _lookup_in_shard(shard: pa.Table, questions: pa.Table) -> pa.Table:
    """Return each requested key's count (0 if missing), plus continuation counts for the hits."""
    keys, counts, followed, followers = _read_shard(shard)
    requested_keys = unpack_fixed(questions["keys"], np.uint64)
    offsets = (
        sizes_to_offsets(pc.binary_length(questions["keys"]).to_numpy())
        // requested_keys.itemsize
    )
    positions = np.searchsorted(keys, requested_keys)
    requested_counts = np.append(counts, 0)[positions] * (
        np.append(keys, EMPTY)[positions] == requested_keys
    )
    hits = np.flatnonzero(requested_counts)
    positions = positions[hits]
    hit_offsets = np.searchsorted(hits, offsets)
    return pa.table(
        {
            "shard": questions["shard"],
            "lane": questions["lane"],
            "counts": pack_varint(requested_counts, offsets),
            "followed": pack_varint(followed[positions], hit_offsets),
            "followers": pack_varint(followers[positions], hit_offsets),
        }
    )


def _decode_lookup_responses(lane: Lane, responses: pa.Table, order: int) -> Ngrams:
    """Decode lookup responses into the lane's known n-grams.

    Responses omit the keys: once sorted by shard, they align with the lane's sorted distinct keys.
    """
    responses = responses.sort_by("shard")
    counts, followed, followers = (
        unpack_varint(responses[name]) for name in _COUNT_FIELDS
    )
    if not counts[ROOT]:
        return Ngrams(*np.zeros((len(Ngrams._fields), 1), np.int64))

    keys = lane.ngram_keys(order)
    sorted_keys, flat_indices = sort_with_indices(np.append(keys, EMPTY))
    key_offsets = run_offsets(sorted_keys)
    hits = np.flatnonzero(counts)
    run_lengths = key_offsets.take(hits + 1) - key_offsets.take(hits)
    ngram_ids = np.zeros(len(flat_indices), np.int32)
    ngram_ids[flat_indices.take(concat_ranges(key_offsets.take(hits), run_lengths))] = (
        sizes_to_segment_ids(run_lengths)
    )

    # Any occurrence of a known n-gram gives its order, last word, history and backoff suffix.
    occurrences, ngram_ids = flat_indices.take(key_offsets.take(hits[1:])), ngram_ids[
        :-1
    ].reshape(keys.shape)
    components = (
        occurrences // len(lane.codes) + 1,
        lane.codes.take(occurrences, mode="wrap"),
        *(_shift_to_lower_order(ngram_ids, occurrences, shift) for shift in (1, 0)),
    )
    return Ngrams(
        *(np.append(0, column) for column in components),
        counts[hits],
        followed,
        followers,
    )


def _score_lane(
    row: pa.Table, responses: pa.Table, settings: NgramSettings
) -> pa.Table:
    lane = Lane.of(row)
    ngrams = _decode_lookup_responses(lane, responses, settings.order)
    automaton = BackoffAutomaton(
        ngrams, len(lane.words), settings.order, settings.discount
    )

    word_counts = np.zeros(len(lane.words), np.int64)
    word_counts[ngrams.words[ngrams.sizes == 1]] = ngrams.counts[ngrams.sizes == 1]
    smoothed_total = ngrams.counts[ROOT] + settings.added_count * (
        ngrams.followers[ROOT] + 1
    )
    token_metrics = {
        "n_known": np.minimum(word_counts, 1).take(lane.codes),
        "base_score": np.log10(
            (word_counts + settings.added_count) / smoothed_total
        ).take(lane.codes),
        "score": automaton.traverse(lane.codes),
    }
    doc_offsets = np.append(0, np.flatnonzero(lane.codes == END) + 1)
    doc_metrics = {
        name: np.add.reduceat(values, doc_offsets[:-1])
        for name, values in token_metrics.items()
    }
    return pa.table(
        {"doc_id": pc.list_flatten(row["doc_ids"]), "n_tokens": np.diff(doc_offsets)}
        | doc_metrics
    )
