"""Weakly supervised PII detection and redaction, using only DataFrame functions.

1. Regex patterns generate candidate spans, and regex, gazetteer and context labelers vote on each.
2. Vote patterns are counted across the corpus. Expectation-maximisation uses those counts to
   estimate each labeler's reliability, which gives a soft label per span.
3. A logistic classifier is trained on the soft labels, with each span's votes, kind and length as
   features, and is applied as a column expression.

Email addresses, IP addresses, card numbers and international phone numbers that pass deterministic
validation are marked ``certain`` and always reported. The classifier can only add further spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    exp,
    floor,
    getbit,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from tillwise.llm.label_model import estimate_reliabilities, fit_logistic, posteriors
from tillwise.llm.pii_labelers import CHECKED_KINDS, SHAPES, is_certain, build_labelers
from tillwise.llm.staging import stage
from tillwise.workspace import prepare_lookup_table

# Fallback kind for numeric spans that fail validation but are accepted by the classifier.
OTHER_NUMBER = "number"
KINDS = (*SHAPES, OTHER_NUMBER)

_CONTEXT_CHARS = 40
_CHUNK_CHARS = 4096
_LENGTH_THRESHOLDS = (8, 16, 32)
# ``version`` is a hash of the text, which distinguishes rows with duplicate or null ids.
_TEXT_KEY = ["doc_id", "version"]


@dataclass(frozen=True)
class SpanClassifier:
    """Each labeler's estimated reliability, and a weight for each bit of a span's ``features``."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]

    def probability(self) -> Column:
        """Return the probability that a row from `find_candidate_spans` is PII."""
        terms = (getbit("features", lit(bit)) * w for bit, w in enumerate(self.weights))
        return 1 / (1 + exp(-sum(terms)))


def find_personal_data(documents: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start and then in `KINDS` order.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive), ``certain`` and
    ``probability``. Uncertain spans nested in another span are dropped. A null text has no spans.
    Each row's own text is scanned in full, regardless of its length or id. Other columns are
    ignored, and empty input returns no rows.
    """
    kind_order = array_position(lit(list(KINDS)), col("kind")).alias("kind_order")
    span = struct("kind", "start", "end", "certain", "probability").alias("span")
    spans_agg = sort_array(collect_list(struct("start", kind_order, span)))["span"]
    accepted = _find_accepted_spans(documents, min_probability)
    reported = accepted.filter(col("certain") | (col("end") > col("covered")))
    joined = _join_by_text(documents.select("doc_id", "text"), reported, spans_agg)
    return joined.select("row.doc_id", coalesce("found", array()).alias("spans"))


def redact_personal_data(
    documents: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. All rows are returned; null texts, texts
    without spans and all other columns are unchanged. Runtime is linear in the text length.
    """
    spans = _find_accepted_spans(documents, min_probability).filter(
        col("end") > col("covered")
    )
    spans_agg = sort_array(collect_list(struct("end", "start", "covered", "kind")))
    text = col("row.text")

    def redact_chunks(chunks: Column) -> Column:
        def redact_span(span: Column) -> Column:
            prefix = _chunked_substring(chunks, span["covered"], span["start"])
            replaced = concat(prefix, lit("["), upper(span["kind"]), lit("]"))
            return when(span["start"] >= span["covered"], replaced).otherwise("")

        suffix = substr(text, element_at("found", -1)["end"] + 1)
        return concat(array_join(transform("found", redact_span), ""), suffix)

    # Wrap the chunks in a single-element array so the text is split once, not once per span.
    chunked = array(regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0))
    new_text = when(col("found").isNull(), text).otherwise(
        transform(chunked, redact_chunks)[0]
    )
    row = col("row").withField("text", new_text)
    return (
        _join_by_text(documents, spans, spans_agg)
        .select(row.alias("row"))
        .select("row.*")
    )


def find_candidate_spans(documents: DataFrame) -> DataFrame:
    """Return all leftmost `SHAPES` matches, with votes, kind and length in a ``features`` bitmask.

    Splitting a text on a pattern gives the gaps between its matches. The gaps provide the context,
    and a running sum of gap and match lengths gives the offsets, in time linear in the text length.
    """
    value = col("match.values")
    matches = (
        _find_matches_by_kind(documents)
        .withColumn("next", F.slice("gaps", 2, size("values")))
        .withColumn("gaps", F.slice("gaps", 1, size("values")))
        .withColumn("last", F.slice(array_prepend("values", ""), 1, size("values")))
        .select(
            *_TEXT_KEY, "kind", posexplode(arrays_zip("last", "gaps", "values", "next"))
        )
        .toDF(*_TEXT_KEY, "kind", "place", "match")
        .select(
            *_TEXT_KEY,
            "kind",
            "place",
            value.alias("value"),
            regexp_replace(value, "[^0-9]+", "").alias("digits"),
            length(value).alias("size"),
            length("match.gaps").alias("gap"),
            right(concat("match.last", "match.gaps"), lit(_CONTEXT_CHARS)).alias(
                "before"
            ),
            left("match.next", lit(_CONTEXT_CHARS)).alias("after"),
        )
        .withColumn("certain", is_certain())
    )
    flags = [labeler.fires for labeler in build_labelers()]
    flags += [col("kind") == kind for kind in SHAPES]
    flags += [col("size") >= threshold for threshold in _LENGTH_THRESHOLDS]
    features = sum(shiftleft(flag.cast("long"), bit) for bit, flag in enumerate(flags))
    with_features = matches.withColumn("features", features).drop(
        "value", "digits", "before", "after"
    )

    match_window = Window.partitionBy(*_TEXT_KEY, "kind").orderBy("place")
    end = F.sum(col("gap") + col("size")).over(match_window).cast("int")
    with_offsets = with_features.distinct().withColumn("end", end)
    start = (col("end") - col("size")).alias("start")
    return with_offsets.select(*_TEXT_KEY, "kind", start, "end", "certain", "features")


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Estimate reliabilities and train the classifier on the full `find_candidate_spans` output.

    Few labelers apply to each kind, so at most tens of thousands of distinct feature patterns are
    collected to the driver.
    """
    labelers = build_labelers()
    pattern_counts = np.array(
        sorted(candidates.groupBy("features").count().collect()), np.int64
    )
    patterns, counts = pattern_counts.reshape(-1, 2).T
    features = (
        patterns[:, None]
        >> np.arange(len(labelers) + len(SHAPES) + len(_LENGTH_THRESHOLDS))
        & 1
    )
    votes = features[:, : len(labelers)] * [labeler.vote for labeler in labelers]
    reliabilities = estimate_reliabilities(votes, counts)
    weights = fit_logistic(features, posteriors(votes, reliabilities), counts)
    reliability_by_name = dict(
        zip((labeler.name for labeler in labelers), reliabilities.tolist())
    )
    return SpanClassifier(reliability_by_name, tuple(weights.tolist()))


def _chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """Slice a chunked text, avoiding the scan from the start that a UTF-8 offset lookup needs."""
    first, last = (floor(offset / _CHUNK_CHARS).cast("int") for offset in (start, end))
    joined_chunks = array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return substr(joined_chunks, start % _CHUNK_CHARS + 1, end - start)


def _find_matches_by_kind(documents: DataFrame) -> DataFrame:
    """Return the matched ``values`` and surrounding ``gaps`` for each text and matching kind."""
    prefilters = sorted({shape.sign for shape in SHAPES.values()})
    flagged = documents.select(
        "doc_id",
        xxhash64("text").alias("version"),
        "text",
        *(
            col("text").rlike(prefilter).alias(f"sign_{i}")
            for i, prefilter in enumerate(prefilters)
        ),
    )
    match_exprs, gap_exprs = [], []
    for kind, (pattern, prefilter) in SHAPES.items():
        values = regexp_extract_all("text", lit(pattern), 0)
        may_match = col(f"sign_{prefilters.index(prefilter)}")
        match_exprs.append(
            struct(lit(kind).alias("kind"), when(may_match, values).alias("values"))
        )
        gap_exprs.append(when(col("kind") == kind, split("text", pattern)))
    matches = flagged.select(*_TEXT_KEY, "text", inline(array(*match_exprs))).filter(
        size("values") > 0
    )
    return matches.select(
        *_TEXT_KEY, "kind", "values", coalesce(*gap_exprs).alias("gaps")
    )


def _find_accepted_spans(documents: DataFrame, min_probability: float) -> DataFrame:
    """Return certain or above-threshold spans, with ``covered`` as the max end of earlier spans."""
    candidates = stage(find_candidate_spans(documents), "candidates")
    probability = fit_span_classifier(candidates).probability()
    failed_validation = col("kind").isin(*CHECKED_KINDS) & ~col("certain")
    span_window = Window.partitionBy(_TEXT_KEY).orderBy(
        "start", desc("end"), desc("certain"), "kind"
    )
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.withColumn("probability", probability)
        .filter(col("certain") | (col("probability") > min_probability))
        .withColumn(
            "kind", when(failed_validation, OTHER_NUMBER).otherwise(col("kind"))
        )
        .withColumn("covered", coalesce(max_prev_end, lit(0)))
    )


def _join_by_text(
    documents: DataFrame, spans: DataFrame, spans_agg: Column
) -> DataFrame:
    """Left-join each document, as a ``row`` struct, to its aggregated spans in ``found``."""
    rows = documents.select(
        struct("*").alias("row"), xxhash64("text").alias("text_hash")
    )
    same_text = col("text_hash") == col("version")
    same_id = col("row.doc_id").eqNullSafe(col("doc_id"))
    spans_by_text = prepare_lookup_table(
        spans.groupBy(_TEXT_KEY).agg(spans_agg.alias("found"))
    )
    return rows.join(spans_by_text, same_id & same_text, "left")
