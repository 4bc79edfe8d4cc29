"""Format conversations as training windows with loss masks, using only DataFrame functions.

The template is ``<s>[SYS]...[/SYS][INST]...[/INST][REPLY]...</s>``; any other role is rendered as
``[ROLE]name[/ROLE]...</s>``. In role names and texts, the first character of a control string is
escaped as an HTML character reference, so content cannot inject a turn.

Conversations are formatted in sections with a bounded number of turns. Most have one section and
need one shuffle. For longer ones, the end of a candidate window at each turn is computed from token
counts alone, and those ends are followed from the first turn. Sections are then aligned to window
starts, so they distribute the work without affecting window boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tillwise.llm.hops import follow_hops
from tillwise.workspace import prepare_lookup_table, checkpoint

START, END, REPLY = "<s>", "</s>", "[REPLY]"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": (REPLY, END),
}
MARKER_TOKENS = 3

# (character, lookahead that triggers escaping, replacement). Applied in this order.
_ESCAPES = (
    ("&", "amp;|lt;|#91;", "&amp;"),
    ("<", "/?s>", "&lt;"),
    ("[", r"/?(?:SYS|INST|REPLY|ROLE)\]", "&#91;"),
)
_TURN_END = r"\[/SYS\]|\[/INST\]|</s>"
_MAX_TURN = 2**63 - 1
_TURN_ORDER = ["turn", "role", "text", "tokens"]
_SECTION_KEY = ["conv_id", "n_sections", "section"]
# With the text removed, the turns of this many sections fit in one row.
_SECTIONS_PER_CHUNK = 16


@dataclass(frozen=True)
class WindowSettings:
    """The token budget per window (``max_tokens``) and limits on how much history is repeated.

    ``section_turns`` is the approximate number of turns formatted per row; it does not affect the
    resulting windows.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 256


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count at four bytes per token, typical of byte-level vocabularies."""
    return ceil(octet_length(text) / 4)


def escape(text: Column) -> Column:
    """Escape control strings, leaving other uses of the same characters unchanged."""
    for character, lookahead, entity in _ESCAPES:
        text = regexp_replace(text, rf"\{character}(?={lookahead})", entity)
    return text


def unescape(text: Column) -> Column:
    """Restore text escaped by `escape`."""
    for character, _, entity in reversed(_ESCAPES):
        text = replace(text, lit(entity), lit(character))
    return text


def format_conversations(
    turns: DataFrame,
    settings: WindowSettings = WindowSettings(),
    tokens: Column | None = None,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of whole turns.

    Returns ``conv_id``, its ``n_sections``, ``section`` and ``part`` (which order a conversation's
    windows), ``text``, ``n_tokens``, ``n_repeated`` and ``loss_spans``. A window begins with
    ``n_repeated`` turns repeated from earlier windows: the leading system turn and as much history
    as fits. The loss spans (code points, end exclusive) cover the remaining assistant texts, so
    each is a target exactly once.

    ``tokens`` gives each turn's exact token count; by default it is estimated. An oversized turn
    gets its own over-budget window; nothing is truncated. A null role or text is treated as empty,
    null turn numbers sort last, ties are broken by role and text, and duplicate rows are kept as
    separate turns. Rows with a null ``conv_id`` form one conversation. Turn numbers only define the
    order and may have gaps. Other columns are ignored, and empty input produces no windows.
    ``turns`` is read three times and should be materialized.
    """
    token_count = estimated_tokens(col("text")) if tokens is None else tokens
    normalized = turns.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
        (greatest(token_count, lit(0)).cast("long") + MARKER_TOKENS).alias("tokens"),
    )
    sectioned = _assign_turns_to_sections(normalized, settings)
    spans = _aggregate_sections(sectioned).select(
        "*", posexplode(_window_spans(settings)).alias("part", "span")
    )
    return spans.select(*_SECTION_KEY, "part", *_window_columns())


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text, adding its new ``turns`` (role, text) and unescaped ``targets``."""
    marked = split(substr("text", lit(len(START) + 1)), _TURN_END)
    new_turns = F.filter(
        marked, lambda turn, index: (index >= col("n_repeated")) & (turn != "")
    )

    def extract_target(span: Column) -> Column:
        return unescape(substr("text", span["start"] + 1, span["end"] - span["start"]))

    return windows.withColumns(
        {
            "turns": transform(new_turns, _parse_turn),
            "targets": transform("loss_spans", extract_target),
        }
    )


def _render_turn() -> Column:
    opening = concat(lit("[ROLE]"), escape(col("role")), lit("[/ROLE]"))
    closing = lit(END)
    for role, (prefix, suffix) in ROLE_MARKERS.items():
        opening = when(col("role") == role, prefix).otherwise(opening)
        closing = when(col("role") == role, suffix).otherwise(closing)
    return concat(opening, escape(col("text")), closing)


def _parse_turn(marked: Column) -> Column:
    def build_turn(role: Column, text: Column) -> Column:
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    body = substr(marked, lit(len("[ROLE]") + 1))
    parsed = build_turn(
        substring_index(body, "[/ROLE]", 1), substring_index(body, "[/ROLE]", -1)
    )
    for role, (prefix, _) in ROLE_MARKERS.items():
        known_role_turn = build_turn(lit(role), substr(marked, lit(len(prefix) + 1)))
        parsed = when(marked.startswith(prefix), known_role_turn).otherwise(parsed)
    return parsed


def _assign_turns_to_sections(turns: DataFrame, settings: WindowSettings) -> DataFrame:
    """Assign each turn a ``section``, copying context into later sections with ``is_repeat``."""
    n_sections = ceil(count("*") / settings.section_turns).alias("n_sections")
    sizes = turns.groupBy(col("conv_id").alias("owner")).agg(n_sections)
    sizes = checkpoint(sizes.filter(col("n_sections") > 1))
    single_section_cols = {
        "n_sections": expr("1L"),
        "section": expr("0L"),
        "is_repeat": lit(False),
    }
    if (max_sections := sizes.agg(F.max("n_sections")).first()[0]) is None:
        return turns.withColumns(single_section_cols)

    long_convs = prepare_lookup_table(sizes)
    same_conv = col("conv_id").eqNullSafe(col("owner"))
    single_section = turns.join(long_convs, same_conv, "left_anti").withColumns(
        single_section_cols
    )
    numbered = _renumber_turns(turns.join(long_convs, same_conv).drop("owner"))
    windows = _window_hops(numbered, settings, max_sections * settings.section_turns)
    first, turn = col("first"), col("turn")
    history_start = greatest(first - settings.history_turns, lit(0))
    assignments = (
        windows.groupBy("chain", floor(first / settings.section_turns).alias("section"))
        .agg(F.min("first").alias("first"), F.max("next").alias("next"))
        .withColumn(
            "turns", array_union(sequence(history_start, col("next") - 1), lit([0]))
        )
        .select("chain", "section", "first", explode("turns").alias("turn"))
    )
    multi_section = (
        numbered.withColumn("chain", struct("conv_id"))
        .join(assignments.hint("merge"), ["chain", "turn"])
        .filter((turn >= history_start) | (col("role") == "system"))
        .withColumn("is_repeat", turn < first)
    )
    return single_section.unionByName(multi_section.drop("chain", "first"))


def _window_hops(
    numbered: DataFrame, settings: WindowSettings, max_turns: int
) -> DataFrame:
    """Return, per ``chain``, each window's ``first`` new turn and that of the ``next`` window.

    Each chunk of token counts also includes the system turn, the preceding history, and as many
    lookahead turns as could fit in the token budget.
    """
    lookahead = settings.max_tokens // MARKER_TOKENS
    chunk_size = max(_SECTIONS_PER_CHUNK * settings.section_turns, lookahead)
    turn = col("turn")
    section = col("section")
    carried = col("carried")
    is_system_prompt = (turn == 0) & (col("role") == "system")
    last_use = when(is_system_prompt, col("n_sections") * settings.section_turns)
    bounds = greatest(turn - lookahead, lit(0)), last_use.otherwise(
        turn + settings.history_turns
    )
    counts = (
        numbered.withColumns(
            {"text": lit(""), "role": when(is_system_prompt, "system").otherwise("")}
        )
        .withColumn(
            "section",
            explode(sequence(*(floor(bound / chunk_size) for bound in bounds))),
        )
        .withColumn("is_repeat", turn < section * chunk_size)
    )

    def build_hop(span: Column) -> Column:
        first, high = (
            section * chunk_size + span[name] - carried for name in ("first", "high")
        )
        token_offset = _prefix_sum_before(
            span["first"], "token_sum"
        ) - _prefix_sum_before(carried, "token_sum")
        may_enter = (token_offset <= settings.max_tokens).alias("may_enter")
        return struct(first.alias("first"), high.alias("next"), may_enter)

    starts = sequence(carried, least(carried + chunk_size, size("turns")) - 1)
    hops = transform(
        transform(starts, lambda first: _window_starting_at(first, settings)), build_hop
    )
    chunks = _aggregate_sections(counts).select(
        struct("conv_id").alias("chain"), hops.alias("hops")
    )
    return follow_hops(chunks, chunk_size, max_turns)


def _renumber_turns(turns: DataFrame) -> DataFrame:
    """Renumber ``turn`` from 0 within each conversation, without gaps or ties.

    Each sorted partition is numbered independently, then offset by the turns in earlier partitions.
    The source partition id breaks ties, so duplicate rows are also spread across partitions.
    """
    segment_key = struct("conv_id", spark_partition_id().alias("partition"))
    ordered = checkpoint(
        turns.withColumn("origin", spark_partition_id())
        .orderBy("conv_id", *_TURN_ORDER, "origin")
        .withColumns({"share": segment_key, "serial": monotonically_increasing_id()})
    )
    segments = ordered.groupBy("share").agg(
        F.max("serial").alias("last"), count("*").alias("size")
    )
    running_count = F.sum("size").over(
        Window.partitionBy("share.conv_id").orderBy("share.partition")
    )
    offsets = prepare_lookup_table(
        segments.select("share", (running_count - 1 - col("last")).alias("shift"))
    )
    renumbered = ordered.join(offsets, "share").withColumn(
        "turn", col("serial") + col("shift")
    )
    return renumbered.select(*turns.columns)


def _aggregate_sections(turns: DataFrame) -> DataFrame:
    """Collect each section's ordered ``turns``, with prefix sums of token and character counts.

    The first ``carried`` turns come from earlier sections. ``lead`` is 1 if the conversation starts
    with a system turn, which is then also the section's first turn.
    """
    running_window = Window.partitionBy(_SECTION_KEY).orderBy(_TURN_ORDER)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_prefix_sums = (
        turns.repartition(*_SECTION_KEY)
        .withColumn("marked", _render_turn())
        .withColumn("token_sum", F.sum("tokens").over(running_window))
        .withColumn("char_sum", F.sum(length("marked")).over(running_window))
    )
    turn_struct = struct("token_sum", "char_sum", "role", "marked")
    sections = with_prefix_sums.groupBy(_SECTION_KEY).agg(
        sort_array(collect_list(turn_struct)).alias("turns"),
        count_if("is_repeat").cast("int").alias("carried"),
        ((col("n_sections") == 1) | (F.min("turn") == 0)).alias("has_opening"),
    )
    lead = (col("has_opening") & (col("turns")[0]["role"] == "system")).cast("int")
    return sections.filter(size("turns") > col("carried")).withColumn("lead", lead)


def _prefix_sum_before(index: Column, sum_field: str) -> Column:
    return coalesce(get("turns", index - 1)[sum_field], lit(0))


def _window_size(low: Column, high: Column, sum_field: str) -> Column:
    """Return the total size of the system turn and the turns in ``[low, high)``."""
    return (
        _prefix_sum_before(col("lead"), sum_field)
        + _prefix_sum_before(high, sum_field)
        - _prefix_sum_before(low, sum_field)
    )


def _window_starting_at(first: Column, settings: WindowSettings) -> Column:
    """Return the window span with history ``[low, first)`` and new turns ``[first, high)``."""

    def fits_budget(low: Column, high: Column) -> Column:
        return _window_size(low, high, "token_sum") <= settings.max_tokens

    def history_fits(low: Column) -> Column:
        history_tokens = _prefix_sum_before(first, "token_sum") - _prefix_sum_before(
            low, "token_sum"
        )
        return (
            (low >= col("lead"))
            & (history_tokens <= settings.history_tokens)
            & fits_budget(low, first + 1)
        )

    def build_span(low: Column) -> Column:
        def bisect(high: Column, step: Column) -> Column:
            can_extend = (high + step <= size("turns")) & fits_budget(low, high + step)
            return when(can_extend, high + step).otherwise(high)

        bits = min((settings.max_tokens // MARKER_TOKENS).bit_length(), 30)
        high = aggregate(
            lit([1 << bit for bit in range(bits, -1, -1)]), first + 1, bisect
        )
        return struct(low.alias("low"), first.alias("first"), high.alias("high"))

    history_start = array_min(
        F.filter(sequence(first - settings.history_turns, first), history_fits)
    )
    # Wrap the history start in an array so it is evaluated once rather than at every search step.
    return transform(
        array(coalesce(history_start, greatest(first, col("lead")))), build_span
    )[0]


def _window_spans(settings: WindowSettings) -> Column:
    """Return a section's window spans, each starting where the previous one ends."""

    def add_window(spans: Column, index: Column) -> Column:
        is_covered = index < try_element_at(spans, lit(-1))["high"]
        appended = concat(spans, array(_window_starting_at(index, settings)))
        return when(is_covered, spans).otherwise(appended)

    empty_spans = array().cast("array<struct<low: int, first: int, high: int>>")
    return aggregate(sequence("carried", size("turns") - 1), empty_spans, add_window)


def _window_columns() -> list[Column]:
    low, first, high = (col("span")[name] for name in ("low", "first", "high"))
    turns, lead = col("turns"), col("lead")

    def build_loss_span(index: Column) -> Column:
        start = len(START) + _window_size(low, index, "char_sum") + len(REPLY)
        end = len(START) + _window_size(low, index + 1, "char_sum") - len(END)
        return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    window_turns = concat(F.slice(turns, 1, lead), F.slice(turns, low + 1, high - low))
    target_indices = F.filter(
        sequence(first, high - 1), lambda i: turns[i]["role"] == "assistant"
    )
    return [
        concat(lit(START), array_join(window_turns["marked"], "")).alias("text"),
        _window_size(low, high, "token_sum").alias("n_tokens"),
        (lead + first - low).alias("n_repeated"),
        transform(target_indices, build_loss_span).alias("loss_spans"),
    ]
