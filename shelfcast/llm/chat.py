"""Split conversations into training windows that fit a token budget, using Spark SQL.

Turns are rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Conversations are split at turn
boundaries using prefix sums of token counts. Every window starts with the conversation's system
turn and some overlapping history. The loss mask selects only assistant turns new to the window.

Tasks hold at most one section of a conversation at a time, so conversations can be any length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import let, null_to_empty
from shelfcast.operators.ordered import OrderedRows
from shelfcast.session import enable_skew_join_optimization
from shelfcast.sources.storage import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SYSTEM, ASSISTANT = "system", "assistant"

# Per-turn template overhead: two delimiters, the role and two newlines.
_TEMPLATE_TOKENS = 5
_SORT_COLUMNS = ("is_unnumbered", "turn", "role", "opening", "digest")
_CONTENT_COLUMNS = ("text", "tokens")


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for training windows.

    Attributes:
        window_tokens: Maximum tokens per window. Turns are never split, so a turn that does not fit
            even without history gets its own oversized window.
        history_tokens, history_turns: Maximum overlap with the preceding turns.
        section_turns: Turns per section. Each section starts a new window, regardless of tokens.
    """

    window_tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 4
    section_turns: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError(
                "history_turns must be at least 0 and less than section_turns"
            )


def escape(text: Column) -> Column:
    """Escape turn delimiters by inserting an extra backslash between each ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def estimate_token_count(text: Column) -> Column:
    """Estimate tokens: one per run of up to four letters or digits, and one per other symbol."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


def format_windows(
    turns_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Build windows from ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and
    rows with a null ``turn`` sort last. Rows sharing a turn number are all kept, including
    duplicates, and ordered by role and text. A leading system turn is included in every window.

    Args:
        turns_df: One row per turn.
        budget: Window size limits.
        token_count: Per-row token count from a real tokenizer, overriding ``estimate_token_count``.

    Returns:
        One row per window: ``conv_id``; ``first_turn``, the zero-based index of its first new turn;
        ``n_repeated``, the number of leading turns repeated from earlier windows; ``n_tokens``;
        ``text``; and ``loss_spans``, each with ``start`` and ``end`` code point offsets into it.
    """
    text = null_to_empty("text")
    n_tokens = (
        estimate_token_count(text)
        if token_count is None
        else F.coalesce(token_count, F.lit(0))
    )
    normalized_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        F.left(text, F.lit(32)).alias("opening"),
        F.xxhash64(text).alias("digest"),
        text.alias("text"),
        (n_tokens.cast("long") + _TEMPLATE_TOKENS).alias("tokens"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(*_SORT_COLUMNS, "is_own", *_CONTENT_COLUMNS))
    )
    sections = _assign_sections(normalized_df, budget).groupBy(
        "conversation", "section"
    )
    windows = _build_section_windows(
        F.col("turns"), F.col("section") * budget.section_turns, budget
    )
    return sections.agg(sorted_turns.alias("turns")).select(
        "conversation.conv_id", F.inline(windows)
    )


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Parse formatted windows and add unescaped ``new_turns`` and ``loss_text`` columns."""

    def parse_turn(segment: Column) -> Column:
        role, body = (F.split(segment, "\n", 2)[idx] for idx in (0, 1))
        text = F.left(body, F.length(body) - len(TURN_END))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    def extract_span_text(span: Column) -> Column:
        return unescape(
            F.substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    segments = F.split("text", rf"\Q{TURN_START}\E")
    new_segments = F.filter(segments, lambda _, idx: idx > F.col("n_repeated"))
    return windows_df.withColumns(
        {
            "new_turns": F.transform(new_segments, parse_turn),
            "loss_text": F.array_join(F.transform("loss_spans", extract_span_text), ""),
        }
    )


def _assign_sections(df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign turns to sections, replicating the first turn and recent history into later sections.

    Only multi-section conversations need row numbers, which are computed in blocks.
    """
    enable_skew_join_optimization(df.sparkSession)
    section_size = budget.section_turns
    long_counts_df = materialize(
        df.groupBy("conversation").count().filter(F.col("count") > section_size)
    )
    short_df = df.join(long_counts_df, "conversation", "left_anti")
    short_df = short_df.withColumns(
        {"section": F.lit(0).cast("long"), "is_own": F.lit(True)}
    )
    if long_counts_df.isEmpty():
        return short_df

    long_df = df.join(long_counts_df, "conversation").withColumn(
        "serial", F.monotonically_increasing_id()
    )
    long_df = materialize(long_df.withColumn("conv_id", F.col("conversation.conv_id")))
    numbered = OrderedRows.by(
        long_df, ["conv_id", *_SORT_COLUMNS, "serial"]
    ).with_position("at", ["conv_id"])

    turn_idx = F.col("at")
    primary_section = F.floor(turn_idx / section_size)
    last_section = F.floor((F.col("count") - 1) / section_size)
    overlap_end = F.when(turn_idx == 0, last_section).otherwise(
        F.floor((turn_idx + budget.history_turns) / section_size)
    )
    exploded_df = numbered.rows.withColumn(
        "section",
        F.explode(F.sequence(primary_section, F.least(overlap_end, last_section))),
    )
    exploded_df = exploded_df.withColumn("is_own", F.col("section") == primary_section)
    return short_df.unionByName(exploded_df.select(*short_df.columns))


def _build_section_windows(
    turns: Column, section_start: Column, budget: WindowBudget
) -> Column:
    """Build one section's windows. ``turns`` must start with the conversation's first turn."""
    n_system = (turns[0]["role"] == SYSTEM).cast("int")
    system_tokens = n_system * turns[0]["tokens"]
    is_first_section = turns[0]["is_own"]
    min_history_start = F.when(is_first_section, n_system).otherwise(1)
    n_replicated = F.when(is_first_section, 0).otherwise(1 + budget.history_turns)

    def pack_windows(token_offsets: Column) -> Column:
        """Pack turns into windows greedily, given the prefix sums of their token counts."""

        def count_tokens(history_start: Column, end: Column) -> Column:
            return (
                system_tokens
                + F.get(token_offsets, end)
                - F.get(token_offsets, history_start)
            )

        def start_window(start: Column) -> Column:
            def fits_budget(history_start: Column) -> Column:
                history_tokens = F.get(token_offsets, start) - F.get(
                    token_offsets, history_start
                )
                fits_window = (
                    count_tokens(history_start, start + 1) <= budget.window_tokens
                )
                return (history_tokens <= budget.history_tokens) & fits_window

            candidates = F.sequence(
                F.greatest(start - budget.history_turns, min_history_start), start
            )
            history_start = F.coalesce(
                F.array_min(F.filter(candidates, fits_budget)), start
            )
            return F.struct(history_start.alias("history"), start.alias("start"))

        def add_turn(spans: Column, idx: Column) -> Column:
            fits_window = (
                count_tokens(F.element_at(spans, -1)["history"], idx + 1)
                <= budget.window_tokens
            )
            return F.when(fits_window, spans).otherwise(
                F.array_append(spans, start_window(idx))
            )

        def render_window(span: Column, next_span: Column) -> Column:
            history_start = span["history"]
            start = span["start"]
            end = F.coalesce(next_span["start"], F.size(turns))
            is_first_window = is_first_section & (start == min_history_start)
            n_repeated = F.when(is_first_window, 0).otherwise(
                n_system + start - history_start
            )
            first_turn = F.when(is_first_window, 0).otherwise(
                section_start + start - n_replicated
            )
            body = F.slice(turns, history_start + 1, end - history_start)
            rendered_expr = F.transform(
                F.concat(F.slice(turns, 1, n_system), body), _render_turn
            )
            return let(
                rendered_expr,
                lambda rendered_turns: F.struct(
                    first_turn.alias("first_turn"),
                    n_repeated.alias("n_repeated"),
                    count_tokens(history_start, end).alias("n_tokens"),
                    F.array_join(rendered_turns["text"], "").alias("text"),
                    _loss_spans(rendered_turns, n_repeated).alias("loss_spans"),
                ),
            )

        first_idx = F.greatest(n_replicated, min_history_start)
        remaining_indices = F.filter(
            F.sequence(F.lit(0), F.size(turns) - 1), lambda idx: idx > first_idx
        )
        return let(
            F.aggregate(remaining_indices, F.array(start_window(first_idx)), add_turn),
            lambda spans: F.zip_with(
                spans, F.slice(spans, 2, F.size(spans)), render_window
            ),
        )

    return let(_prefix_sums(turns["tokens"]), pack_windows)


def _prefix_sums(values: Column) -> Column:
    def append_sum(acc: Column, value: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + value)

    return F.aggregate(values, F.array(F.lit(0).cast("long")), append_sum)


def _render_turn(turn: Column) -> Column:
    """Apply the chat template to a turn. The role is URL-encoded, a no-op for standard roles."""
    header = F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n"))
    return F.struct(
        F.concat(header, escape(turn["text"]), F.lit(TURN_END)).alias("text"),
        F.length(header).alias("head_length"),
        (turn["role"] == ASSISTANT).alias("is_target"),
    )


def _loss_spans(rendered_turns: Column, n_repeated: Column) -> Column:
    def build_spans(offsets: Column) -> Column:
        def build_span(turn: Column, idx: Column) -> Column:
            start = offsets[idx] + turn["head_length"]
            end = offsets[idx + 1] - len(TURN_END)
            is_new_target = turn["is_target"] & (idx >= n_repeated)
            return F.when(
                is_new_target, F.struct(start.alias("start"), end.alias("end"))
            )

        return F.array_compact(F.transform(rendered_turns, build_span))

    return let(
        _prefix_sums(F.transform(rendered_turns["text"], lambda text: F.length(text))),
        build_spans,
    )
