"""Format preference pairs as a prompt with chosen and rejected completions, using only Spark SQL.

The two conversations in a pair usually start with the same turns. Their longest common prefix is
rendered once, as the prompt. The remaining turns on each side form that side's completion, with a
character-level loss mask that covers the assistant's text and its end-of-turn marker.

Turns are shuffled once. A skewed pair with a large share of all turns is numbered in slices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowrelay.functions.sql import literal
from rowrelay.operators.frames import aggregate, add_columns, union_all
from rowrelay.operators.ordered import SlicedWindow, previous_non_null, running_sum

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``turn_start``, role, ``role_end``, text, ``turn_end`` and ``separator``.

    If a role or text contains either turn marker, the marker is escaped by inserting a space after
    its first character, so that content cannot inject a turn.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Pair two tables of turns (``conv_id``, ``turn``, ``role``, ``text``) by ``conv_id``.

    Turns are ordered by ``turn``, nulls last, with ties broken by a hash of role and text. Turn
    numbers are not compared across sides. Duplicate rows are dropped, a null text becomes empty, a
    null role becomes the template's ``missing_role``, and null ids match each other. If one side is
    missing there is no common prefix, and empty inputs produce an empty result.

    Returns:
        ``conv_id``, ``part``, ``prompt``, ``prompt_turns``, ``chosen``, ``rejected``,
        ``chosen_mask`` and ``rejected_mask`` (end-exclusive code point spans in the completion)
        and ``is_trainable``, whether both masks are non-empty. A pair is a single row, part 0,
        unless it is longer than ``turns_per_part``. Longer pairs are split into multiple parts to
        bound the row size; concatenate the parts to recover the full texts.
    """
    turns = union_all(
        _clean_turns(df, side, template)
        for side, df in zip(SIDES, (chosen, rejected), strict=True)
    )
    window = SlicedWindow.sampled(turns, ["pair"], "place")
    running_counts = {
        side: running_sum(f"IF(place.side = '{side}', 1, 0)") for side in SIDES
    }
    numbered = window.scan(
        window.scan_distinct(window.thin(turns)), **running_counts
    ).selectExpr(
        "pair",
        "place.side",
        "said",
        "IF(place.side = 'chosen', chosen, rejected) - 1 AS number",
    )
    sorted_turns_expr = (
        "sort_array(collect_list(IF(side = '{}', struct(number, said), NULL))).said"
    )
    parts = aggregate(
        add_columns(numbered, part=f"number DIV {turns_per_part}"),
        ["pair", "part"],
        **{side: sorted_turns_expr.format(side) for side in SIDES},
    )
    first_mismatch_expr = (
        "array_position(zip_with(chosen, rejected, (a, b) -> a <=> b), false)"
    )
    parts = SlicedWindow(["pair"], "part", ["part"] if window.slicing else []).scan(
        add_columns(parts, fork=f"CAST(nullif({first_mismatch_expr}, 0) - 1 AS INT)"),
        earlier_fork=previous_non_null("fork"),
    )
    with_prefix_length = add_columns(
        parts, shared="IF(earlier_fork IS NULL, coalesce(fork, size(chosen)), 0)"
    )
    completion_exprs = {
        side: f"slice({side}, shared + 1, size({side}))" for side in SIDES
    }
    rendered = with_prefix_length.selectExpr(
        "pair.conv_id",
        "part",
        f"{_render_turns('slice(chosen, 1, shared)', template)} AS prompt",
        "shared AS prompt_turns",
        *(
            f"{_render_turns(completion_exprs[side], template)} AS {side}"
            for side in SIDES
        ),
        *(
            f"{_mask(completion_exprs[side], template)} AS {side}_mask"
            for side in SIDES
        ),
    )
    return add_columns(
        rendered, is_trainable="size(chosen_mask) > 0 AND size(rejected_mask) > 0"
    )


def _clean_turns(turns: DataFrame, side: str, template: ChatTemplate) -> DataFrame:
    def sanitize_column(column: str, default: str) -> str:
        expr = f"coalesce(CAST({column} AS STRING), {literal(default)})"
        for marker in filter(None, (template.turn_start, template.turn_end)):
            expr = f"replace({expr}, {literal(marker)}, {literal(f'{marker[0]} {marker[1:]}')})"
        return f"{expr} AS {column}"

    message_expr = f"struct({sanitize_column('role', template.missing_role)}, {sanitize_column('text', '')})"
    return turns.selectExpr(
        "struct(conv_id) AS pair", "turn", f"{message_expr} AS said"
    ).selectExpr(
        "pair",
        "said",
        f"struct('{side}' AS side, turn IS NULL AS is_last, turn, xxhash64(said) AS tie) AS place",
    )


def _render_turns(turns_expr: str, template: ChatTemplate) -> str:
    prefix = literal(template.turn_start)
    role_end = literal(template.role_end)
    suffix = literal(template.turn_end + template.separator)
    rendered_turn_expr = f"concat({prefix}, said.role, {role_end}, said.text, {suffix})"
    return f"array_join(transform({turns_expr}, said -> {rendered_turn_expr}), '')"


def _mask(turns_expr: str, template: ChatTemplate) -> str:
    """Build SQL for the loss mask spans of the rendered turns, in one pass with a running offset."""
    start_expr = f"state.done + {len(template.turn_start + template.role_end)} + length(said.role)"
    end_expr = f"{start_expr} + length(said.text) + {len(template.turn_end)}"
    span_expr = f"named_struct('start', {start_expr}, 'end', {end_expr})"
    is_trained_expr = f"said.role = {literal(template.trained_role)}"
    spans_expr = (
        f"IF({is_trained_expr}, array_append(state.spans, {span_expr}), state.spans)"
    )
    empty_spans_expr = "CAST(array() AS ARRAY<STRUCT<start: BIGINT, end: BIGINT>>)"
    return (
        f"aggregate({turns_expr}, named_struct('done', 0L, 'spans', {empty_spans_expr}),"
        f" (state, said) -> named_struct('done', {end_expr} + {len(template.separator)},"
        f" 'spans', {spans_expr}), state -> state.spans)"
    )
