"""Format pairs of chosen and rejected conversations for preference training, in built-ins only.

The turns that both conversations begin with are rendered once, as the prompt. What follows on
each side is its completion, with a mask that marks what the assistant wrote.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from simmerpot.functions.columns import integer_divide
from simmerpot.functions.text import fingerprint
from simmerpot.llm.rows import text_or_empty
from simmerpot.operators.skew import salted_join

_SIDES = ("chosen", "rejected")
_PARTS_PER_SLICE = 500


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `before_role + role + after_role + text + after_text`. The default is ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """An array of turns as one text."""
        rendered = transform(
            turns, lambda turn: concat(self._head(turn), self._body(turn))
        )
        return array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Where the texts and end marks of the trained role lie in the rendering of `turns`."""

        def advance(done: Column, turn: Column) -> Column:
            start = done["length"] + length(self._head(turn))
            end = start + length(self._body(turn))
            longer = array_append(
                done["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, longer).otherwise(
                done["spans"]
            )
            return struct(end.alias("length"), spans.alias("spans"))

        no_spans = array().cast("array<struct<start: int, end: int>>")
        nothing = struct(lit(0).alias("length"), no_spans.alias("spans"))
        return aggregate(turns, nothing, advance)["spans"]

    def _head(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.after_text))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1_024,
) -> DataFrame:
    """A row for each `conv_id`: `prompt`, `chosen`, `rejected`, and a mask for each completion.

    Both tables have rows of `conv_id`, `turn`, `role` and `text`, and number their turns alike.
    The prompt is the longest run of turns, `prompt_turns` of them, that both sides have alike.
    `chosen_mask` and `rejected_mask` list the ranges to train on, in code points from 0 and without
    their end. `trainable` says that both masks mark something.

    No conversation has to fit into a task: each `turns_per_row` turn numbers make a `part` of its
    own, from 0. Joined in the order of the parts, the three texts are those of the whole pair.
    `is_split` marks every row of a conversation that has several, the first too. Such a row is no
    pair on its own: its prompt, masks and `trainable` describe that part alone.

    A null text or role is empty, a null turn comes first, and a null id is an id. Repeated rows
    count once. Different turns with one number are ordered by role and text. If a side is
    missing, the prompt and that completion are empty; if the sides are equal, both completions
    are. Other columns are ignored, and no rows give no rows.
    """
    turns = _pack_turns(chosen, "chosen").unionByName(_pack_turns(rejected, "rejected"))
    part = integer_divide(greatest(col("turn.number"), lit(0)), turns_per_row)
    turns = turns.withColumn("part", part)

    # Only a later part needs to know whether the sides have parted before it.
    later = _compare_turns(turns.filter(col("part") > 0))
    later = salted_join(
        later,
        _find_divergence_points(turns),
        ["conv_id"],
        "part",
        "left",
        _PARTS_PER_SLICE,
    )
    in_prompt = when(col("part") > col("fork"), 0).otherwise(col("prompt_turns"))
    later = later.withColumn("prompt_turns", in_prompt).drop("fork")
    cut = _build_first_parts(turns).unionByName(later)

    rests = {
        side: F.slice(side, col("prompt_turns") + 1, size(side)) for side in _SIDES
    }
    return cut.select(
        "conv_id",
        "part",
        "is_split",
        "prompt_turns",
        template.render(F.slice("chosen", 1, col("prompt_turns"))).alias("prompt"),
        *(template.render(rest).alias(side) for side, rest in rests.items()),
        *(template.mask(rest).alias(f"{side}_mask") for side, rest in rests.items()),
    ).withColumn("trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0))


def _build_first_parts(turns: DataFrame) -> DataFrame:
    """Part 0 of each conversation. A row without a side tells it of later parts, sparing a join."""
    continued = turns.filter(col("part") > 0).select("conv_id").distinct()
    notices = continued.withColumn("part", lit(0))
    rows = turns.filter(col("part") == 0).unionByName(notices, allowMissingColumns=True)
    parts = _compare_turns(rows, bool_or(isnull("side")).alias("is_split"))
    return parts.filter(size("chosen") + size("rejected") > 0)


def _compare_turns(turns: DataFrame, *more: Column) -> DataFrame:
    """Each part's turns on both sides, how many of them begin alike, and `more` aggregates."""

    def turns_of(side: str) -> Column:
        return sort_array(collect_set(when(col("side") == side, col("turn")))).alias(
            side
        )

    agreeing = zip_with(*_SIDES, lambda one, other: one.eqNullSafe(other))
    common = array_position(array_append(agreeing, False), False).cast("int") - 1
    parts = turns.groupBy("conv_id", "part").agg(*map(turns_of, _SIDES), *more)
    return parts.withColumn("prompt_turns", common)


def _find_divergence_points(turns: DataFrame) -> DataFrame:
    """The first part with a turn that only one side has, and whether there are several parts.

    No long text is shuffled for this.
    """
    content = col("turn").withField("text", fingerprint("turn.text"))
    is_chosen = col("side") == "chosen"
    alone = (F.min(is_chosen) == F.max(is_chosen)).alias("alone")
    sides = turns.groupBy("conv_id", "part", content).agg(alone)
    return sides.groupBy("conv_id").agg(
        F.min(when(col("alone"), col("part"))).alias("fork"),
        (F.min("part") < F.max("part")).alias("is_split"),
    )


def _pack_turns(conversations: DataFrame, side: str) -> DataFrame:
    turn = struct(
        col("turn").cast("long").alias("number"),
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    return conversations.select("conv_id", lit(side).alias("side"), turn.alias("turn"))
