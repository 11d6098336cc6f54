"""Chat formatting by prefix-target expansion, in built-in functions only.

Every assistant turn becomes an example of its own: all turns before it are the context, and only
that reply is under the loss mask. Each reply is therefore trained exactly once.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    instr,
    isnull,
    left,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tickloom.functions.payloads import with_columns_no_pushdown
from tickloom.session import repartition_for_parallelism

ASSISTANT = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Writes a turn as `<|role|>`, a line break, the text and `</s>`.

    Inside roles and texts, the three markers and the `reserved` strings get a backslash after
    their first character, so `</s>` becomes `<\/s>`. A spelling that already has backslashes there
    gets one more, which makes this reversible. No other text changes.
    """

    role_start: str = "<|"
    role_end: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<SYS>", "</SYS>")

    def __post_init__(self):
        for control in self.controls:
            if len(control) < 2 or control[0] in control[1:] or "\\" in control:
                raise ValueError(
                    f"{control!r} needs two characters, its first only once, and no backslash"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """The strings that never occur in escaped text."""
        return (self.role_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Make every control string in `text` harmless."""
        escaped = text
        for control in self.controls:
            escaped = regexp_replace(
                escaped, _control_prefix_pattern(control, ""), r"$1\\"
            )
        firsts = re.escape("".join({control[0]: None for control in self.controls}))
        return when(text.rlike(f"[{firsts}]"), escaped).otherwise(text)

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        plain = text
        for control in reversed(self.controls):
            plain = regexp_replace(plain, _control_prefix_pattern(control, r"\\"), "$1")
        return when(text.contains("\\"), plain).otherwise(text)

    def header(self, role: Column) -> Column:
        """What stands before the text of a turn."""
        return concat(
            lit(self.role_start), self.escape(role), lit(self.role_end + "\n")
        )

    def parse(self, formatted: Column) -> Column:
        """Read formatted text back into an array of (role, text)."""

        def turn(piece: Column) -> Column:
            named = substr(piece, lit(len(self.role_start) + 1))
            role_stop = instr(named, self.role_end)
            role = left(named, role_stop - 1)
            text = substr(named, role_stop + len(self.role_end) + 1)
            return struct(role.alias("role"), text.alias("text"))

        def restored(turn: Column) -> Column:
            return struct(
                *(self.unescape(turn[name]).alias(name) for name in ("role", "text"))
            )

        pieces = array_remove(split(formatted, re.escape(self.turn_end)), "")
        return transform(transform(pieces, turn), restored)


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    train_turn_end: bool = False,
    examples_per_piece: int = 16,
) -> DataFrame:
    """(conv_id, n_turns, text, loss_start, loss_end, is_last) from (conv_id, turn, role, text).

    There is one example per assistant turn, holding the first `n_turns` turns. The loss mask runs
    from `loss_start` to before `loss_end`, in code points from 0, and includes the end marker if
    `train_turn_end`. With `keep_unanswered`, a conversation that does not end in a reply gets one
    more example, whole and with an empty mask, so that no turn is lost.

    Turns are ordered by `turn`, nulls last, then by role and text. Repeated rows all stay. A null
    role or text is empty, rows with a null conv_id form one conversation, and other columns are
    ignored. The last example holds its whole conversation, which must therefore fit in a row. The
    output grows with the square of that length, so a conversation with more than
    `examples_per_piece` examples is written by several tasks.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    in_order = sort_array(collect_list(struct(isnull("turn"), "turn", role, text)))

    def written(turn: Column) -> Column:
        said = template.escape(turn["text"])
        return concat(template.header(turn["role"]), said, lit(template.turn_end))

    def target(turn: Column, index: Column) -> Column:
        closes = lit(keep_unanswered) & (index + 1 == F.size("turns"))
        return when((turn["role"] == ASSISTANT) | closes, index + 1)

    gathered = turns.groupBy("conv_id").agg(in_order.alias("turns"))
    marked = with_columns_no_pushdown(
        gathered, targets=array_compact(transform("turns", target))
    )
    conversations = marked.select(
        "conv_id",
        transform("turns", written).alias("segments"),
        "targets",
        array_max("targets").alias("last"),
    )
    is_long = F.size("targets") > examples_per_piece
    pieces = _chunk_conversations(conversations.filter(is_long), examples_per_piece)
    return _build_examples(
        conversations.filter(~is_long).unionByName(pieces), template, train_turn_end
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """The unescaped text under the loss mask of an example from `expand_replies`."""
    length = col("loss_end") - col("loss_start")
    return template.unescape(substring("text", col("loss_start") + 1, length))


def _control_prefix_pattern(control: str, after: str) -> str:
    """Matches a control string's first character and `after`, if its rest follows backslashes."""
    return rf"({re.escape(control[0])}){after}(?=\\*+{re.escape(control[1:])})"


def _chunk_conversations(conversations: DataFrame, size: int) -> DataFrame:
    """Deal out each conversation's targets in runs of `size`, with the turns that they need."""
    firsts = explode(sequence(lit(1), F.size("targets"), lit(size)))
    runs = conversations.withColumn("first", firsts)
    runs = runs.withColumn("targets", F.slice("targets", col("first"), size))
    runs = runs.withColumn("segments", F.slice("segments", 1, array_max("targets")))
    return repartition_for_parallelism(runs, "conv_id", "first").drop("first")


def _build_examples(
    conversations: DataFrame, template: ChatTemplate, train_turn_end: bool
) -> DataFrame:
    n_turns = col("n_turns")
    targets = conversations.withColumn("n_turns", explode("targets"))
    examples = targets.select(
        "conv_id",
        n_turns,
        array_join(F.slice("segments", 1, n_turns), "").alias("text"),
        element_at("segments", n_turns).alias("closing"),
        (n_turns == col("last")).alias("is_last"),
    )
    header = template.header(lit(ASSISTANT))
    end = F.length("text") - (0 if train_turn_end else len(template.turn_end))
    reply_start = F.length("text") - F.length("closing") + F.length(header)
    start = when(col("closing").startswith(header), reply_start).otherwise(end)
    return examples.select(
        "conv_id",
        n_turns,
        "text",
        start.alias("loss_start"),
        end.alias("loss_end"),
        "is_last",
    )
