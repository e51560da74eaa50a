"""Chat formatting by prefix-target expansion: one training example per assistant turn."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Conversations with more examples than this are split across multiple tasks.
EXAMPLES_PER_TASK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Roles and text are escaped by doubling backslashes and inserting one after the first character
    of each delimiter and ``reserved`` string. This prevents turn injection and is reversible.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    # Special tokens used by other common templates and tokenizers.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        tokens = self.control_strings
        if any(len(token) < 2 or "\\" in token for token in tokens):
            raise ValueError(
                "Control strings need two characters or more, and no backslash"
            )
        suffixes = {token[i:] for token in tokens for i in range(1, len(token))}
        has_nested = sum(token in other for token in tokens for other in tokens) > len(
            tokens
        )
        if has_nested or any(token.startswith(tuple(suffixes)) for token in tokens):
            raise ValueError("Control strings must not be able to overlap")

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The delimiters and reserved strings that require escaping."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        patterns = (
            f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})"
            for c in self.control_strings
        )
        first_chars = "".join(
            sorted({re.escape(token[0]) for token in self.control_strings})
        )
        return F.regexp_replace(
            text, rf"[\\{first_chars}](?:(?<=\\)|{'|'.join(patterns)})", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` structs, one per turn."""

        def parse_turn(body: Column) -> Column:
            role, text = (
                F.substring_index(body, self.role_end, side) for side in (1, -1)
            )
            role = F.substr(role, F.lit(len(self.turn_start) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    train_on_turn_end: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per ``target_role`` turn, with prior turns as context excluded from loss.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    result has ``conv_id``, ``n_turns``, the formatted ``text``, its loss mask as the code point
    range ``[loss_start, loss_end)``, and ``is_whole``, which is true if no turn follows.
    ``keep_unanswered`` adds an example with an empty mask for conversations ending in another role.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are
    dropped. A conversation must fit in a single string, since its last example is stored as one.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    header = F.concat(
        F.lit(template.turn_start), template.escape(role), F.lit(template.role_end)
    )
    prepared = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    prepared = prepared.withColumn(
        "n_turns", F.row_number().over(turn_window)
    ).withColumns(
        {
            "head": header,
            "body": F.concat(template.escape(F.col("text")), F.lit(template.turn_end)),
        }
    )

    offset_window = Window.partitionBy("conv_id").orderBy("n_turns")
    turns_with_offsets = prepared.select(
        "conv_id",
        "n_turns",
        F.concat("head", "body").alias("formatted"),
        F.when(F.col("role") == target_role, F.length("body")).alias("reply_length"),
        F.sum(F.length("head") + F.length("body")).over(offset_window).alias("end"),
        F.lead("n_turns").over(offset_window).isNull().alias("is_whole"),
    )
    is_example = F.col("reply_length").isNotNull() | (
        F.col("is_whole") & F.lit(keep_unanswered)
    )
    example_boundary = F.when(
        is_example, F.struct("n_turns", "end", "reply_length", "is_whole")
    )
    ordered_turns = F.sort_array(F.collect_list(F.struct("n_turns", "formatted")))[
        "formatted"
    ]
    conversations = turns_with_offsets.groupBy("conv_id").agg(
        F.array_join(ordered_turns, "").alias("transcript"),
        F.sort_array(F.collect_list(example_boundary)).alias("cuts"),
    )

    end = F.col("end")
    reply_length = F.col("reply_length")
    masked_suffix_length = F.lit(0 if train_on_turn_end else len(template.turn_end))
    return (
        _rebalance_long_conversations(conversations)
        .select("conv_id", "transcript", F.inline("cuts"))
        .select(
            "conv_id",
            "n_turns",
            F.left("transcript", end.cast("int")).alias("text"),
            (end - F.zeroifnull(reply_length)).alias("loss_start"),
            (end - F.nvl2(reply_length, masked_suffix_length, F.lit(0))).alias(
                "loss_end"
            ),
            "is_whole",
        )
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation checksums from the examples alone, to reconcile with the source.

    ``turns_sha256`` hashes role, newline, text, newline for each turn, and is null if no example
    contains the full conversation. ``loss_sha256`` hashes the unescaped text of all loss spans.
    """
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    parsed = examples.select(
        "conv_id",
        "n_turns",
        template.unescape(F.substring("text", start + 1, end - start)).alias("trained"),
        F.when(F.col("is_whole"), template.parse(F.col("text"))).alias("turns"),
        F.length("text").alias("chars"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    loss_texts = F.sort_array(F.collect_list(F.struct("n_turns", "trained")))["trained"]
    return (
        parsed.groupBy("conv_id")
        .agg(
            F.max(F.array_size("turns")).cast("long").alias("n_turns"),
            F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
            F.array_join(loss_texts, "").alias("trained"),
            F.sum("chars").alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_examples",
        )
    )


def _rebalance_long_conversations(conversations: DataFrame) -> DataFrame:
    """Split long conversations' ``cuts`` across partitions, as output is quadratic in length."""
    is_long = F.size("cuts") > EXAMPLES_PER_TASK
    chunk_starts = F.sequence(F.lit(1), F.size("cuts"), F.lit(EXAMPLES_PER_TASK))
    n_partitions = int(
        conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    chunks = (
        conversations.filter(is_long)
        .withColumn("first", F.explode(chunk_starts))
        .withColumn("cuts", F.slice("cuts", F.col("first"), EXAMPLES_PER_TASK))
        .repartition(n_partitions, "conv_id", "first")
    )
    return conversations.filter(~is_long).union(chunks.drop("first"))
