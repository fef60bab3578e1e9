r"""Convert conversations to prefix-target training examples using built-in Spark functions.

Each turn is formatted as `<|im_start|>role\ntext<|im_end|>\n`. All special tokens start with `<|`,
so escaping inserts a backslash between any `<` and `|` separated by zero or more backslashes. This
prevents content from injecting a turn, leaves all other text unchanged, and is fully reversible.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_NEWLINE_IN_ROLE = "<|newline|>"
# Minimum batch size when splitting a long conversation's examples across tasks.
_EXAMPLES_PER_TASK = 32


def escape(text: Column) -> Column:
    """Escape all special tokens in the text."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def build_prefix_examples(
    turns: DataFrame, target_role: str = "assistant", *, keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per reply in `turns` (conv_id, turn, role, text), with all prior turns.

    Returns conv_id, a zero-based example_no, n_turns, text, and the loss mask as `loss_start`
    (zero-based) and `loss_length`. The mask is measured in code points and covers only the last
    reply's text. `is_last` marks an example that contains the full conversation. With
    `keep_unanswered`, a conversation that doesn't end in a reply also gets such an example, with
    an empty mask.

    Turns are ordered by `turn` (nulls last), then by role and text. Null roles and texts are
    treated as empty, duplicate rows are kept as separate turns, and rows with a null `conv_id`
    form one conversation. Other columns are ignored. Each conversation must fit in a single column
    value, since its last example is stored as one.
    """
    conversations = _aggregate_conversations(turns, target_role, keep_unanswered)
    batch_size = greatest(lit(_EXAMPLES_PER_TASK), sqrt(size("targets")).cast("int"))
    batches = transform(
        sequence(lit(0), greatest(size("targets") - 1, lit(0)), batch_size),
        lambda offset: struct(offset, F.slice("targets", offset + 1, batch_size)),
    )
    batched = conversations.select(
        "conv_id", "written", inline(batches).alias("first", "targets")
    )
    targets = batched.repartition("conv_id", "first").select(
        "conv_id", "written", "first", posexplode("targets").alias("place", "target")
    )
    examples = targets.select(
        "conv_id",
        (col("first") + col("place")).alias("example_no"),
        "target.*",
        array_join(F.slice("written", 1, col("target.n_turns")), "").alias("text"),
        (col("target.n_turns") == size("written")).alias("is_last"),
    )
    loss_start = (length("text") - len(TURN_END) - col("loss_length")).alias(
        "loss_start"
    )
    return examples.select(
        "conv_id", "example_no", "n_turns", "text", loss_start, "loss_length", "is_last"
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of (role, text) structs."""

    def parse_turn(parts: Column) -> Column:
        role = replace(parts[0], lit(_NEWLINE_IN_ROLE), lit("\n"))
        content = replace(parts[1], lit(TURN_END), lit(""))
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    formatted_turns = array_remove(split(text, rf"\Q{TURN_START}\E"), "")
    return transform(
        transform(formatted_turns, lambda turn: split(turn, "\n", 2)), parse_turn
    )


def extract_target_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(substring("text", col("loss_start") + 1, col("loss_length")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute counts and checksums for auditing examples built with `keep_unanswered`.

    Returns one row per conv_id with n_turns and turns_sha256 (over role, newline, text, newline for
    each turn), loss_chars and loss_sha256 (over all target text, in order), and the totals
    formatted_chars and n_examples.
    """
    parsed = examples.withColumn(
        "turns", when(col("is_last"), parse_turns(col("text")))
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    replies = sort_array(
        collect_list(struct("example_no", extract_target_text().alias("reply")))
    )
    aggregated = parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        array_join(replies["reply"], "").alias("trained"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return aggregated.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _aggregate_conversations(
    turns: DataFrame, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Aggregate turns into one row per conv_id.

    `written` contains the formatted turns, and `targets` each example's n_turns and loss_length.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = sort_array(
        collect_list(struct(col("turn").isNull(), "turn", role, text))
    )

    def format_turn(turn: Column) -> Column:
        header = replace(escape(turn["role"]), lit("\n"), lit(_NEWLINE_IN_ROLE))
        return concat(
            lit(TURN_START), header, lit("\n"), escape(turn["text"]), lit(TURN_END)
        )

    def build_target(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == target_role
        loss_length = when(is_reply, length(escape(turn["text"]))).otherwise(0)
        is_target = is_reply | (lit(keep_unanswered) & (index + 1 == size("turns")))
        return when(
            is_target,
            struct((index + 1).alias("n_turns"), loss_length.alias("loss_length")),
        )

    conversations = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    return conversations.select(
        "conv_id",
        transform("turns", format_turn).alias("written"),
        array_compact(transform("turns", build_target)).alias("targets"),
    )
