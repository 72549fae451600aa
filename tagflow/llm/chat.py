"""Chat conversations as training examples, one for every assistant turn.

Each example holds all turns up to and including one assistant turn; only that
reply is trained on. Turns are marked with control strings. A text that contains
such a string itself is escaped so that it can neither end its turn nor be lost.
Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash inside every ``<|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    # A line break is a single backslash before n; doubled ones stand for themselves.
    broken = F.regexp_replace(unescape(role), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
    return F.replace(broken, F.lit("\\\\"), F.lit("\\"))


def assistant_examples(conversations: DataFrame) -> DataFrame:
    """Expand conversations into one example for each assistant turn.

    ``conversations`` has (conv_id, turn, role, text). Null roles and texts count as
    empty; equal turn numbers are ordered by role and text, missing ones come first.
    Returns (conv_id, example, text, loss_start, loss_chars, complete): ``example``
    is the number of turns in it, and the loss covers ``loss_chars`` code points from
    ``loss_start`` (0-based) on. ``complete`` marks the example that holds the whole
    conversation. If that does not end with the assistant, it is one with an empty
    loss, so that no turn is lost. Contexts are built one example at a time, never
    all of a conversation at once.
    """
    turns = (conversations.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).alias("said"))
        .groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("turns")))
    head = F.transform("turns", lambda t: F.concat(F.lit(TURN_START), _escape_role(t["role"]),
                                                   F.lit("\n")))
    marked = turns.select("conv_id", F.transform("turns", lambda t: t["role"]).alias("roles"),
                          head.alias("heads"),
                          F.transform("turns", lambda t: escape(t["text"])).alias("bodies"))
    last = F.size("roles")
    ends = F.filter(F.sequence(F.lit(1), last), lambda k:
                    (F.element_at("roles", k) == TRAINED_ROLE) | (k == last))
    each = marked.select("*", F.explode(ends).alias("example"))
    whole = F.zip_with("heads", "bodies", lambda h, b: F.concat(h, b, F.lit(TURN_END)))
    context = F.array_join(F.slice(whole, F.lit(1), F.col("example") - 1), "")
    trained = F.element_at("roles", F.col("example")) == TRAINED_ROLE
    body = F.element_at("bodies", F.col("example"))
    built = each.select("conv_id", "example", (F.col("example") == last).alias("complete"),
                        F.concat(context, F.element_at("heads", F.col("example"))).alias("before"),
                        body.alias("body"), trained.alias("trained"))
    return built.select(
        "conv_id", "example", F.concat("before", "body", F.lit(TURN_END)).alias("text"),
        F.length("before").alias("loss_start"),
        F.when(F.col("trained"), F.length("body")).otherwise(0).alias("loss_chars"), "complete")


def read_back(examples: DataFrame) -> DataFrame:
    """What a trainer sees of each conversation, read from the formatted text alone.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).
    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_sha256`` all text under the loss in order; ``formatted_chars`` counts the
    code points of all examples.
    """
    def turn(piece: Column) -> Column:
        start = len(TURN_START) + 1
        line = F.instr(piece, "\n")
        role = F.substring(piece, F.lit(start), line - start)
        text = F.substring(piece, line + 1, F.length(piece))
        return F.concat(_unescape_role(role), F.lit("\n"), unescape(text), F.lit("\n"))

    pieces = F.split("text", r"<\|im_end\|>\n")
    turns = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)
    said = F.when(F.col("complete"), F.struct(F.size(turns).cast("long").alias("n"), F.sha2(
        F.array_join(turns, ""), 256).alias("sha")))
    loss = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))
    seen = examples.select("conv_id", "example", said.alias("said"), loss.alias("loss"),
                           F.length("text").cast("long").alias("chars"))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "loss"))),
                                     lambda e: e["loss"]), "")
    # The turns are read from the one complete example of each conversation.
    return (seen.groupBy("conv_id").agg(
        F.element_at(F.collect_list("said"), 1).alias("said"), whole.alias("loss"),
        F.sum("chars").alias("formatted_chars"))
        .select("conv_id", F.col("said.n").alias("n_turns"), F.col("said.sha").alias("turns_sha256"),
                F.length("loss").cast("long").alias("loss_chars"),
                F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
