"""A reversible chat template for formatting training conversations, with a loss mask.

A turn is rendered as ``<turn>role<text>content</turn>`` and a line feed. To prevent text from injecting a turn,
the ``<`` of a marker inside a role or text is escaped as ``&lt;``, and the ``&`` of a literal ``&lt;`` or ``&amp;``
as ``&amp;``. Everything else, including other uses of ``<`` and ``&``, is unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from cartlake.llm.reply_trees import select_best_branches
from cartlake.llm.tables import bind

OPEN_TURN = "<turn>"
OPEN_TEXT = "<text>"
CLOSE_TURN = "</turn>"


def escape(text: Column) -> Column:
    marker_pattern = "|".join(
        marker[1:] for marker in (OPEN_TURN, OPEN_TEXT, CLOSE_TURN)
    )
    return regexp_replace(
        regexp_replace(text, "&(?=lt;|amp;)", "&amp;"), f"<(?={marker_pattern})", "&lt;"
    )


def unescape(text: Column) -> Column:
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


def format_conversations(
    messages_df: DataFrame,
    branches_per_tree: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format the best branches of each reply tree, one conversation per branch.

    A null role or text is rendered as an empty string, and no text is truncated. See ``select_best_branches`` for
    the input schema and the handling of ties, duplicates, missing IDs, extra columns and empty tables.

    Args:
        messages_df: Messages that form the reply trees.
        branches_per_tree: Number of conversations to produce per tree.
        trained_roles: Roles whose texts contribute to the loss.

    Returns:
        ``tree_id``, ``branch``, ``branch_score``, the ``formatted`` conversation, and its loss mask as
        ``loss_spans``: the UTF-8 byte range ``[start, end)`` of each trained turn's text.
    """
    role, text = (escape(coalesce(name, lit(""))) for name in ("role", "text"))
    turn_suffix = f"{CLOSE_TURN}\n"
    turns_df = select_best_branches(messages_df, branches_per_tree).withColumn(
        "text", text
    )
    turns_df = turns_df.withColumn(
        "written",
        concat(lit(OPEN_TURN), role, lit(OPEN_TEXT), "text", lit(turn_suffix)),
    )

    branch_window = Window.partitionBy("tree_id", "branch").orderBy("turn")
    end_offset = F.sum(octet_length("written")).over(branch_window) - len(turn_suffix)
    turns_df = (
        turns_df.withColumn("length", octet_length("text"))
        .drop("text")
        .withColumn("end", end_offset)
    )
    loss_span = when(
        col("role").isin(*trained_roles),
        struct((col("end") - col("length")).alias("start"), "end"),
    )
    sorted_turns = sort_array(
        collect_list(struct("turn", "written", loss_span.alias("span")))
    )
    conversations_df = turns_df.groupBy("tree_id", "branch", "branch_score").agg(
        sorted_turns.alias("turns")
    )
    output_columns = {
        "formatted": array_join("turns.written", ""),
        "loss_spans": array_compact("turns.span"),
    }
    return conversations_df.withColumns(output_columns).drop("turns")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn_body: Column) -> Column:
        role, text = (
            unescape(substring_index(turn_body, OPEN_TEXT, side)) for side in (1, -1)
        )
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        regexp_extract_all(formatted, lit(f"(?s){OPEN_TURN}(.*?){CLOSE_TURN}")),
        parse_turn,
    )


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by the loss spans."""

    def extract_span_text(utf8_bytes: Column, span: Column) -> Column:
        start = span.start.cast("int")
        length = (span.end - span.start).cast("int")
        return unescape(substring(utf8_bytes, start + 1, length).cast("string"))

    return bind(
        formatted.cast("binary"),
        lambda utf8_bytes: transform(
            loss_spans, lambda span: extract_span_text(utf8_bytes, span)
        ),
    )
