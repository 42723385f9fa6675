"""Format reply trees as ChatML training conversations, using only built-in Spark functions.

Each turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.
To prevent special token injection, a backslash is inserted wherever ``<`` is followed by any number
of backslashes and ``|``. Roles are percent-encoded. Both escapes are lossless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    inline,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from tallystar.functions.windows import exclusive_running_sum
from tallystar.llm.documents import text_or_empty
from tallystar.llm.expressions import let
from tallystar.operators.groups import top_n_per_group
from tallystar.operators.joins import lookup, union_all
from tallystar.sources.scratch import materialize, stores_only_result

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

_TURN_PATTERN = rf"(?s)\Q{TURN_START}\E([^\n]*)\n(.*?)\Q{TURN_END}\E"


def format_reply_trees(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Format each conversation's top ``max_branches`` root-to-leaf paths (None: all) as strings.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Paths are ranked by mean score and length, both descending, then by ``leaf_id``. Returns
    ``conv_id``, a 1-based ``branch``, ``leaf_id``, ``score``, ``formatted`` and ``loss_mask``: the
    0-based span of each assistant text in ``formatted``, in both code points and UTF-8 bytes.

    A message with a null or missing parent is a root; messages in or below a cycle are excluded.
    Rows with a null ``conv_id`` or ``message_id`` are dropped, and the rest are deduplicated on
    that key, keeping the highest score. A null role or text is treated as empty and a null score
    as 0. Other columns are ignored, and empty input produces an empty result.
    """
    score = expr("coalesce(nanvl(double(score), 0D), 0D) AS score")
    valid_df = messages.filter("conv_id IS NOT NULL AND message_id IS NOT NULL").select(
        "conv_id",
        "message_id",
        "parent_id",
        score,
        text_or_empty("role"),
        text_or_empty(),
    )
    order = [desc("score"), "parent_id", "role", "text"]
    valid_df = materialize(
        top_n_per_group(valid_df, ["conv_id", "message_id"], order), "messages"
    )
    path_nodes = _best_paths(valid_df, max_branches)
    return _render_paths(
        path_nodes.join(valid_df.drop("score"), ["conv_id", "message_id"])
    )


def turns_to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows into linear reply chains.

    Each message replies to the previous one, and duplicate rows are kept. Ties on ``turn`` are
    broken by role and text, with nulls last.
    """
    order = [asc_nulls_last(name) for name in ("turn", "role", "text")]
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    numbered = turns.select("conv_id", "role", "text", row_number.alias("message_id"))
    parent_id = nullif(col("message_id") - 1, lit(0))
    return numbered.withColumns({"parent_id": parent_id, "score": lit(0.0)})


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each loss mask span, in order."""

    def extract_span(data: Column, span: Column) -> Column:
        return unescape(
            substring(data, span["byte_start"] + 1, span["bytes"]).cast("string")
        )

    data = formatted.cast("binary")
    return let(
        data, lambda bound: transform(loss_mask, lambda span: extract_span(bound, span))
    )


def escape(text: Column) -> Column:
    """Escape the text so that it cannot contain the start of a special token."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


@stores_only_result
def _best_paths(messages: DataFrame, max_branches: int | None) -> DataFrame:
    """Return one row per message on each selected path, with its ``height`` above the leaf.

    Paths are scored before they are expanded, so only the selected ones are materialised.
    """
    parents = messages.select(
        "conv_id", col("parent_id").alias("message_id")
    ).distinct()
    levels = _build_jump_tables(messages)
    rooted = union_all(level.filter("above IS NULL") for level in levels)
    leaves = rooted.join(parents, ["conv_id", "message_id"], "left_anti").select(
        "conv_id", "message_id", "length", (col("total") / col("length")).alias("score")
    )
    window = Window.partitionBy("conv_id").orderBy(
        desc("score"), desc("length"), "message_id"
    )
    ranked = leaves.withColumn("branch", F.row_number().over(window))
    if max_branches is not None:
        ranked = ranked.filter(col("branch") <= max_branches)

    path_cols = ["conv_id", "branch", "leaf_id", "score"]
    nodes = ranked.withColumns(
        {"leaf_id": col("message_id"), "height": lit(0).cast("bigint")}
    )
    for exponent, level in reversed(list(enumerate(levels[:-1]))):
        jumps = level.filter("above IS NOT NULL").select(
            "conv_id", "message_id", "above"
        )
        ancestor = struct(
            col("above").alias("message_id"),
            (col("height") + 2**exponent).alias("height"),
        )
        nodes = (
            nodes.join(jumps, ["conv_id", "message_id"], "left")
            .select(*path_cols, inline(array(struct("message_id", "height"), ancestor)))
            .filter("message_id IS NOT NULL")
        )
    return nodes.select(*path_cols, "message_id", "height")


def _build_jump_tables(messages: DataFrame) -> list[DataFrame]:
    """Build ancestor tables by pointer jumping, which takes log2(d) self-joins for depth d.

    Table k describes the path segment of up to 2^k messages from each message towards the root: its
    ``length``, its ``total`` score, and the next ancestor ``above`` it. Once the segment includes
    the root, ``above`` is null and the message is omitted from later tables.
    """
    parent_keys = messages.selectExpr(
        "conv_id", "message_id AS parent_id", "message_id AS above"
    )
    base = lookup(
        messages.drop("role", "text"), parent_keys, ["conv_id", "parent_id"]
    ).selectExpr("conv_id", "message_id", "above", "1L AS length", "score AS total")
    levels = [materialize(base, "jumps")]
    while _has_newly_rooted_messages(levels[-1]):
        segments = union_all(
            [*(level.filter("above IS NULL") for level in levels[:-1]), levels[-1]]
        )
        ancestors = segments.toDF(
            "conv_id", "above", "beyond", "upper_length", "upper_total"
        )
        next_level = (
            levels[-1]
            .join(ancestors, ["conv_id", "above"])
            .selectExpr(
                "conv_id",
                "message_id",
                "beyond AS above",
                "length + upper_length AS length",
                "total + upper_total AS total",
            )
        )
        levels.append(materialize(next_level, "jumps"))
    return levels


def _has_newly_rooted_messages(level: DataFrame) -> bool:
    """Check whether some, but not all, messages reached their root at this level.

    If none did, the remaining messages lead to a cycle and never will.
    """
    n_messages, n_unresolved = level.agg(count("*"), count("above")).first()
    return 0 < n_unresolved < n_messages


def _render_paths(path_nodes: DataFrame) -> DataFrame:
    path_cols = ["conv_id", "branch", "leaf_id", "score"]
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    turns = path_nodes.select(
        *path_cols,
        "height",
        (col("role") == TRAINED_ROLE).alias("trained"),
        length(header).alias("head"),
        concat(header, escape(col("text")), lit(TURN_END)).alias("turn"),
    ).withColumns({"chars": length("turn"), "bytes": octet_length("turn")})

    window = Window.partitionBy("conv_id", "branch").orderBy(desc("height"))
    markup_length = col("head") + len(TURN_END)
    span = struct(
        (exclusive_running_sum("chars", window) + col("head"))
        .cast("int")
        .alias("start"),
        (col("chars") - markup_length).alias("chars"),
        (exclusive_running_sum("bytes", window) + col("head"))
        .cast("int")
        .alias("byte_start"),
        (col("bytes") - markup_length).alias("bytes"),
    )
    sortable_turn = struct(
        -col("height"), "turn", when(col("trained"), span).alias("span")
    )
    return (
        turns.select(*path_cols, sortable_turn.alias("placed"))
        .groupBy(*path_cols)
        .agg(sort_array(collect_list("placed")).alias("placed"))
        .select(
            *path_cols,
            array_join("placed.turn", "").alias("formatted"),
            F.filter("placed.span", lambda x: x.isNotNull()).alias("loss_mask"),
        )
    )
