"""Format conversations as training text with a loss mask, and parse that text back into turns.

A message consists of ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Consecutive turns with
the same role are merged into one message, separated by ``<|im_sep|>``. Every special token starts with ``<|``, which
is always escaped in texts and roles, so content cannot inject a fake turn.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspan.llm.expressions import let, clean_text
from rosterspan.operators.groups import join_groups
from rosterspan.storage import checkpoint_lookup

START = "<|im_start|>"
END = "<|im_end|>\n"
SEPARATOR = "<|im_sep|>"
ROLE_LINE_BREAK = "<|newline|>"
TURNS_PER_SEGMENT = 1024

_SKEWED_KEY_PARTITIONS = 2


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Returns ``conv_id``, ``segment``, ``formatted`` and ``loss_spans``. The spans are zero-based, end-exclusive code
    point offsets of the escaped texts of ``trained_role``. To avoid collecting a very long conversation in one task,
    each range of ``turns_per_segment`` turn numbers forms a segment, which is a self-contained training example.
    Sort by ``segment`` to restore their order.

    Turns are ordered by number (nulls last), then by role and text. If duplicate turn numbers make a segment more than
    twice its expected size, it is split further and ties are ordered by a hash. Duplicate rows are kept, and texts are
    never truncated. A null role or text is treated as empty, and rows with a null id form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    pieces = F.col("pieces")
    return (
        _group_into_segments(turns, turns_per_segment)
        .groupBy("conv_id", "segment")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
                "turns"
            )
        )
        .select(
            "conv_id",
            "segment",
            F.flatten(
                F.transform(
                    _merge_consecutive_turns(F.col("turns")), _build_message_parts
                )
            ).alias("pieces"),
        )
        .select(
            "conv_id",
            "segment",
            F.concat_ws("", F.transform(pieces, _render_part)).alias("formatted"),
            _compute_role_spans(pieces, trained_role).alias("loss_spans"),
        )
    )


def find_long_conversations(
    turns: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Return each ``conv_id`` that may have multiple segments; all others have one. Does not read the text column."""
    bucket_start = _turn_bucket_start(turns_per_segment)
    n_turns = F.count("*")
    is_long = (
        (F.min(bucket_start) < F.max(bucket_start))
        | (F.count(bucket_start) < n_turns)
        | (n_turns > _SKEWED_KEY_PARTITIONS * turns_per_segment)
    )
    return (
        turns.groupBy("conv_id")
        .agg(is_long.alias("is_long"))
        .where("is_long")
        .select("conv_id")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each original turn, splitting merged messages."""

    def parse_message(parts: Column) -> Column:
        role = unescape(_replace(parts[0], ROLE_LINE_BREAK, "\n")).alias("role")
        return F.transform(
            _split_on_literal(parts[1], SEPARATOR),
            lambda text: F.struct(role, unescape(text).alias("text")),
        )

    messages = F.array_remove(
        _split_on_literal(_replace(formatted, START, ""), END), ""
    )
    return F.flatten(
        F.transform(
            messages, lambda message: let(F.split(message, "\n", 2), parse_message)
        )
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each span of the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def escape(text: Column) -> Column:
    """Insert a backslash after every ``<`` that is followed by a pipe or a backslash."""
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    return _replace(text, "<\\", "<")


def _turn_bucket_start(bucket_size: int) -> Column:
    turn = F.col("turn").cast("long")
    return turn - F.pmod(turn, F.lit(bucket_size))


def _group_into_segments(turns: DataFrame, bucket_size: int) -> DataFrame:
    def build_segment_key(first_turn: Column, salt: Column) -> Column:
        return F.struct(
            F.isnull("turn").alias("unnumbered"),
            first_turn.alias("first_turn"),
            salt.alias("part"),
        )

    turn = F.col("turn").cast("long")
    bucket_keys = ["conv_id", "run"]
    df = turns.select(
        "conv_id", turn, clean_text("role").alias("role"), clean_text().alias("text")
    )
    df = df.withColumn("run", _turn_bucket_start(bucket_size))
    part_counts_df = df.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / bucket_size).alias("n_parts")
    )
    skewed_keys_df = checkpoint_lookup(
        part_counts_df.where(F.col("n_parts") > _SKEWED_KEY_PARTITIONS)
    )
    unskewed_df = join_groups(df, skewed_keys_df, bucket_keys, "left_anti").withColumn(
        "segment", build_segment_key(F.col("run"), F.lit(0))
    )
    # Count and number duplicate rows so that the salt spreads them out. Explode in two steps to keep the arrays small.
    salted_df = (
        join_groups(df, skewed_keys_df, bucket_keys)
        .groupBy(*df.columns, "n_parts")
        .agg(F.count("*").alias("n"))
        .withColumn("copy", F.expr(f"explode(sequence(0, n - 1, {bucket_size}))"))
        .withColumn(
            "copy",
            F.expr(f"explode(sequence(copy, least(copy + {bucket_size}, n) - 1))"),
        )
        .select(
            *df.columns,
            build_segment_key(
                turn, F.pmod(F.xxhash64("role", "text", "copy"), "n_parts")
            ).alias("segment"),
        )
    )
    return unskewed_df.unionByName(salted_df)


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into one message. ``turns`` must be sorted."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def build_message(texts: Column) -> Column:
            return F.struct(turn["role"].alias("role"), texts.alias("texts"))

        last = F.try_element_at(messages, F.lit(-1))
        preceding = F.slice(messages, 1, F.size(messages) - 1)
        with_merged_turn = F.array_append(
            preceding, build_message(F.array_append(last["texts"], turn["text"]))
        )
        with_new_message = F.array_append(
            messages, build_message(F.array(turn["text"]))
        )
        return F.when(last["role"] == turn["role"], with_merged_turn).otherwise(
            with_new_message
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _build_message_parts(message: Column) -> Column:
    """Return one struct per text in a message, with the role, escaped text, and prefix and suffix markup."""
    header = F.concat(
        F.lit(START),
        _replace(escape(message["role"]), "\n", ROLE_LINE_BREAK),
        F.lit("\n"),
    )
    return F.transform(
        message["texts"],
        lambda text, index: F.struct(
            message["role"].alias("role"),
            F.when(index == 0, header).otherwise(SEPARATOR).alias("before"),
            escape(text).alias("text"),
            F.when(index == F.size(message["texts"]) - 1, END)
            .otherwise("")
            .alias("after"),
        ),
    )


def _render_part(piece: Column) -> Column:
    return F.concat(piece["before"], piece["text"], piece["after"])


def _compute_role_spans(pieces: Column, role: str) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        start = acc["length"] + F.length(piece["before"])
        end = start + F.length(piece["text"])
        with_new_span = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(piece["role"] == role, with_new_span).otherwise(acc["spans"])
        return F.struct(
            (end + F.length(piece["after"])).alias("length"), spans.alias("spans")
        )

    initial = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return F.aggregate(pieces, initial, accumulate_spans)["spans"]


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _split_on_literal(text: Column, delimiter: str) -> Column:
    return F.split(text, rf"\Q{delimiter}\E")
