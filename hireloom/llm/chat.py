"""Format conversations for training using only built-in Spark functions.

A message is a list of typed parts. A visitor renders each part as text or a placeholder and counts
the tokens it will take once the trainer expands it. Control strings in texts and roles are
reversibly escaped, so a message cannot inject a turn or an attachment.
"""

import codecs
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.expressions import with_pushdown_barrier
from hireloom.llm.expressions import let, or_empty, total
from hireloom.operators.joins import broadcast_if_small
from hireloom.operators.ordering import with_global_rank
from hireloom.sources.scratch import checkpointed

PART_DDL = (
    "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, "
    "pages: int>"
)
ATTACHMENT_TYPES = ("image", "audio", "document")

SEGMENT_TURNS = 1_024


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and other strings that a tokenizer would treat as control tokens."""

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    placeholder: str = "<|{}|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    @property
    def control_strings(self) -> list[str]:
        placeholders = map(self.placeholder.format, ATTACHMENT_TYPES)
        return [
            self.turn_start,
            self.role_end,
            self.turn_end,
            *placeholders,
            *self.reserved,
        ]

    def _openers(self) -> dict[str, list[str]]:
        """Group control string suffixes by first character, with the escape prefix ``&#`` first."""
        suffixes_by_char: dict[str, list[str]] = {}
        for control in ("&#", *self.control_strings):
            suffixes_by_char.setdefault(control[0], []).append(control[1:])
        return suffixes_by_char

    def escape(self, text: Column) -> Column:
        """Replace the first character of each control string with an HTML-style numeric reference.

        A partial control string at the end is also escaped, since the next part could complete it.
        """
        for first_char, suffixes in self._openers().items():
            partial_suffixes = sorted(
                {suffix[:size] for suffix in suffixes for size in range(len(suffix))}
            )
            lookaheads = [
                *map(re.escape, suffixes),
                *(rf"{re.escape(partial)}\z" for partial in partial_suffixes),
            ]
            pattern = f"{re.escape(first_char)}(?={'|'.join(lookaheads)})"
            text = F.regexp_replace(text, pattern, f"&#{ord(first_char)};")
        return text

    def unescape(self, text: Column) -> Column:
        for first_char in reversed(self._openers()):
            text = F.replace(text, F.lit(f"&#{ord(first_char)};"), F.lit(first_char))
        return text


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count at four bytes per token."""
    return F.ceil(F.octet_length(text) / 4)


@dataclass(frozen=True)
class PartVisitor:
    """Converts a message part to its formatted text (``piece``) and expanded ``tokens`` count.

    Override a ``visit_`` method to customize a part type. An attachment with no size counts as one
    tile, second or page. A part with an unknown or null type is treated as text.
    """

    template: ChatTemplate = ChatTemplate()
    text_tokens: Callable[[Column], Column] = estimated_tokens
    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, part: Column) -> Column:
        result = F.struct(*self._named(self.visit_text(part)))
        for part_type in ATTACHMENT_TYPES:
            rendered = F.struct(*self._named(getattr(self, f"visit_{part_type}")(part)))
            result = F.when(part["type"] == part_type, rendered).otherwise(result)
        return result

    def visit_text(self, part: Column) -> tuple[Column, Column]:
        text = or_empty(part["text"])
        return self.template.escape(text), self.text_tokens(text)

    def visit_image(self, part: Column) -> tuple[Column, Column]:
        tiles_x, tiles_y = (
            _to_unit_count(part[dim] / self.tile_pixels) for dim in ("width", "height")
        )
        return self._placeholder("image"), tiles_x * tiles_y * self.tokens_per_tile

    def visit_audio(self, part: Column) -> tuple[Column, Column]:
        return (
            self._placeholder("audio"),
            _to_unit_count(part["seconds"]) * self.tokens_per_second,
        )

    def visit_document(self, part: Column) -> tuple[Column, Column]:
        return (
            self._placeholder("document"),
            _to_unit_count(part["pages"]) * self.tokens_per_page,
        )

    def _placeholder(self, part_type: str) -> Column:
        return F.lit(self.template.placeholder.format(part_type))

    @staticmethod
    def _named(rendered: tuple[Column, Column]) -> list[Column]:
        return [rendered[0].alias("piece"), rendered[1].cast("bigint").alias("tokens")]


def _to_unit_count(amount: Column) -> Column:
    return F.greatest(F.ceil(amount).try_cast("int"), F.lit(1)).cast("bigint")


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to messages with a single text part."""
    empty_part = F.from_json(F.lit('{"type": "text"}'), PART_DDL)
    parts = F.array(empty_part.withField("text", F.col("text")))
    return turns.select("conv_id", "turn", "role", parts.alias("parts"))


def _flatten_messages(messages: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Flatten each message into ``header``, ``body``, ``attachments`` and ``tokens`` columns."""
    template = visitor.template
    role = or_empty("role")
    parts = F.coalesce("parts", F.array().cast(f"array<{PART_DDL}>"))

    def build_reference(part: Column, index: Column) -> Column:
        return F.struct(
            F.col("turn"),
            index.alias("part"),
            part["type"].alias("type"),
            part["uri"].alias("uri"),
            F.col("flat")[index]["tokens"].alias("tokens"),
        )

    header = F.concat(
        F.lit(template.turn_start), template.escape(role), F.lit(template.role_end)
    )
    rendered = messages.select(
        "conv_id", "turn", "role", parts.alias("parts")
    ).withColumn("flat", with_pushdown_barrier(F.transform("parts", visitor.visit)))
    references = F.transform("parts", build_reference)
    return rendered.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.array_join(F.col("parts")["text"], "").alias("wording"),
        header.alias("header"),
        F.array_join(F.col("flat")["piece"], "").alias("body"),
        F.filter(references, lambda ref: ref["type"].isin(*ATTACHMENT_TYPES)).alias(
            "attachments"
        ),
        # Each of the three turn delimiters is one token.
        (total(F.col("flat")["tokens"]) + visitor.text_tokens(role) + 3).alias(
            "tokens"
        ),
    )


def _message_sort_keys() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), "role", "wording", "body", "attachments"]


def _segment_messages(
    messages: DataFrame, visitor: PartVisitor, segment_turns: int
) -> DataFrame:
    """Flatten messages and assign each a ``segment``. Equal turn numbers may span segments."""
    flattened = _flatten_messages(messages, visitor).withColumn(
        "segment", F.lit(0).cast("bigint")
    )
    message_counts = messages.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = checkpointed(message_counts.filter(F.col("count") > segment_turns))
    if long_ids.isEmpty():
        return flattened.repartition("conv_id")
    long_ids = broadcast_if_small(long_ids)
    join_condition = F.expr("conv_id <=> long_id")
    long_conversations = flattened.join(long_ids, join_condition, "semi").withColumn(
        "task", F.spark_partition_id()
    )
    ranked = with_global_rank(
        long_conversations, ["conv_id", *_message_sort_keys(), "task"]
    )
    first_ranks = ranked.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.min("rank").alias("first")
    )
    segmented = ranked.join(broadcast_if_small(first_ranks), join_condition)
    segmented = segmented.withColumn(
        "segment", F.expr(f"(rank - first) div {segment_turns}")
    )
    return flattened.join(long_ids, join_condition, "anti").union(
        segmented.select(*flattened.columns)
    )


def format_chats(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and a ``parts`` array.

    Returns one row per ``conv_id`` and ``segment``. A segment has at most ``segment_turns``
    messages, so no row or task holds an unbounded conversation. Concatenating a conversation's
    segments in order gives its full text.

    - ``formatted``: the text, with ``n_turns`` turns.
    - ``loss_spans``: the 1-based ``start`` and ``length``, in code points, of each assistant turn.
    - ``attachments``: ``turn``, ``part``, ``type``, ``uri`` and ``tokens``, in placeholder order.
    - ``n_tokens``: the token count with every placeholder expanded.

    Messages are sorted by turn, nulls last, with ties broken by role and text. Duplicate rows are
    kept. A null role, text or parts array is treated as empty. Rows with a null ``conv_id`` form one
    conversation. Texts are never truncated, empty input returns no rows, and other columns are
    dropped.
    """
    keys = ["conv_id", "segment"]
    formatted_turn = F.concat("header", "body", F.lit(visitor.template.turn_end))
    segment_window = Window.partitionBy(*keys).orderBy(*_message_sort_keys())
    preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.zeroifnull(F.sum(F.length("piece")).over(preceding_window))
    span = F.struct(
        (F.col("offset") + F.length("header") + 1).cast("int").alias("start"),
        F.length("body").alias("length"),
    )
    loss_span = F.when(F.col("role") == visitor.template.trained_role, span)
    turns = F.sort_array(
        F.collect_list(F.struct("offset", "piece", "span", "attachments"))
    )
    return (
        _segment_messages(messages, visitor, segment_turns)
        .withColumn("piece", formatted_turn)
        .withColumn("offset", offset)
        .withColumn("span", loss_span)
        .groupBy(*keys)
        .agg(
            turns.alias("turns"),
            F.count("*").alias("n_turns"),
            F.sum("tokens").alias("n_tokens"),
        )
        .select(
            *keys,
            "n_turns",
            F.array_join("turns.piece", "").alias("formatted"),
            F.array_compact("turns.span").alias("loss_spans"),
            F.flatten("turns.attachments").alias("attachments"),
            "n_tokens",
        )
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into an array of ``(role, text)`` structs, one per turn."""
    turns = F.split(formatted, re.escape(template.turn_end))

    def parse_turn(turn: Column) -> Column:
        content = F.substr(turn, F.lit(len(template.turn_start) + 1))
        fields = (
            F.substring_index(content, template.role_end, side) for side in (1, -1)
        )
        role, text = map(template.unescape, fields)
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), parse_turn)


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""

    # Slice fixed-width UTF-32, since UTF-8 would need a scan from the start for every span.
    def extract_spans(utf32_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substr(
                utf32_bytes, 4 * span["start"] - 3, 4 * span["length"]
            )
            return template.unescape(
                F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")
            )

        return F.transform(loss_spans, extract_span)

    return let(F.encode(formatted, "UTF-32"), extract_spans)


def audit_formatting(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and checksums from ``format_chats`` output, to reconcile it with the input.

    Returns per ``conv_id``: ``n_turns``; ``turns_sha256`` over the newline-terminated roles and
    texts; ``loss_chars`` and ``loss_sha256`` of all text covered by the loss mask; and
    ``formatted_chars``, ``expanded_tokens`` and ``n_attachments``. Partial SHA-256 digests cannot be
    merged, so this is the only step that collects all of a conversation's segments into one row.
    """
    formatted = F.col("formatted")
    line_break = F.lit("\n")
    lines = F.transform(
        parse_turns(formatted, template),
        lambda turn: F.concat(turn["role"], line_break, turn["text"], line_break),
    )
    loss_texts = extract_loss_texts(formatted, F.col("loss_spans"), template)
    parsed_segment = F.struct(
        "segment", lines.alias("lines"), loss_texts.alias("trained")
    )
    conversations = segments.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_segment)).alias("read"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.sum("n_tokens").alias("expanded_tokens"),
        F.sum(F.size("attachments")).alias("n_attachments"),
    )
    all_turns = F.flatten("read.lines")
    full_loss_text = F.array_join(F.flatten("read.trained"), "")
    return conversations.select(
        "conv_id",
        F.size(all_turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(all_turns, ""), 256).alias("turns_sha256"),
        F.length(full_loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(full_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "expanded_tokens",
        "n_attachments",
    )
