"""Format chat turns with typed content parts as training text, using only DataFrame expressions.

A turn is serialized as ``<turn>role``, a newline, its content, ``</turn>`` and a newline. An
attachment is represented by ``<image/>``, ``<audio/>``, ``<document/>`` or ``<file/>``.
If the input text contains one of these control tokens, its ``<`` is escaped as ``&lt;``. If it
contains an escape sequence, its ``&`` is escaped as ``&amp;``. All other text is unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    floor,
    greatest,
    lit,
    lower,
    pmod,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from viewtally.llm.corpus import broadcast_if_small
from viewtally.plans.reuse import with_pushdown_barrier

TURN_START, TURN_END = "<turn>", "</turn>\n"
_CONTROL_TOKEN_PATTERN = "<(?=/?turn>|(?:image|audio|document|file)/>)"
_SEGMENT_SCHEMA = "struct<kind:string,text:string,uri:string,tokens:long>"
_SPAN_SCHEMA = "struct<start:long,length:long>"
_ATTACHMENT_SCHEMA = "struct<start:long,kind:string,uri:string,tokens:long>"


def escape(text: Column) -> Column:
    """Escape control tokens and existing escape sequences in ``text``."""
    return regexp_replace(
        regexp_replace(text, "&(?=amp;|lt;|#10;)", "&amp;"),
        _CONTROL_TOKEN_PATTERN,
        "&lt;",
    )


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`. Also restores escaped newlines in a role."""
    for escaped, plain in (("&#10;", "\n"), ("&lt;", "<"), ("&amp;", "&")):
        text = replace(text, lit(escaped), lit(plain))
    return text


def _make_segment(
    kind: str, text: Column, uri: Column | None = None, tokens: Column | None = None
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        text.cast("string").alias("text"),
        lit(uri).cast("string").alias("uri"),
        lit(tokens).cast("long").alias("tokens"),
    )


@dataclass(frozen=True)
class ContentPart:
    """A content part column and its schema. Fields missing from the schema evaluate to null."""

    value: Column
    schema: StructType

    def __getitem__(self, field: str) -> Column:
        return self.value[field] if field in self.schema.names else lit(None)

    def units(self, field: str, unit_size: float = 1) -> Column:
        """Return ``ceil(field / unit_size)``. The result is at least 1, even if the field is missing."""
        return greatest(ceil(self[field].cast("double") / unit_size), lit(1))


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a content part into an array of text and placeholder segments.

    A part is a struct with a ``type`` and any of ``text``, ``uri``, ``width``, ``height``,
    ``seconds``, ``pages`` and nested ``parts``. Each type has a ``visit_`` method that subclasses
    can override to match their model. The fields configure how many tokens a placeholder expands to.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 768

    def visit(self, part: ContentPart) -> Column:
        """Return a part's segments. A missing type defaults to text, and unknown types are treated as files."""
        kind = coalesce(lower(part["type"]), lit("text"))
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self._placeholder("file", part, lit(1)))
        )

    def visit_all(self, parts: Column, schema: StructType) -> Column:
        """Return the segments of an array of parts, in order. A null array produces no segments."""
        return coalesce(
            flatten(
                transform(parts, lambda part: self.visit(ContentPart(part, schema)))
            ),
            array(),
        )

    def visit_text(self, part: ContentPart) -> Column:
        """Return the part's text as a single segment."""
        return array(_make_segment("text", coalesce(part["text"], lit(""))))

    def visit_image(self, part: ContentPart) -> Column:
        """Return a placeholder with a token count based on the number of tiles covering the image."""
        n_tiles = part.units("width", self.tile_pixels) * part.units(
            "height", self.tile_pixels
        )
        return self._placeholder("image", part, n_tiles * self.tokens_per_tile)

    def visit_audio(self, part: ContentPart) -> Column:
        """Return a placeholder with a token count based on the duration, rounded up to whole seconds."""
        return self._placeholder(
            "audio", part, part.units("seconds") * self.tokens_per_second
        )

    def visit_document(self, part: ContentPart) -> Column:
        """Return a placeholder with a token count based on the page count, followed by any extracted parts."""
        placeholder = self._placeholder(
            "document", part, part.units("pages") * self.tokens_per_page
        )
        if "parts" not in part.schema.names:
            return placeholder
        return concat(
            placeholder,
            self.visit_all(part["parts"], part.schema["parts"].dataType.elementType),
        )

    @staticmethod
    def _placeholder(kind: str, part: ContentPart, tokens: Column) -> Column:
        return array(_make_segment(kind, lit(f"<{kind}/>"), part["uri"], tokens))


def text_parts(text: Column) -> Column:
    """Wrap a plain-text message in a single-element array of content parts."""
    return array(struct(lit("text").alias("type"), text.alias("text")))


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    section_turns: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` as training text.

    Returns ``conv_id``, ``section``, ``n_turns``, ``text``, the ``loss_spans`` covering text from
    ``loss_role``, the ``attachments`` in placeholder order, and ``attachment_tokens``. Offsets are
    zero-based code point positions. A conversation produces one row per ``section_turns`` turn
    numbers, so a very long one is never collected in a single task. Concatenate its rows in
    ``section`` order to reconstruct it.

    Null roles and null parts are treated as empty. Duplicate rows are preserved. Turns without a
    number sort last, and ties are broken by content. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    role = coalesce("role", lit(""))
    is_loss_role = col("role").eqNullSafe(loss_role)
    content = visitor.visit_all(
        col("parts"), turns.schema["parts"].dataType.elementType
    )
    header = concat(
        lit(TURN_START), replace(escape(role), lit("\n"), lit("&#10;")), lit("\n")
    )
    segments = concat(
        array(_make_segment("marker", header)),
        _merge_and_escape_text(col("content"), is_loss_role),
        array(_make_segment("marker", lit(TURN_END))),
    )
    sortable_turn = struct(
        col("turn").isNull(),
        "turn",
        role,
        col("content").text,
        segments.alias("segments"),
    )
    sections = (
        _with_sections(turns.select("conv_id", "turn", "role", "parts"), section_turns)
        .withColumn("content", with_pushdown_barrier(content))
        .select("conv_id", "section", sortable_turn.alias("ordered"))
        .groupBy("conv_id", "section")
        .agg(
            count("*").alias("n_turns"),
            sort_array(collect_list("ordered")).alias("turns"),
        )
        .withColumn("segments", with_pushdown_barrier(flatten("turns.segments")))
        .withColumn(
            "layout", with_pushdown_barrier(_compute_segment_offsets(col("segments")))
        )
    )
    return sections.select(
        "conv_id",
        "section",
        "n_turns",
        array_join("segments.text", "").alias("text"),
        "layout.loss_spans",
        "layout.attachments",
        expr(
            "aggregate(layout.attachments, 0L, (sum, part) -> sum + part.tokens) AS attachment_tokens"
        ),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of turns, each with its ``role`` and unescaped ``text``."""

    def parse_turn(turn: Column) -> Column:
        lines = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            unescape(lines[0]).alias("role"), unescape(lines[1]).alias("text")
        )

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""
    return transform(
        loss_spans, lambda span: unescape(substr(text, span.start + 1, span["length"]))
    )


def _with_sections(turns: DataFrame, section_turns: int) -> DataFrame:
    """Add a ``section`` column.

    Sections that are oversized due to duplicate or null turn numbers are split by turn and content hash.
    """
    turn = col("turn").cast("long")
    bucket_key = struct(
        "conv_id", (turn - pmod(turn, lit(section_turns))).alias("first_turn")
    )
    bucketed_turns = turns.withColumn("run", bucket_key)
    split_counts = bucketed_turns.groupBy("run").agg(
        floor(count("*") / section_turns).alias("pieces")
    )
    section = struct(
        turn.isNull().alias("unnumbered"),
        when(col("pieces").isNotNull(), turn)
        .otherwise(col("run.first_turn"))
        .alias("first_turn"),
        pmod(xxhash64("role", "parts"), coalesce("pieces", lit(1))).alias("piece"),
    )
    oversized_buckets = broadcast_if_small(split_counts.filter("pieces > 1"))
    return bucketed_turns.join(oversized_buckets, "run", "left").select(
        *turns.columns, section.alias("section")
    )


def _merge_and_escape_text(segments: Column, is_loss_role: Column) -> Column:
    """Merge adjacent text segments before escaping them, since a control token can span parts."""

    def merge_adjacent(acc: Column, segment: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        merged_segment = _make_segment("text", concat(previous.text, segment.text))
        merged_acc = array_append(F.slice(acc, 1, size(acc) - 1), merged_segment)
        can_merge = (previous.kind == "text") & (segment.kind == "text")
        return when(can_merge, merged_acc).otherwise(array_append(acc, segment))

    def escape_and_tag(segment: Column) -> Column:
        kind = when(is_loss_role, "loss").otherwise("text")
        escaped_segment = segment.withField("text", escape(segment.text)).withField(
            "kind", kind
        )
        return when(segment.kind == "text", escaped_segment).otherwise(segment)

    return transform(
        aggregate(segments, array().cast(f"array<{_SEGMENT_SCHEMA}>"), merge_adjacent),
        escape_and_tag,
    )


def _compute_segment_offsets(segments: Column) -> Column:
    """Compute the offsets of loss spans and attachment placeholders in the concatenated text."""

    def make_state(end: Column, loss_spans: Column, attachments: Column) -> Column:
        return struct(
            end.alias("end"),
            loss_spans.alias("loss_spans"),
            attachments.alias("attachments"),
        )

    def update_state(acc: Column, segment: Column) -> Column:
        length = F.length(segment.text)
        span = struct(acc.end, length).cast(_SPAN_SCHEMA)
        attachment = struct(acc.end, segment.kind, segment.uri, segment.tokens).cast(
            _ATTACHMENT_SCHEMA
        )
        return make_state(
            acc.end + length,
            _append_if((segment.kind == "loss") & (length > 0), acc.loss_spans, span),
            _append_if(segment.tokens.isNotNull(), acc.attachments, attachment),
        )

    empty_arrays = [
        array().cast(f"array<{element_type}>")
        for element_type in (_SPAN_SCHEMA, _ATTACHMENT_SCHEMA)
    ]
    return aggregate(
        segments, make_state(lit(0).cast("long"), *empty_arrays), update_state
    )


def _append_if(condition: Column, values: Column, value: Column) -> Column:
    return when(condition, array_append(values, value)).otherwise(values)
