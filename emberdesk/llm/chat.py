"""Build training samples from multi-speaker dialogues, one from each participant's perspective."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberdesk.llm.groups import GroupStats
from emberdesk.operators.timeline import Timeline, running_sum
from emberdesk.storage import stage_with_metrics

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message start and end markers. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape markers by inserting a space, so the text cannot open or close a message."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text

    def head(self, speaker: Column, participant: Column) -> Column:
        role = (
            F.when(speaker == participant, "assistant")
            .when(speaker == SYSTEM, SYSTEM)
            .otherwise(F.concat(F.lit("user name="), F.url_encode(speaker)))
        )
        return F.concat(F.lit(self.start), role, F.lit("\n"))

    def body(self, text: Column) -> Column:
        return F.concat(self.defused(text), F.lit(self.end))


def rotate_perspectives(
    turns: DataFrame,
    *,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 1_000_000,
    part_turns: int = 1_000,
) -> DataFrame:
    """Render each dialogue (``conv_id``, ``turn``, ``text``) once per participant.

    That ``speaker`` becomes the assistant, and the others become users with percent-encoded
    names. System messages keep their role. Returns ``conv_id``, ``part``, ``participant``,
    ``n_turns``, ``text``, ``mask`` and ``n_trained_chars``. The loss mask lists the spans to
    train on (the participant's messages, including end markers) as zero-based ``start`` and
    ``end`` code point offsets.

    Dialogues are split into parts, numbered from 0, of at most ``part_turns`` turns and about
    ``part_chars`` characters; nearly all fit in one. Turns are never split or dropped, and a task
    holds at most one part at a time. Every part is rendered for every participant, with an empty
    mask if they do not speak in it, so their parts concatenate to the full dialogue. Dialogues
    with only system messages have no participants and yield no rows, as does empty input.

    Turns are ordered by ``turn`` (nulls last), then by speaker and text hash. Duplicate rows are
    removed. A null speaker becomes "unknown", null text becomes empty, and a null ``conv_id`` is
    treated as a regular id. Other columns are not read.
    """
    deduped_df, metrics = stage_with_metrics(
        turns.select(
            "conv_id",
            "turn",
            F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER)).alias("speaker"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .distinct()
        .withColumns(
            {"is_unnumbered": F.isnull("turn"), "text_hash": F.xxhash64("text")}
        )
    )
    order_cols = ["is_unnumbered", "turn", "speaker", "text_hash"]
    # A turn's cost is its length, clamped to [ceil(part_chars / part_turns), part_chars].
    min_cost = F.lit(-(-part_chars // part_turns))
    turn_cost = F.least(F.greatest(F.length("text"), min_cost), F.lit(part_chars)).cast(
        "long"
    )
    timeline = Timeline.of(deduped_df, ["conv_id"], order_cols, metrics["rows"])
    message = F.struct("used", "speaker", template.body(F.col("text")).alias("body"))
    parts_df = (
        timeline.annotate(used=running_sum(turn_cost))
        .rows.groupBy(
            "conv_id", F.floor((F.col("used") - turn_cost) / part_chars).alias("part")
        )
        .agg(F.sort_array(F.collect_list(message)).alias("messages"))
    )

    stats = GroupStats.of(
        deduped_df.groupBy(F.col("conv_id").alias("key")).agg(
            F.count("*").alias("n_rows"),
            F.array_remove(F.collect_set("speaker"), SYSTEM).alias("participants"),
        )
    )
    parts_df = stats.attach(
        parts_df, F.col("conv_id"), "dialogue", spread_by=F.col("part")
    )
    samples_df = parts_df.withColumn(
        "participant", F.explode("dialogue.participants")
    ).withColumn(
        "messages",
        F.transform(
            "messages",
            lambda m: m.withField(
                "head", template.head(m["speaker"], F.col("participant"))
            ),
        ),
    )
    lines = F.transform(
        "messages", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))
    )
    n_trained_chars = F.aggregate(
        "mask",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return samples_df.select(
        "conv_id",
        "part",
        "participant",
        F.size("messages").alias("n_turns"),
        F.concat_ws("", lines).alias("text"),
        _build_loss_mask(F.col("messages"), F.col("participant")).alias("mask"),
    ).withColumn("n_trained_chars", n_trained_chars)


def _build_loss_mask(messages: Column, participant: Column) -> Column:
    def add_message(acc: Column, message: Column) -> Column:
        start = acc["chars"] + F.length(message["head"])
        end = start + F.length(message["body"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["speaker"] == participant, appended).otherwise(
            acc["spans"]
        )
        return F.struct((end + 1).alias("chars"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        messages,
        F.struct(F.lit(0).alias("chars"), empty_spans.alias("spans")),
        add_message,
    )["spans"]
