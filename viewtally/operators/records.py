"""Wire records and landed lines: decoding, quarantine, encoding and publishing.

Decoding runs once per record in the JVM (``try_parse_json`` and variant
accessors) and labels every record with an outcome: skipped (tombstone or the
literal null), accepted, or a reject reason.  Jobs either fail on the first
reject or set rejects aside in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.payload import (ACCEPTED, NULL_PAYLOAD, REJECT_REASONS, TOMBSTONE,
                                         classify_payload_text, encode_payload, render_view_line)
from viewtally.session import checkpoint_root

DECODED_COLUMNS = ["topic", "partition", "offset", "ts", "platform", "user_id"]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "value", "reason"]


class RejectedPayloadError(RuntimeError):
    """Raised (through the job failing) when a payload is rejected in fail mode."""


def classify_wire(wire: DataFrame) -> DataFrame:
    """Wire records with their decode ``outcome`` and decoded ``platform`` and ``user_id``."""
    return classify_payload_text(wire, F.col("value").cast("string"),
                                 raw_is_null=F.col("value").isNull())


def _fail_on_reject(classified: DataFrame, where: list[str]) -> DataFrame:
    """Keep accepted rows; a rejected row raises, failing the job at that record."""
    message = F.concat(F.lit("rejected payload ("), F.col("outcome"), F.lit(") at "),
                       F.concat_ws("/", *[F.col(c).cast("string") for c in where]))
    rejected = F.col("outcome").isin(*REJECT_REASONS)
    return classified.where(F.when(rejected, F.raise_error(message))
                            .otherwise(F.col("outcome") == ACCEPTED))


def decode_view_payloads(wire: DataFrame, on_error: str = "fail") -> DataFrame:
    """Typed views from wire records: topic, partition, offset, ts, platform, user_id.

    Tombstones and the literal null are skipped.  ``on_error="fail"`` fails
    the job on the first rejected payload; ``"quarantine"`` drops rejects here
    (read them with ``quarantine_bad_payloads``).
    """
    classified = classify_wire(wire)
    if on_error == "fail":
        accepted = _fail_on_reject(classified, ["topic", "partition", "offset"])
    elif on_error == "quarantine":
        accepted = classified.where(F.col("outcome") == ACCEPTED)
    else:
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    return accepted.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                           "platform", "user_id")


def quarantine_bad_payloads(wire: DataFrame) -> DataFrame:
    """Every rejected record with its position, raw bytes and the first failing reason."""
    return (classify_wire(wire).where(F.col("outcome").isin(*REJECT_REASONS))
            .select("topic", "partition", "offset", "value", F.col("outcome").alias("reason")))


def payload_quality_report(wire: DataFrame) -> DataFrame:
    """Records per topic and outcome, and their share of the topic's records."""
    counts = (classify_wire(wire.select("topic", "value"))
              .groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("records")))
    # One row per (topic, outcome): a handful of rows per topic.
    per_topic = Window.partitionBy("topic")
    return counts.select("topic", "outcome", "records",
                         (F.col("records") / F.sum("records").over(per_topic)).alias("share"))


def global_row_number(df: DataFrame, order: list[str], name: str = "seq",
                      partitions: int | None = None) -> DataFrame:
    """1-based rank of every row in ``order`` (unique), computed without one big task.

    One range repartition (a fixed partition count, so the partitions are not
    coalesced) and a sort within each partition put every row in place; the
    row's partition and position come from ``monotonically_increasing_id``.
    The placed rows are checkpointed once: the range boundaries come from a
    sample seeded per execution, so the per-partition sizes must be counted on
    the very rows that get numbered.  A table of those sizes, one row per
    partition, gives each partition's first number.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id()))
    placed = placed.select("*", F.shiftright("_id", 33).cast("int").alias("_part"),
                           (F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("_local")
                           ).drop("_id").checkpoint()
    sizes = placed.groupBy("_part").agg(F.max("_local").alias("_n"))
    starts = sizes.select("_part", F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_start"))
    numbered = placed.join(F.broadcast(starts), "_part")
    return numbered.withColumn(
        name, (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_local")).cast("bigint")
    ).drop("_part", "_local", "_start")


def wire_to_canonical(wire: DataFrame, topic: str = "web.pageviews") -> DataFrame:
    """Canonical views (seq, ts, platform, user_id) of one topic's accepted records.

    seq ranks all records of the topic, skipped and rejected ones included, by
    (timestamp, partition, offset); gaps mark records that were not accepted.
    """
    records = wire.where(F.col("topic") == topic)
    classified = classify_wire(records.select("timestamp", "partition", "offset", "value", "topic"))
    ranked = global_row_number(classified, ["timestamp", "partition", "offset"])
    return (ranked.where(F.col("outcome") == ACCEPTED)
            .select("seq", F.col("timestamp").alias("ts"), "platform", "user_id"))


def dedup_wire_retries(wire: DataFrame) -> DataFrame:
    """One row per group of producer retries: least offset and number of copies.

    Retries share topic, partition, key, value and timestamp byte for byte;
    nulls group together.
    """
    return (wire.groupBy("topic", "partition", "key", "value", "timestamp")
            .agg(F.min("offset").alias("offset"), F.count(F.lit(1)).alias("copies"))
            .select("topic", "partition", "offset", "copies"))


BLANK_LINE = "blank"


def classify_landed_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with decode outcome, platform and user_id.

    A byte-order mark at the start of a file's first line and one trailing
    carriage return are removed first; lines left empty or blank are skipped
    (outcome 'blank'), as is the literal null.
    """
    text = F.col("line")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    text = F.regexp_replace(text, r"\r\z", "")
    staged = lines.withColumn("_line_text", text)
    classified = classify_payload_text(staged, F.col("_line_text"), raw_is_null=F.lit(False),
                                       valid_utf8=F.lit(True))
    # Blank lines are skipped here rather than rejected as empty payloads.
    outcome = F.when(F.col("outcome") == "empty", F.lit(BLANK_LINE)).otherwise(F.col("outcome"))
    return classified.withColumn("outcome", outcome).drop("_line_text")


def decode_landed_lines(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Typed views of landed lines: file_path, line_no, ts (file modified_at), platform, user_id."""
    classified = classify_landed_lines(lines)
    if on_error == "fail":
        accepted = _fail_on_reject(classified, ["file_path", "line_no"])
    else:
        accepted = classified.where(F.col("outcome") == ACCEPTED)
    return accepted.select("file_path", "line_no", F.col("modified_at").alias("ts"),
                           "platform", "user_id")


def quarantine_landed_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with file, line number, reason and the line text."""
    return (classify_landed_lines(lines).where(F.col("outcome").isin(*REJECT_REASONS))
            .select("file_path", "line_no", F.col("outcome").alias("reason"), "line"))


def file_deliveries(classified: DataFrame) -> DataFrame:
    """Per delivered file: its lines by outcome, and the first file with the same content.

    Contents are equal when the same line numbers hold equal text.  They are compared by sums of
    120 digest bits per line, so a file of any length is combined before the shuffle.
    """
    digest = F.md5(F.concat(F.col("line_no").cast("string"), F.lit(":"), F.col("line")).cast("binary"))
    halves = [F.sum(F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(20,0)")) for start in (1, 16)]
    files = classified.groupBy("file_path").agg(
        F.max("modified_at").alias("modified_at"), F.count("*").alias("lines"),
        F.count_if(F.col("outcome") == ACCEPTED).alias("accepted"),
        F.count_if(F.col("outcome").isin(*REJECT_REASONS)).alias("rejected"),
        halves[0].alias("low"), halves[1].alias("high"))
    content = ["lines", "low", "high"]
    first = files.groupBy(*content).agg(F.min(F.struct("modified_at", "file_path")).alias("first"))
    return files.join(first, content).select(
        "file_path", "modified_at", "lines", "accepted", "rejected",
        (F.col("lines") - F.col("accepted") - F.col("rejected")).alias("skipped"),
        F.nullif(F.col("first.file_path"), F.col("file_path")).alias("duplicate_of"))


def encode_view_payloads(views: DataFrame) -> DataFrame:
    """seq and the JSON payload text of every view, nulls written out."""
    return views.select("seq", encode_payload("platform", "user_id").alias("payload"))


def render_view_lines(views: DataFrame) -> DataFrame:
    """seq and the printed text line of every view."""
    return views.select("seq", render_view_line("platform", "user_id").alias("line"))


def publish_records(views: DataFrame, topic: str = "web.pageviews") -> DataFrame:
    """Keyed wire records of every view: seq, key (user id bytes), value (payload bytes), topic."""
    return views.select("seq", F.col("user_id").cast("binary").alias("key"),
                        encode_payload("platform", "user_id").cast("binary").alias("value"),
                        F.lit(topic).alias("topic"))


__all__ = ["ACCEPTED", "NULL_PAYLOAD", "REJECT_REASONS", "TOMBSTONE", "classify_wire", "decode_view_payloads",
           "quarantine_bad_payloads", "payload_quality_report", "wire_to_canonical",
           "dedup_wire_retries", "decode_landed_lines", "quarantine_landed_lines",
           "file_deliveries", "encode_view_payloads", "render_view_lines", "publish_records", "global_row_number",
           "topic_partition_load"]


def topic_partition_load(wire: DataFrame) -> DataFrame:
    """Per topic partition: records, share of the topic, distinct keys, busiest key's records.

    Producers key records by user id, so a hot user makes a hot partition;
    this shows how evenly the keying spreads the load.  Null keys count as
    one key.  Both aggregations combine partially before their shuffle.
    """
    per_key = (wire.groupBy("topic", "partition", "key")
               .agg(F.count(F.lit(1)).alias("n")))
    per_part = (per_key.groupBy("topic", "partition")
                .agg(F.sum("n").cast("bigint").alias("records"),
                     F.count(F.lit(1)).alias("keys"),
                     F.max("n").alias("top_key_records")))
    # One row per partition: a handful per topic.
    topic_total = F.sum("records").over(Window.partitionBy("topic"))
    return per_part.select("topic", "partition", "records",
                           (F.col("records") / topic_total).alias("share"),
                           "keys", "top_key_records")
