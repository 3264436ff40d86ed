"""The rating topic: decoding, encoding, and the stream/replay source.

Messages carry UTF-8 JSON objects ``{"user_id":…,"movie_id":…,"rating":…,"ts":…}``.
Decoding is strict standard JSON done by Spark's JSON reader: one object, no NaN
token, no single quotes, integer ids and times, a numeric rating; anything else
is undecodable and is set aside rather than guessed at.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.schemas import HEADERS, MESSAGE_DDL, TOPIC_SCHEMA

_CORRUPT = "_corrupt_record"
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}
# One JSON object, optionally surrounded by JSON white space.
_ONE_OBJECT = r"\A[ \t\n\r]*\{(?s:.*)\}[ \t\n\r]*\z"
# Header that carries a message's id.
MESSAGE_ID = "message-id"
MESSAGE_FIELDS = ["user_id", "movie_id", "rating", "ts"]


def _one_object(text: Column) -> Column:
    """True if the text is a single JSON object.  The reader stops at the end of a value, so
    text after it only shows when the value stands inside of an array and of an object."""
    in_array, in_object = F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"v":'), text, F.lit("}"))
    return (text.rlike(_ONE_OBJECT) & (F.json_array_length(in_array) == 1)
            & (F.size(F.json_object_keys(in_object)) == 1))


def decodable(value: str | Column = "value", fields: Sequence[str] = MESSAGE_FIELDS) -> tuple[Column, Column]:
    """(decodable flag, parsed struct) for a binary message value, judged by ``fields`` alone."""
    raw = F.col(value) if isinstance(value, str) else value
    text = raw.cast("string")
    kinds = dict(x.split() for x in MESSAGE_DDL.split(","))
    parsed = F.from_json(text, ", ".join(f"{f} {kinds[f]}" for f in fields) + f", {_CORRUPT} STRING", STRICT_JSON)
    ok = (raw.isNotNull() & F.is_valid_utf8(text) & _one_object(text)
          & parsed.isNotNull() & parsed[_CORRUPT].isNull())
    return F.coalesce(ok, F.lit(False)), parsed


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Every message with ``decodable`` and the decoded fields (NULL when undecodable)."""
    ok, parsed = decodable("value")
    kept = [c for c in messages.columns if c in keep]
    return (messages.select(*kept, ok.alias("decodable"), parsed.alias("_msg"))
            .select(*kept, "decodable",
                    *[F.when(F.col("decodable"), F.col("_msg")[f]).alias(f) for f in MESSAGE_FIELDS]))


def decode_ratings(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages that rate a film, with ``keep``, movie_id, rating, user_id and ts.  Only the film
    and the rating must be right; a user id or time that isn't an integer is NULL."""
    ok, parsed = decodable("value", ["movie_id", "rating"])
    others = {f: decodable("value", [f]) for f in ("user_id", "ts")}
    rows = messages.select(*keep, ok.alias("decodable"), parsed["movie_id"].alias("movie_id"), parsed["rating"].alias("rating"),
                           *[F.when(fine, found[f]).alias(f) for f, (fine, found) in others.items()])
    return valid_rating_messages(rows).drop("decodable")


def valid_rating_messages(decoded: DataFrame) -> DataFrame:
    """Decoded messages that carry an integer film id and a finite numeric rating."""
    r = F.col("rating")
    return decoded.where(F.col("decodable") & F.col("movie_id").isNotNull() & r.isNotNull()
                         & ~F.isnan(r) & (F.abs(r) != F.lit(float("inf"))))


def encode_messages(rows: DataFrame, message_id: Column | None = None) -> DataFrame:
    """Keyless messages whose value is a JSON object of user_id, movie_id, rating and ts,
    in that order; NULL columns are left out of the object.  With ``message_id`` each message
    carries that text in a header, by which subscribers tell a repeat from a new message."""
    headers = [] if message_id is None else [
        F.array(F.struct(F.lit(MESSAGE_ID).alias("key"), message_id.cast("binary").alias("value"))).alias("headers")]
    return rows.select(F.lit(None).cast("binary").alias("key"),
                       F.to_json(F.struct(*MESSAGE_FIELDS)).cast("binary").alias("value"), *headers)


def message_id() -> Column:
    """The id in a message's headers; messages without one are told apart by their place in the topic."""
    ids = F.filter("headers", lambda x: x["key"] == MESSAGE_ID)
    return F.coalesce(F.get(ids, 0)["value"].cast("string"), F.concat_ws("/", "partition", "offset"))


def topic_rows(messages: DataFrame, topic: str, batch_id: int) -> DataFrame:
    """Encoded messages with the columns of the topic source, for a folder that stands in for
    a topic.  Offsets grow from one micro-batch to the next."""
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return messages.select(F.lit(topic).alias("topic"), F.spark_partition_id().alias("partition"),
                           (F.lit(batch_id << 33) + in_task).alias("offset"), F.current_timestamp().alias("timestamp"),
                           *messages.columns, F.lit(batch_id).cast("long").alias("batch_id"))


def decode_published(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lenient decoding for our own published values: non-finite ratings round-trip."""
    parsed = F.from_json(F.col("value").cast("string"), MESSAGE_DDL, {"allowNonNumericNumbers": "true"})
    return messages.select(*keep, *[parsed[f].alias(f) for f in MESSAGE_FIELDS])


# Default size of one micro-batch when a backlog is read: Kafka offsets, or replayed files.
MAX_OFFSETS_PER_TRIGGER = 20_000_000
MAX_FILES_PER_TRIGGER = 1_000
#: Spark forgets files older than this, counted from the newest one, and would skip any that
#: land late.  Files land in any order here, so the age is longer than any log is kept.
MAX_FILE_AGE = "36500d"


def read_topic_stream(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None,
                      max_per_trigger: int | None = None, headers: bool = False) -> DataFrame:
    """Stream the topic from its earliest offset.  ``fmt="kafka"`` subscribes to a broker
    (``options`` carry ``kafka.bootstrap.servers``); ``"parquet"`` replays a folder or glob
    of files holding the Kafka source's columns.  A backlog is read in micro-batches of at
    most ``max_per_trigger`` offsets (Kafka) or files (replay).  ``headers`` adds the messages' headers."""
    reader = spark.readStream
    if fmt == "kafka":
        reader = (reader.format("kafka").option("startingOffsets", "earliest").option("subscribe", source)
                  .option("includeHeaders", headers).option("maxOffsetsPerTrigger", max_per_trigger or MAX_OFFSETS_PER_TRIGGER))
        return reader.options(**(options or {})).load()
    schema = T.StructType([*TOPIC_SCHEMA, HEADERS]) if headers else TOPIC_SCHEMA
    reader = (reader.schema(schema).format(fmt).option("maxFileAge", MAX_FILE_AGE).options(**(options or {}))
              .option("maxFilesPerTrigger", max_per_trigger or MAX_FILES_PER_TRIGGER))
    return reader.load(source)


def publish_stream(messages: DataFrame, fmt: str, target: str, checkpoint: str, options: dict | None = None):
    """Continuously publish a streaming DataFrame of encoded messages: to a Kafka topic
    (``fmt="kafka"``, at-least-once) or to a topic-shaped table through the file sink
    (exactly-once).  Returns the started query."""
    writer = messages.writeStream.format(fmt).options(**(options or {})).option("checkpointLocation", checkpoint)
    writer = writer.option("topic", target) if fmt == "kafka" else writer.option("path", target)
    return writer.start()


def publish(messages: DataFrame, fmt: str, target: str, options: dict | None = None) -> None:
    """Write encoded messages to a topic (``fmt="kafka"``) or to a topic-shaped table."""
    writer = messages.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.option("topic", target).save()
    else:
        writer.mode("append").save(target)
