"""Extract rows as CSV text messages on topics, and streams that route or load them.

A message is a ``(topic, value)`` row, the shape of Spark's Kafka source and sink, so
the same jobs run on a broker's topics or on a folder of message files. Encoding is
one CSV line per row with no header: a field is quoted only when it must be (empty
text, a comma, a quote, a line break, or white space at either end), inner quotes are
doubled, and NULL is an empty unquoted field, so decoding restores every value,
empty text included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructType, TimestampType

from brickyard.sources.extracts import extract_schema

MESSAGE_DDL = "topic string, value binary"

# Topic -> (extract it is cut from, its fields in order).
TOPICS = {
    "hosts": ("listings", ["host_id", "host_url", "host_name", "host_response_time", "valid_as_of"]),
    "listings": ("listings", ["id", "listing_url", "name", "neighbourhood", "property_type", "host_id",
                              "valid_as_of"]),
    "reviews": ("reviews", ["id", "listing_id", "user_id", "user_name", "user_country", "review_date",
                            "comments"]),
}
TIMESTAMP_FORMAT, DATE_FORMAT = "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd"
# Decoding reads an empty unquoted field as NULL and a quoted empty field as empty
# text; this token stands for NULL inside the parser and never occurs in the encoding.
_NULL_IN_PARSER = "\u0000"
_NEEDS_QUOTES = r'(?s)^$|[,"\r\n]|^(?U)\s|(?U)\s$'


def topic_schema(topic: str) -> StructType:
    extract, fields = TOPICS[topic]
    schema = extract_schema(extract)
    return StructType([schema[f] for f in fields])


def csv_field(c: Column, dtype) -> Column:
    """One CSV field; NULL becomes an empty unquoted field."""
    if isinstance(dtype, TimestampType):
        text = F.date_format(c, TIMESTAMP_FORMAT)
    elif isinstance(dtype, DateType):
        text = F.date_format(c, DATE_FORMAT)
    else:
        text = c.cast("string")
    if isinstance(dtype, StringType):
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text)
    return F.coalesce(text, F.lit(""))


def encode_topic(rows: DataFrame, topic: str) -> DataFrame:
    """``(topic, value)`` messages, one per row, value the UTF-8 bytes of one CSV line."""
    schema = topic_schema(topic)
    line = F.concat_ws(",", *[csv_field(F.col(f.name), f.dataType) for f in schema.fields])
    return rows.select(F.lit(topic).alias("topic"), line.cast("binary").alias("value"))


def encode_messages(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Messages for all three topics: hosts and listings from listings, reviews from reviews."""
    sources = {"listings": listings, "reviews": reviews}
    return reduce(DataFrame.unionByName, [encode_topic(sources[extract], topic)
                                          for topic, (extract, _) in TOPICS.items()])


def decode_topic(messages: DataFrame, topic: str) -> DataFrame:
    """The rows of one topic's messages, parsed with its declared schema; others ignored."""
    schema = topic_schema(topic)
    options = {"nullValue": _NULL_IN_PARSER, "escape": '"', "timestampFormat": TIMESTAMP_FORMAT,
               "dateFormat": DATE_FORMAT, "mode": "PERMISSIVE"}
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.from_csv(F.col("value").cast("string"), ddl, options)
    return (messages.filter(F.col("topic") == topic).select(parsed.alias("__row"))
            .select(*[F.col(f"__row.{f.name}").alias(f.name) for f in schema.fields]))


def message_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages stored as Parquet files of ``(topic, value)``, read as a stream from the start."""
    reader = spark.readStream.schema(MESSAGE_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def broker_stream(spark: SparkSession, servers: str, topics: list[str],
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Messages from a Kafka broker, from the earliest offset (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select("topic", "value")


def route_messages(messages: DataFrame, tables: dict[str, str], checkpoint: str,
                   wait: bool = True) -> list[StreamingQuery]:
    """Append each topic's decoded rows to its own Parquet folder, then stop.

    One file-sink stream per topic, each with its own checkpoint under ``checkpoint``:
    the source offsets and the sink's commit log together make every message land
    exactly once across restarts.
    """
    queries = []
    for topic, path in tables.items():
        queries.append(decode_topic(messages, topic).writeStream.format("parquet")
                       .option("path", path).option("checkpointLocation", f"{checkpoint}/{topic}")
                       .outputMode("append").trigger(availableNow=True).start())
    if wait:
        for q in queries:
            q.awaitTermination()
    return queries
