"""The tick topic, backed by Kafka or by a directory of files.

Both backends accept (key, value, seq, received_at) records and return (seq, message_key,
received_at, body) messages. `seq` is the trade arrival order. It is sent alongside the value
because Spark publishes from parallel tasks, so the topic does not preserve that order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from tickloom import schemas
from tickloom.sources.folders import make_folder

SEQ_HEADER = "seq"

# Require acknowledgement from all in-sync replicas and retry failed sends up to three times.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3"}


class FolderTopic:
    """A topic backed by Parquet files, with exactly-once delivery."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Build a stream writer that publishes records to the topic."""
        return records.writeStream.format("parquet").option("path", self.path)

    def stream(self) -> DataFrame:
        """Read the topic's messages as a stream."""
        make_folder(self.spark, self.path)
        return _records_to_messages(
            self.spark.readStream.schema(schemas.TOPIC_RECORDS).parquet(self.path)
        )

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return _records_to_messages(
            self.spark.read.schema(schemas.TOPIC_RECORDS).parquet(self.path)
        )


class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector.

    Delivery is at-least-once: a retried task may publish duplicates. A backlog is published in
    arbitrary order, so let the publisher catch up before starting a windowed consumer.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        starting_offsets: str = "latest",
    ):
        self.spark = spark
        self.connection = {"kafka.bootstrap.servers": bootstrap_servers}
        self.name = name
        self.starting_offsets = starting_offsets

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Build a stream writer that publishes records to the topic."""
        writer = to_kafka_rows(records).writeStream.format("kafka")
        return writer.options(topic=self.name, **self.connection, **PRODUCER_OPTIONS)

    def stream(self) -> DataFrame:
        """Stream the topic's messages, from `starting_offsets` if there is no checkpoint."""
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.name,
            startingOffsets=self.starting_offsets,
            includeHeaders=True,
            **self.connection,
        )
        return from_kafka_rows(reader.load())


Topic = FolderTopic | KafkaTopic


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema, with `seq` as a header."""
    header = struct(
        lit(SEQ_HEADER).alias("key"),
        col("seq").cast("string").cast("binary").alias("value"),
    )
    return records.select("key", "value", array(header).alias("headers"))


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages.

    Falls back to the offset if the `seq` header is missing. For a sequential producer this matches
    arrival order, since all records for a coin go to the same partition. The Kafka timestamp is
    used as received_at.
    """
    header = get(F.filter("headers", lambda entry: entry["key"] == SEQ_HEADER), 0)
    seq = coalesce(header["value"].cast("string").try_cast("long"), col("offset"))
    return _records_to_messages(
        df.withColumns({"seq": seq, "received_at": col("timestamp")})
    )


def _records_to_messages(records: DataFrame) -> DataFrame:
    return records.select(
        "seq",
        col("key").cast("string").alias("message_key"),
        "received_at",
        col("value").cast("string").alias("body"),
    )
