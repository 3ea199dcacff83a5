"""Keyless message topics, read as streams of ``seq``, ``sent_at`` and ``payload``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.schema import MESSAGE_SCHEMA
from reelkin.session import core_count
from reelkin.sources.filesystem import Folder

KAFKA_SCHEME = "kafka://"
MAX_KAFKA_PARTITIONS = 1 << 16


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files. Supports one producer at a time."""

    path: str

    def send(self, payloads: DataFrame) -> None:
        """Append the ``payload`` column, assigning offsets greater than all existing ones."""
        spark = payloads.sparkSession
        last_seq = 0
        if Folder(spark, self.path).exists():
            last_seq = self.read(spark).agg(F.max("seq")).first()[0] or 0
        seq = F.monotonically_increasing_id() + last_seq + 1
        messages = payloads.select(
            seq.alias("seq"), F.now().alias("sent_at"), "payload"
        )
        messages.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages sent so far."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession, **options) -> DataFrame:
        """Stream from the earliest offset. The topic may still be empty."""
        Folder(spark, self.path).create()
        return (
            spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**options)
            .parquet(self.path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session needs the ``spark-sql-kafka`` package."""

    servers: str
    name: str

    def send(self, payloads: DataFrame) -> None:
        """Send the ``payload`` column."""
        writer = payloads.select(F.col("payload").alias("value")).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def stream(self, spark: SparkSession, **options) -> DataFrame:
        """Stream from the earliest offset, using all cores regardless of the partition count."""
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        reader = reader.options(
            startingOffsets="earliest", minPartitions=core_count(spark)
        )
        return from_kafka_records(reader.load(subscribe=self.name, **options))


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Open ``kafka://host:port/topic`` as a Kafka topic and anything else as a folder."""
    if address.startswith(KAFKA_SCHEME):
        servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
        return KafkaTopic(servers, name)
    return FolderTopic(address)


def read_messages(spark: SparkSession, address: str, **options) -> DataFrame:
    """Stream the topic at ``address``, passing ``options`` such as rate limits to the source."""
    return open_topic(address).stream(spark, **options)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Assign Kafka records a ``seq`` that is unique in the topic and keeps per-partition order."""
    seq = F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")
    return records.select(seq, "timestamp", "value").toDF("seq", "sent_at", "payload")
