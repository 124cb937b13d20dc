"""Start a streaming query and await its termination."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Trigger settings: `every` is the interval (`availableNow` if unset); `files_per_batch` caps each micro-batch."""

    every: str | None = None
    files_per_batch: int | None = None


ONCE = Pace()


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, trigger_config: Pace
) -> None:
    """Run the query until it terminates. Use the off-heap RocksDB state store unless the session sets a provider."""
    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger_options
    )
    configured_provider = spark.conf.get(STATE_STORE_PROVIDER_KEY, None)
    spark.conf.set(STATE_STORE_PROVIDER_KEY, configured_provider or ROCKSDB_STATE_STORE)
    try:
        query = writer.start()
    finally:
        if configured_provider is None:
            spark.conf.unset(STATE_STORE_PROVIDER_KEY)
    try:
        query.awaitTermination()
    finally:
        query.stop()
