"""SparkSession setup for tests."""

from pathlib import Path

from pyspark.sql import SparkSession

from ordermill.session import build_session

# Tests run many short jobs, so the optimizing JIT compiler (C2) costs more time than it saves.
QUICK_START_JVM = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def start_test_session(checkpoint_dir: Path) -> SparkSession:
    """Start a small local session in a DST time zone. Results must not depend on the time zone."""
    spark = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": QUICK_START_JVM,
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark
