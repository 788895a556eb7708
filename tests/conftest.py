import datetime
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tallyloom-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (required)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tallyloom-run-")


@pytest.fixture()
def make_lines(spark):
    """A text_lines-shaped DataFrame from literal lines of one file."""

    def make(lines, file="corpus/c/f-0000001.txt"):
        rows = [(file, i + 1, line) for i, line in enumerate(lines)]
        return spark.createDataFrame(rows, "file string, line_no bigint, line string")

    return make


@pytest.fixture()
def make_logs(spark):
    """A log_lines-shaped DataFrame from literal lines of one file."""

    def make(lines, file="cdn-logs/2026/11/01/edge-0001/access-2026110112.log", start_id=1, received=None):
        t = received or datetime.datetime(2026, 11, 1, 13, 0, 0)
        rows = [(start_id + i, file, i + 1, t, line) for i, line in enumerate(lines)]
        return spark.createDataFrame(
            rows, "log_id bigint, file string, line_no bigint, received_at timestamp, line string"
        )

    return make
