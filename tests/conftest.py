import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir(scale: str = "sf0.001") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return str(Path(base) / scale)


def odd_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "odd")


@pytest.fixture(scope="session")
def spark():
    os.chdir(ROOT)
    ckpt = tempfile.mkdtemp(prefix="scorecraft-test-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
