import os
import shutil
import tempfile

import pytest
from pyspark.sql import SparkSession

from anemo.session import configure


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="anemo-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("anemo-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()
    shutil.rmtree(checkpoints, ignore_errors=True)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
