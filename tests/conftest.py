import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from embedmill.models import EncoderConfig, OrderProbeEncoder, Vocabulary
from tests.built_tables import build_tables

PIECES = "[PAD] [UNK] [CLS] [SEP] . ! the cat play ##s ##ing cafe it run".split()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "built"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    """Return a film dataset directory: either the sample data or a small generated edge-case dataset."""
    if request.param == "built":
        return build_tables(
            tmp_path_factory.mktemp("built"), like=data_root / "sf0.001"
        )
    return str(data_root / request.param)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary(tuple(PIECES))


@pytest.fixture(scope="session")
def config(vocabulary) -> EncoderConfig:
    return EncoderConfig(OrderProbeEncoder(4), vocabulary, width=4)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
