import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.odd_tables import write_edge_case_tables
from tests.support import assert_scalable_plan, physical_plan, write_table
from vialhouse.schemas import INPUTS
from vialhouse.session import build_session
from vialhouse.sources.tables import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for name in INPUTS:
        write_table(directory, name, [])
    return str(directory)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize over the input datasets. The edge-case tables are planned as if they were large."""
    if request.param == "odd":
        request.getfixturevalue("large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def large(spark, configure, monkeypatch):
    """Disable automatic broadcast joins and check the physical plan of every DataFrame written or collected."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dataframe_class = type(spark.range(0))
    writer_init = DataFrameWriter.__init__
    collect = dataframe_class.collect

    def check_plan(df):
        assert_scalable_plan(physical_plan(df))
        return df

    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: writer_init(writer, check_plan(df)),
    )
    monkeypatch.setattr(dataframe_class, "collect", lambda df: collect(check_plan(df)))


@pytest.fixture
def no_hadoop_text(monkeypatch):
    """Fail if Spark's text writer or reader is used, as the per-file overhead is too high for many small files."""

    def fail_on_call(*args, **kwargs):
        raise AssertionError(
            "Text files in a mounted folder are to be handled by the tasks"
        )

    monkeypatch.setattr(DataFrameWriter, "text", fail_on_call)
    monkeypatch.setattr(DataFrameReader, "text", fail_on_call)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
