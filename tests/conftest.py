import pytest

from basketwave.session import build_session
from tests.awkward_panel import write_edge_case_panel


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_panel(folder)
    return str(folder)


@pytest.fixture
def rows_per_task(monkeypatch):
    """Override ``ROWS_PER_TASK`` so that small inputs are partitioned like a large panel."""
    return lambda n_rows: monkeypatch.setattr(
        "basketwave.operators.workload.ROWS_PER_TASK", n_rows
    )


@pytest.fixture
def settings(spark):
    """Override the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))
