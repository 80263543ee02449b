import os

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ("game_log", "box_scores", "player_profiles", "season_calendar", "filter_states", "active_roster", "later_profiles")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("courtlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small():
    """The smallest season folder."""
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd():
    """A season folder with NULLs, repeated rows and repeated keys."""
    return f"{data_root()}/odd"


def duck(folder: str):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
