import math
import os
import tempfile

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from reelstats.session import build_session

TABLES = ["ratings", "movies", "tags", "log_lines", "rating_messages", "hot_snapshots", "blocklist"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8)
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelstats-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def bare_tables(data_root, tmp_path_factory):
    """Folders of tables without rows (``empty``), and of tables with a log that has only bad
    rating lines and a topic that has only bad messages (``unusable``)."""
    root = tmp_path_factory.mktemp("bare")
    for name in TABLES:
        rows = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
        for folder in ("empty", "unusable"):
            (root / folder).mkdir(exist_ok=True)
            kept = rows.slice(0, 20 if folder == "unusable" else 0)
            if name == "log_lines":
                kept = rows.filter(pc.starts_with(rows["file_name"], "ratings/")).slice(0, len(kept))
            if name in ("log_lines", "rating_messages"):
                place = kept.schema.get_field_index("value")
                kept = kept.set_column(place, kept.schema.field(place), pa.array(["bad"] * len(kept)).cast(kept.schema.field(place).type))
            pq.write_table(kept, root / folder / f"{name}.parquet")
    return str(root)


def duck_for(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64") and c.endswith("date"):
            df[c] = df[c].dt.date
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v))
                              else bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else v)
    return df


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False):
    """Multiset comparison (or ordered when the order is part of the result), doubles to 1e-9."""
    assert list(got.columns) == list(expected.columns)
    g, e = _norm(got), _norm(expected)
    if not ordered:
        cols = list(e.columns)
        g = g.sort_values(cols, na_position="first")
        e = e.sort_values(cols, na_position="first")
    pd.testing.assert_frame_equal(g.reset_index(drop=True), e.reset_index(drop=True), check_dtype=False,
                                  rtol=1e-9, atol=1e-9)
