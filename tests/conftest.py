import os
import tempfile

import duckdb
import pytest

from ledgerflow.session import build_session

TABLES = ("departments", "users", "department_staff", "agent_red_flags", "customers", "invoices",
          "payments", "sales_invoices", "quotes", "leads", "lead_notes", "api_requests",
          "expenses", "projects", "recurring_invoices", "lead_assignment_history")


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerflow-test-")
    session = build_session("ledgerflow-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(root):
    return duck_for(root)


@pytest.fixture(scope="session")
def odd_root():
    return data_root("odd")


@pytest.fixture(scope="session")
def odd_duck(odd_root):
    return duck_for(odd_root)
