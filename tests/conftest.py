import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from thermoline import schemas


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("thermoline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    has_dir = session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()
    if not has_dir:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="thermoline-ckpt-"))
    yield session


def payload_rows(spark, documents, fetched=None):
    """Payload rows from ``{file name: document}``; the snapshot date is the
    name's date suffix.  ``documents`` values may be dicts or raw text."""
    rows = []
    for i, (name, doc) in enumerate(documents.items()):
        day = dt.date.fromisoformat(name[-15:-5])
        body = doc if isinstance(doc, str) else json.dumps(doc, ensure_ascii=False, indent=2)
        city = doc.get("cidade_nome") if isinstance(doc, dict) else None
        ts = (fetched or {}).get(name, dt.datetime.combine(day, dt.time(3, 0)) + dt.timedelta(minutes=i))
        rows.append((1000 + i, city, name, day, ts, body))
    return spark.createDataFrame(rows, schemas.PAYLOADS)
