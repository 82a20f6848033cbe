"""Synchronised collections hold what their source holds, and only differences are written."""

import pytest

from arenalytics.plans import updates
from arenalytics.session import fresh_dir
from arenalytics.sources.documents import DocumentCollection, differences, documents, synchronise

SCHEMA = "k string, text string, n long, score double, at timestamp, new int, old int, range int"


def frame(spark, rows):
    return documents(spark.createDataFrame([(*row, 1, 2, 3) for row in rows], SCHEMA), "k")


def changes(df):
    return {row._id: (row.change, row.changed_fields) for row in df.collect()}


@pytest.fixture
def rows(spark):
    at = spark.sql("SELECT timestamp'2024-02-03 04:05:06.789012Z'").first()[0]
    # Made-up documents with values that are easily taken for each other.
    rows = [(f"d{n}", f"text {n}", n, n / 7, at) for n in range(50)]
    return rows + [("nan", None, None, float("nan"), None), ("empty", "", 0, 0.1 + 0.2, None), ("lines", 'a\n"b"\\ü', -1, 1e300, None)]


def test_only_differences_are_found_and_written(spark, rows):
    source = frame(spark, rows)
    collection = DocumentCollection(spark, fresh_dir(spark, "docs"), source.schema)
    assert changes(synchronise(source, collection)) == {row[0]: ("added", None) for row in rows}
    assert changes(synchronise(source, collection)) == {}
    edited = [("d3", "text 3", 4, 3 / 7, None), ("empty", None, 0, 0.1 + 0.2, None), ("fresh", "", 1, None, None)]
    kept = [row for row in rows if row[0] not in ("d3", "empty")]
    source = frame(spark, kept + edited)
    assert changes(synchronise(source, collection)) == {"d3": ("changed", "at,n"), "empty": ("changed", "text"), "fresh": ("added", None)}
    assert changes(differences(source, collection.read())) == {}
    assert spark.read.json(f"{collection.path}/_load=2").count() == 3
    assert collection.read().count() == len(kept) + 3


def test_latest_documents(spark, small_lake):
    target = fresh_dir(spark, "docs")
    first = updates.document_sync(spark, small_lake, target)
    assert first.where("change = 'added'").count() == first.count() > 0
    assert updates.document_sync(spark, small_lake, target).count() == 0
