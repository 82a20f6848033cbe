"""License scans of very long documents, made up for the tests."""

from arenalytics.llm import licenses


def test_a_long_document_costs_its_length_only(spark):
    # Rows that carried the whole document would need gigabytes here.
    text = "alpha beta MIT License gamma " * 60_000
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (300_000, 60_000, 2, 299_997)
    assert row.base_labels == "mit"


def test_only_latin_capitals_are_folded(spark):
    # The Kelvin sign would turn into a "k" and the dotted capital into an "i" with a mark.
    rows = [(1, "MİT License"), (2, "MIT LICENSE"), (3, "Apache Licenſe")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_base for r in got} == {1: 0, 2: 1, 3: 0}
