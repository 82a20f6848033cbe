"""Corpus operators over tables with unusual columns and ids, made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest

from arenalytics.llm import licenses, lines, mixing, near_duplicates, pages, quality

OWN_NAMES = ["_id", "id", "key", "row", "_plan", "_copy", "_runs", "runs", "_host", "host", "_page", "page", "n_removed_lines", "size"]


def words(rng, n):
    return " ".join(rng.choice(["ban", "ker", "lis", "mon", "nud", "rat", "sil", "tom", "vul", "zar"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = [words(rng, rng.randint(60, 90)) for _ in range(12)]
    return [*enumerate(texts[:10]), (None, texts[10]), (None, texts[11]), (3, texts[10]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    table = [(i, text, "ab"[n % 2], *[f"{name} {n}" for name in OWN_NAMES]) for n, (i, text) in enumerate(rows)]
    return spark.createDataFrame(table, f"doc_id long, text string, source string, {' string, '.join(OWN_NAMES)} string")


@pytest.mark.parametrize("stage", [
    quality.keep_good_documents, lines.remove_repeated_lines, near_duplicates.drop_near_duplicates, mixing.mix_sources,
])
def test_columns_stay_whatever_their_names(docs, stage):
    given = {tuple(row[name] for name in OWN_NAMES) for row in docs.collect()}
    result = stage(docs)
    assert result.columns == docs.columns
    found = {tuple(row[name] for name in OWN_NAMES) for row in result.collect()}
    assert found and found <= given


def test_scans_ignore_other_columns(docs):
    assert licenses.scan_licenses(docs).count() == docs.select("doc_id").distinct().count()
    assert quality.repetition_profiles(docs).count() == docs.count()
    made_up = docs.withColumnsRenamed({"text": "html", "source": "url"})
    texts = pages.extract_main_text(made_up)
    assert texts.count() == docs.count() and set(OWN_NAMES) < set(texts.columns)


def test_documents_without_an_id_are_mixed(docs, rows):
    plan = mixing.mixture_plan(docs, weights=(1,)).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter((i, len((text or "").split())) for i, text in rows)
    mixed = Counter(row.text for row in mixing.mix_sources(docs, weights=(1,)).collect() if row.doc_id is None)
    assert mixed


def expected_targets(sizes, weights, max_repeats):
    """Fill all sources together and share out again what full ones leave."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[n % len(weights)] for n, source in enumerate(order)}
    targets, left, free = {}, sum(sizes.values()), set(order)
    while True:
        share = {source: left * weight[source] / sum(map(weight.get, free)) for source in free}
        full = {source for source in free if share[source] > max_repeats * sizes[source]}
        if not full:
            return targets | share
        for source in full:
            targets[source] = max_repeats * sizes[source]
            left -= targets[source]
        free -= full


@pytest.mark.parametrize("seed", range(3))
def test_mix_serves_sources_side_by_side(spark, seed):
    rng = random.Random(seed)
    documents = [(i, words(rng, rng.randint(1, 12)), rng.choice(["a"] * 9 + ["b", "c", "é", None] + ["d"] * 4)) for i in range(300)]
    df = spark.createDataFrame(documents, "doc_id long, text string, source string")
    sizes = Counter()
    for _, text, source in documents:
        sizes[source] += len(text.split())
    targets = expected_targets(sizes, (1, 2, 3), 3)
    plan = mixing.mixture_plan(df).collect()
    assert all(row.target == pytest.approx(targets[row.source]) and row.source_size == sizes[row.source] for row in plan)

    places = sorted((place.position, place.words, row.source) for row in plan for place in row.places)
    served, end = defaultdict(int), 0
    for position, n, source in places:
        assert position == end
        end += n
        served[source] += n
        # At any time, every source is as far as the others, but for the document being served.
        if position > 0:
            now = served[source] / targets[source]
            assert all(served[other] / target <= now + 1e-3 for other, target in targets.items())
    assert {source: pytest.approx(n, abs=1) for source, n in served.items()} == targets
    mixed = mixing.mix_sources(df).collect()
    assert [len(row.text.split()) for row in mixed] == [n for _, n, _ in places]
    assert [row.source for row in mixed] == [source for *_, source in places]
