"""Corpus operators against plain versions, on small rows made up for the tests."""

import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from arenalytics.llm import licenses, lines, mixing, neighbours, packing, pages, quality, token_counts, toxicity
from arenalytics.llm.components import components
from arenalytics.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

WORDS = [a + b for a in "ba ke li mo nu ra si to vu za".split() for b in "n r s t l m x d".split()]
SCHEMA = "doc_id long, text string, source string, rank int, n int, id string"
EXTRA = (7, 8, "x")  # columns whose names the operators use themselves


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 120)) + "\n" + prose(rng, rng.randint(0, 60)) for _ in range(60)]
    passage = "\n".join(prose(rng, 20) for _ in range(4))
    texts += [f"{prose(rng, 9)}\n{passage}\n{prose(rng, 9)}" for _ in range(3)]
    texts += [texts[3]] * 4 + [texts[4] + " " + prose(rng, 2), texts[4] + " " + prose(rng, 3)]
    texts += [None, "", " \n\t ", "one", "two words", "été naïve, ΣΑΣ. 12 x² — 日本語", prose(rng, 3000)]
    texts += ["Released under the MIT License. mit-license", "GNU General\nPublic License & Apache License", "same line\n" * 40]
    rows = [(i, text, rng.choice(["a", "a", "a", "b", "c", None]), *EXTRA) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def test_license_phrases(docs, texts, empty):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    for row in licenses.scan_licenses(docs).collect():
        words = word.findall("".join(c.lower() if c < "\x80" else c for c in texts[row.doc_id]))
        found = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i : i + len(p)] == p]
        places = [i for i, _ in found]
        want = (len(words), len(found), min(places, default=None), max(places, default=None))
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == want
        assert row.base_labels == ",".join(sorted({label for _, label in found}))
        assert 0 <= row.score <= 1
    assert licenses.scan_licenses(empty).count() == 0


def test_license_notice_with_changed_words(spark):
    notice = licenses.TEMPLATES[8].words.split()
    changed = [*notice[:9], "really", *notice[9:]]
    rows = [(1, " ".join(changed)), (2, " ".join(notice[:8]))]
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "mit", 2: ""}


def test_repeated_runs_go_and_every_line_stays_somewhere(docs, texts, empty):
    got = {row.doc_id: row for row in lines.remove_repeated_lines(docs).collect()}
    assert set(got) == set(texts)
    for number in (61, 62):
        assert got[number].n_removed_lines == 4
        assert len(got[number].text.split("\n")) == 2
    assert got[60].n_removed_lines == 0
    def worded(text):
        return {line.strip() for line in (text or "").split("\n") if line.strip()}

    assert set().union(*map(worded, texts.values())) == set().union(*(worded(row.text) for row in got.values()))
    assert lines.remove_repeated_lines(empty).count() == 0


def test_repeated_runs_go_up_to_their_last_line(spark):
    # Made-up lines of uneven length; every longest match with an earlier place counts.
    rng = random.Random(2)
    pool = [prose(rng, n) for n in (60, 10, 1, 2, 3, 30, 25, 49, 7, 1, 12, 50)]
    stock = [rng.choice(pool) for _ in range(60)]
    docs = [[pool[0], pool[1]], [pool[0], pool[1]], ["only here", pool[0], pool[1], "and here"], [pool[2]] * 130]
    for _ in range(30):
        start = rng.randrange(50)
        docs.append([prose(rng, 2), *stock[start : start + rng.randint(1, 10)], prose(rng, 2), *rng.choices(pool, k=3)])
    places = [(i, at) for i, doc in enumerate(docs) for at in range(len(doc))]
    gone = set()
    for n, (b, j) in enumerate(places):
        for a, i in places[:n]:
            size = 0
            while i + size < len(docs[a]) and j + size < len(docs[b]) and docs[a][i + size] == docs[b][j + size]:
                size += 1
            if sum(len(line.split()) for line in docs[b][j : j + size]) >= 50:
                gone |= {(b, j + k) for k in range(size)}
    df = spark.createDataFrame([(i, "\n".join(doc)) for i, doc in enumerate(docs)], "doc_id long, text string")
    got = {row.doc_id: row.text for row in lines.remove_repeated_lines(df).collect()}
    assert got == {i: "\n".join(line for at, line in enumerate(doc) if (i, at) not in gone) for i, doc in enumerate(docs)}


def test_nearest_neighbours_are_exact(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 16)).astype(np.float32)
    vectors[10] = vectors[11]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (920, [0.0] * 16, 1), (940, [float("nan")] * 16, 1), (960, [None] * 16, 1), (980, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    got = defaultdict(list)
    for row in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        got[row.query_id].append(row.vec_id)
    exact = vectors.astype(float)
    for query in range(0, 300, 20):
        scores = (exact * exact[query]).sum(axis=1)
        order = [int(i) for i in np.lexsort((np.arange(300), -scores)) if i != query][:7]
        assert got.pop(query) == order
    assert not got
    assert neighbours.nearest_neighbours(df.where("vec_id < 0"), F.lit(True)).count() == 0


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = {i: shingles(text) for i, text in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = near_duplicate_groups(docs, shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }
    assert drop_near_duplicates(docs, shingle_words=4).count() == len(set(group.values()))
    assert near_duplicate_groups(empty).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = dict(components(links).collect())
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def test_packing_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got, places = defaultdict(dict), defaultdict(list)
    for row in packing.pack_documents(docs, path, capacity=256).collect():
        got[row.doc_id][row.start] = np.frombuffer(row.token_ids, "<u4").tolist()
        places[row.sequence_id].append((row.offset, row.length))
    for i, text in texts.items():
        ids = [token for start in sorted(got[i]) for token in got[i][start]]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [0]
    for taken in places.values():
        end = 0
        for offset, length in sorted(taken):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack_documents(empty, path).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_sequence_plan_places_everything(seed):
    rng = random.Random(seed)
    histogram = {rng.randint(1, 100): rng.randint(1, 50) for _ in range(40)}
    fill, placed = Counter(), Counter()
    for run in packing.plan_sequences(histogram, 100):
        placed[run.length] += run.count
        for item in range(run.count):
            fill[run.sequence + item // run.each] += run.length
    assert placed == Counter(histogram)
    assert max(fill.values()) <= 100
    assert len(fill) <= 1.2 * sum(n * length for length, n in histogram.items()) / 100 + 1


def test_mixture_meets_targets(docs, empty):
    plan = mixing.mixture_plan(docs).collect()
    by_source = defaultdict(list)
    for row in plan:
        assert 0 <= row.taken <= 3 * row.size
        by_source[row.source].append(row)
    for rows in by_source.values():
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 1
        assert rows[0].target <= 3 * sum(r.size for r in rows)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for row in mixed.collect():
        words[row.doc_id] += len(row.text.split())
    assert words == Counter({r.doc_id: r.taken for r in plan if r.taken})
    assert mixing.mix_sources(empty).count() == 0


def test_main_text_drops_what_a_site_repeats(spark):
    # Made-up pages with a promotion box on every one.
    def page(i, body):
        return (i, f"http://Host.example/{i}", f"<html><head><title>t</title></head><body><nav><a>Home {i}</a></nav>{body}"
                   f"<footer>&copy; {i}</footer><script>var p='<p>';</script>")

    box = "<div><p>Read our magazine</p></div>"
    rows = [page(i, f"<article><h1>A &amp; B</h1><p>Same  text<br>here.<p>More <b>bo</b>ld {i}{box}</article>") for i in range(8)]
    rows += [(20, None, None), (21, "", ""), page(22, "<div>Alone <i>here</i></div><div class='user-comments'>No!</div>")]
    got = {r.page_id: r.main_text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"A & B Same text here. More bold {i}" for i in range(8)} | {20: "", 21: "", 22: "Alone here"}


def main_texts(spark, bodies):
    """Main texts of made-up pages of one host."""
    rows = [(i, f"http://host.example/{i}", body) for i, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [row.main_text for row in pages.extract_main_text(df).orderBy("page_id").collect()]


def test_copies_of_an_article_keep_its_text(spark):
    copies = ["<article><div class=entry><p>One text</p></div></article>"] * 5 + ["<div><p>Unmarked text</p></div>"] * 5
    others = [f"<article><div><p>Text {i}</p></div><div>Our shop</div></article>" for i in range(40)]
    assert main_texts(spark, copies + others) == ["One text"] * 5 + ["Unmarked text"] * 5 + [f"Text {i}" for i in range(40)]


def test_names_around_an_article_do_not_discard_it(spark):
    bodies = [
        "<div class='content has-sidebar'><article><p>Text</p></article></div>",
        "<main class='no-comments'><p>Text</p></main>",
        "<main><article class='post social'><p>Text</p></article><div class=social>Share</div></main>",
        "<div class=widget><article><p>Text</p></article></div><div class=related><article>More</article></div>",
        "<div class='content has-sidebar'><p>Text</p></div>",
    ]
    assert main_texts(spark, bodies[:4]) == ["Text"] * 4
    assert main_texts(spark, bodies[4:]) == ["Text"]


def test_boxes_of_a_section_go_on_hosts_of_any_size(spark):
    def page(i):
        box = "<div>Our shop</div>" if i < 6 else ""
        return f"<article><p>Text {i}</p><table><tr><td>10</td></tr><tr><td>{i}</td></tr></table>{box}</article>"

    assert main_texts(spark, map(page, range(100))) == [f"Text {i} 10 {i}" for i in range(100)]


def test_quality_figures(docs, texts, empty):
    for row in quality.repetition_profiles(docs).collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        full = [line for line in text.split("\n") if line.strip()]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert row.n_dup_lines == len(full) - len(set(full))
        assert row.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert quality.keep_good_documents(empty).count() == 0


def test_token_counts_equal_the_tokenizer(docs, texts, empty):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = token_counts.unigram_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    bytes_ = [(f"<0x{byte:02X}>", -99.0) for byte in range(256)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary, *bytes_], unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(prepend_scheme="always")]
    )
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, vocabulary).collect()}
    assert got == {i: len(tokenizer.encode(text).ids) for i, text in texts.items()}
    assert token_counts.count_tokens(empty, vocabulary).count() == 0


def test_toxicity_finds_disguised_insults(spark, empty):
    # Made-up documents: mild insults stand in for toxic text.
    rng = random.Random(9)
    rows = [(i, prose(rng, 60) + (" you stupid idiot " if i % 4 == 0 else " ") + prose(rng, 20)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train(docs, labels.where("doc_id < 150"))
    tests = ["what a stup1d 1d10t", "an i d i o t and stuuuupid", "ban ker lis", None, ""]
    new = spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string")
    got = [row.score for row in toxicity.score_toxicity(new, model).orderBy("doc_id").collect()]
    assert min(got[:2]) >= 0.5 > max(got[2:])
    held = toxicity.score_toxicity(docs.where("doc_id >= 150"), model).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in held)
    assert toxicity.train(empty, labels) is None


def test_words_are_found_between_spaced_letters_and_marks():
    # Made-up text with mild insults.
    rng = random.Random(4)
    text = " ".join(prose(rng, 20) + " you stupid idiot or a lazy étui" for _ in range(200)).encode()
    code = np.frombuffer(b" " + text.translate(toxicity.CODES) + b"\0", np.uint8) % 32
    counts = np.zeros((toxicity.SIZE,) * 3)
    np.add.at(counts, (code[:-2], code[1:-1], code[2:]), 1)
    reader = toxicity.Reader(counts)
    for disguised, words in {
        "a s t u p i d": ["stupid"], "s t u p i d i d i o t": ["stupid", "idiot"], "é t u i": ["étui"],
        "lazy/stupid": ["lazy", "stupid"], "s.t.u.p.i.d": ["stupid"], "s t u u u u p 1 d": ["stupid"],
        "st" + 50 * "u" + "pid": ["stupid"],
    }.items():
        assert {f"{word} " for word in words} <= reader.read(disguised.encode()), disguised


def test_checksums_of_pieces(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for row in packing.token_pieces(docs, path).withColumn("crc", F.crc32("token_ids")).collect():
        assert row.crc == zlib.crc32(row.token_ids)


def test_a_quotation_is_no_repetition():
    # Made-up texts: one sentence twice is a quotation; twice two sentences, or one three times apart, aren't.
    rng = random.Random(6)
    first, second, *parts = [" ".join(rng.sample(WORDS, 14)) for _ in range(7)]

    def kept(*passages):
        return quality.profile(" ".join(passages).encode()).kept

    assert kept(*parts, first, parts[0])
    assert not kept(parts[0], first, parts[1], first, parts[2], first, parts[3])
    assert not kept(first, parts[0], second, parts[1], first, parts[2], second, parts[3])
    assert kept("\n".join([first, *parts, first])) and not kept("\n".join([first, second, *parts, first, parts[4], second]))
    long = " ".join(rng.choice(WORDS) + str(n) for n in range(quality.QUOTE_WORDS + 1))
    assert not kept(long, *parts, long)


def test_restored_spelling_is_the_likeliest():
    rng = np.random.default_rng(1)
    restorer = toxicity.Restorer(rng.integers(0, 50, (toxicity.SIZE,) * 3))

    def cost(spelling):
        codes = [0, 0, *(ord(c) - 96 if c != " " else 0 for c in spelling), 0]
        return sum(restorer.cost[a][b][c] for a, b, c in zip(codes, codes[1:], codes[2:]))

    for word in ["1d10t", "s t u p 1 d", "l00000ser", "6|8", "a b8 1", "xx1yyyy0"]:
        spellings = {"".join(choice) for choice in itertools.product(*restorer._lattice(word))}
        assert restorer.decode(word) == min(spellings, key=cost), word


def test_words_of_any_length_are_restored():
    counts = np.zeros((toxicity.SIZE,) * 3)
    for word in ("idiot", "idiotidiot"):  # a made-up model that knows one mild insult
        codes = [0, 0, *(ord(c) - 96 for c in word), 0]
        np.add.at(counts, (codes[:-2], codes[1:-1], codes[2:]), 1000)
    assert toxicity.Restorer(counts).restore("1d10t" * 20_000) == "idiot" * 20_000
