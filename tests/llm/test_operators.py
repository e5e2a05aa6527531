"""Operators on small rows against plain Python. Texts are made up for the
tests, odd ones and personal data included."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mutegate.llm import (
    components, content_sort, fingerprints, near_duplicates, page_text, quality, repeated_passages, segmentation,
    source_mix, surrogates, toxicity,
)

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, lang string, keep_id string, n int, `key` string"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    long = words(1, 3000)
    texts = [words(2, 80), words(2, 80).upper(), None, "", "one two", "One two", long, long + " end", "É " + words(3, 60),
             "é " + words(3, 60), words(4, 40) + "\n" + words(2, 80)[:250], "  \t\n "]
    return [(i, t, None if i == 3 else f"s{i % 3}", "en", "x", 1, "k") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_duplicates(spark, docs, rows):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups = {}
    for r in rows:
        groups.setdefault((r[1] or "").translate(fold), []).append(r[0])
    got = {r.doc_id: r for r in content_sort.find_exact_duplicates(docs).collect()}
    for text, ids in groups.items():
        for i in ids:
            want = (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == want
    twice = docs.union(docs)
    assert content_sort.find_exact_duplicates(twice).where("kept").count() == len(groups)
    assert content_sort.drop_exact_duplicates(twice).count() == len(groups)


def test_near_duplicates(docs):
    got = {r.doc_id: (r.n_shingles > 0, r.component_id) for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert got == {0: (True, 0), 1: (True, 0), 2: (False, 2), 3: (False, 3), 4: (True, 4), 5: (True, 4), 6: (True, 6),
                   7: (True, 6), 8: (True, 8), 9: (True, 8), 10: (True, 10), 11: (False, 11)}


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(9)] + [(20, 30), (30, 20), (5, 5), (None, 1)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(10)}, 20: 20, 30: 20}


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 1])
def test_repeated_passages(spark, docs, rows, crowd):
    footer = words(7, 70)  # between different texts
    shared = [(100 + i, words(200 + i, 30) + footer + words(300 + i, 30), "s", "en", "x", 1, "k") for i in range(20)]
    rows, docs = rows + shared, docs.union(spark.createDataFrame(shared, SCHEMA))
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = {}
    for t in texts.values():
        for s in range(len(t) - 199):
            seen[t[s : s + 200]] = seen.get(t[s : s + 200], 0) + 1
    for r in repeated_passages.remove_repeated_passages(docs, crowd).collect():
        t, cut = texts[r.doc_id], set()
        for s in range(len(t) - 199):
            if seen[t[s : s + 200]] > 1:
                cut.update(range(s, s + 200))
        kept = bytes(b for i, b in enumerate(t) if i not in cut)
        spans = sum(1 for i in cut if i - 1 not in cut)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(t), len(cut), spans, hashlib.sha256(kept).hexdigest())


def test_source_mix(docs):
    got = source_mix.mix_sources(docs).collect()
    assert len(got) == docs.count()
    assert all(0 <= r.taken <= 2 * r.size and r.target <= 2 * r.source_size for r in got)
    assert abs(sum(r.taken for r in got) / sum(r.size for r in got) - 1.5) < 0.02


def test_small_sources_get_their_target_beside_large_ones(spark):
    """Few slots for many words stand for a corpus far larger than this one."""
    texts = [(i, "w " * 1000, "large") for i in range(2000)] + [(5000 + i, "w " * 60, "small") for i in range(100)] + [(9000, "w w w", "tiny")]
    made = spark.createDataFrame(texts, "doc_id long, text string, source string")
    got = source_mix.mix_sources(made, (1.0,), 1.0, 2.0, 400).groupBy("source_size")
    got = {r.source_size: r for r in got.agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()}
    assert got[3].taken == got[3].target == 6 and got[6000].target == 12000
    assert all(abs(r.taken / r.target - 1) < 0.01 for r in got.values())


def test_many_tiny_sources_need_few_slots(spark):
    made = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.col("id").cast("string").alias("source"))
    got = source_mix.mix_sources(made).agg(F.sum("taken"), F.max("slot"), F.count("*"), F.max("taken")).first()
    assert abs(got[0] / 9000 - 1.5) < 0.1 and got[1] < 2**14 and got[2] == 3000 and got[3] <= 6


def test_every_stretch_of_the_schedule_has_the_target_weights(spark):
    slots = {1: 700, 2: 200, 3: 99, 4: 1}
    rows = source_mix.schedule(spark.createDataFrame(list(slots.items()), "source_no long, slots long")).collect()
    order = [r.source_no for r in sorted(rows, key=lambda r: r.slot)]
    assert {n: order.count(n) for n in slots} == slots
    for begin in range(0, 900, 100):
        assert abs(order[begin : begin + 100].count(1) - 70) <= 4
    for n in slots:
        ranked = [r["rank"] for r in sorted(rows, key=lambda r: r.slot) if r.source_no == n]
        assert ranked == list(range(slots[n]))


def test_the_schedule_places_the_documents(spark):
    made = [(i, "w " * (i % 9), "ab"[i % 3 == 0]) for i in range(60)]
    got = source_mix.mix_sources(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()
    assert all((r.slot is None) == (r.taken == 0) for r in got)
    first = sorted(r.slot for r in got if r.taken)
    assert len(set(first)) > 40 and first[0] == 0


def test_fingerprints(spark, docs):
    got = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(docs).collect()}
    assert got[2] == got[3] != got[4]
    marked = fingerprints.fingerprint_documents(docs).select("doc_id", "fingerprint", F.col("text").alias("edited"), "n")
    near = marked.withColumn("other", F.when(F.col("doc_id") > 3, fingerprints.fingerprint(F.lit(words(1, 3000)))))
    near = {r.doc_id: r for r in fingerprints.compare_versions(near).collect()}
    assert all(r.near_edited == 1 and r.fingerprint == r.edited_fingerprint and r.n == 1 for r in near.values())
    assert near[6].near_other == 1 and near[7].near_other > 0.95 and near[8].near_other < 0.3 and near[0].near_other == 0
    f = lambda text: fingerprints.fingerprint(F.lit(text))
    equal = [fingerprints.as_text(f("a b\nc")) == fingerprints.as_text(f("c\na b")),
             fingerprints.as_text(fingerprints.add(f("a b"), f("c"))) == fingerprints.as_text(f("c\na b")),
             fingerprints.as_text(fingerprints.subtract(f("a b\nc"), f("c"))) == fingerprints.as_text(f("a b"))]
    assert all(spark.range(1).select(*(e.alias(str(i)) for i, e in enumerate(equal))).first())


def test_segmentations_decode_to_the_text(docs, rows):
    got = segmentation.decode_samples(segmentation.encode_samples(docs)).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    assert all(r.text == texts[r.doc_id] for r in got) and {r.doc_id for r in got} == set(texts)
    assert len({(r.doc_id, tuple(r.ids)) for r in got}) == len(got)


def test_segmentations_have_the_share_of_their_path():
    """Against all ways to spell a short word, listed one by one."""
    vocabulary = segmentation.load_vocabulary(segmentation.read_model())
    found = segmentation.sample_segmentations(["then"], np.array([7]), 1000, vocabulary)[0]
    weights = [vocabulary.weight[ids].sum() for ids, _, _ in found]
    assert len({tuple(ids) for ids, _, _ in found}) == len(found) > 8
    assert np.allclose([log_prob for _, log_prob, _ in found], weights - np.logaddexp.reduce(weights))


def test_segmentations_hash_each_key_once(monkeypatch):
    """Random numbers take one hash a piece; what depends on the row alone is not worked out again for each."""
    hashed, mix = [], segmentation.mix
    monkeypatch.setattr(segmentation, "mix", lambda h: hashed.append(np.size(h)) or mix(h))
    vocabulary = segmentation.load_vocabulary(segmentation.read_model())
    text = words(5, 2000)
    found = segmentation.sample_segmentations([text], np.array([7]), 2, vocabulary)[0]
    n_words, pieces = text.count(" ") + 1, sum(len(ids) for ids, _, _ in found)
    assert sum(hashed) <= len(text) + 1 + n_words + 2 * pieces + 100


def test_surrogates(spark):
    texts = ["Write to jo.doe7@mail.example.com or Maria Jonas, +1 (555) 555-1234.", "JO.DOE7@mail.example.com 10.1.2.3", None, "nothing"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(made, "secret").collect()}
    assert [got[i].n_replaced for i in range(4)] == [3, 2, 0, 0] and got[2].text == "" and got[3].text == "nothing"
    first, second = got[0].text.split()[2], got[1].text.split()[0]
    assert first != "jo.doe7@mail.example.com" and first.lower() == second.lower() and second[:2].isupper()
    assert not any(x in got[0].text for x in ("doe7", "Maria", "Jonas", "1234")) and "10.1.2.3" not in got[1].text


def test_surrogates_for_domestic_numbers_and_names_in_context(spark):
    """Made-up persons and numbers."""
    texts = ["Call 212-555-0187 or 020 7946 0958.", "Dear Mr. Okonkwo, Dr Wu Chen is in.", "Hi Thandiwe, fine.\nBest regards,\nBjörn Åkesson",
             "Dear Sir, on 01.02.2024 12:30 we sold 1 200 300 units of 3.14159."]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(made, "secret").collect()}
    assert [got[i].n_replaced for i in range(4)] == [2, 2, 2, 0] and got[3].text == texts[3]
    assert not any(x in got[i].text for i in range(3) for x in ("0187", "7946", "Okonkwo", "Chen", "Thandiwe", "Åkesson"))
    assert got[1].text.startswith("Dear Mr. ") and ", Dr " in got[1].text


def test_surrogates_leave_clean_text_alone(spark):
    texts = ["See https://example.org/how-to-install-python-3-on-ubuntu and load_training_batch_v2.", "2018-2019 2020-2021, 2024-01-02 2024-01-03",
             "Dear Valued Customer, Hello Kitty is a brand.", "Order 4111111111111112 of New York", "The New York Times met its goal."]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(made, "secret").collect()}
    assert [got[i].text for i in range(5)] == texts and not any(r.n_replaced for r in got.values())


def test_surrogates_follow_persons(spark):
    """Made-up persons, a made-up key and a card number that is reserved for tests."""
    texts = ["Maria Jonas came. Dr. Jonas spoke, and Maria's talk was good.", "MARIA JONAS", "Priya Raman met Kwame Mensah. Priya left.",
             "Card 4111 1111 1111 1111, key sk-9f8e7d6c5b4a39281706f5e4."]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(made, "secret").collect()}
    first, last = got[0].text.split()[:2]
    assert first in surrogates.FIRST_NAMES[0].split() and first != "Maria" and last != "Jonas"
    assert got[0].text == f"{first} {last} came. Dr. {last} spoke, and {first}'s talk was good." and got[0].n_replaced == 3
    assert got[1].text == f"{first} {last}".upper()
    met = got[2].text.replace(".", "").split()
    assert met[0] == met[5] and not set(met) & {"Priya", "Raman", "Kwame", "Mensah"} and met[2] == "met"
    card = got[3].text[5:24]
    digits = [int(d) for d in card.replace(" ", "")][::-1]
    assert card != "4111 1111 1111 1111" and card[4] == card[9] == " "
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0 and "9f8e" not in got[3].text


def test_surrogates_of_many_values_stay_distinct(spark):
    """Short made-up surnames soon want the same surrogate."""
    names = [f"Anna {a}{b}" for a in "ABCDEFGH" for b in "abcdefghij"]
    made = spark.createDataFrame(list(enumerate(names)), "doc_id long, text string")
    got = [r.text for r in surrogates.replace_personal_data(made.union(made), "secret").collect()]
    assert len(got) == 2 * len(names) and len(set(got)) == len(names) and not set(got) & set(names)


def test_learned_scores(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(300):
        bad, junk = i % 3 == 0, i % 4 == 0
        text = words(i + 100, 60).split()
        if bad:
            text[rng.randrange(60)] = rng.choice(["zonkish", "zonkisch", "zonkish"])  # an invented slur, at times misspelled
        rows.append((i, " ".join(w + "%%%" if junk else w for w in text), f"s{i % 5}", "en", "x", 1, "k"))
        labels.append((i, int(not junk), int(bad)))
    made = spark.createDataFrame([*rows, (900, None, None, None, None, None, None), (901, "", "s", "en", "", 0, "")], SCHEMA)
    known = spark.createDataFrame(labels[:200] + [(None, 1, 1), (5000, None, None)], "doc_id long, quality int, toxic int")
    toxic = {r.doc_id: r.score for r in toxicity.score_toxicity(made, known).collect()}
    good = {r.doc_id: r.keep for r in quality.score_quality(made, known).collect()}
    held_out = range(200, 300)
    assert sum((toxic[i] >= 0.5) == (i % 3 == 0) for i in held_out) >= 97
    assert sum(good[i] == (i % 4 != 0) for i in held_out) >= 97
    assert len(toxic) == len(good) == 302


def test_automaton_finds_terms_with_one_edit():
    import numpy as np

    table, found, letters = toxicity.compile_automaton(["scum", "idiot"])
    hit = lambda w: toxicity.find_terms(np.array([ord(c) for c in w], np.uint32), table, found, letters)[1].tolist()
    assert hit("idiot") == hit("idiots") == [4] and hit("scum") == [3]
    assert all(hit(w) == [2] for w in ("id*ot", "idi@t", "i-diot")) and not any(hit(w) for w in ("id**t", "id ot", "i*i*t", "sc*m"))
    assert hit("l'idiot") == [4]
    assert all(hit(w) for w in ("idot", "idjot", "iddiot", "ixdiot")) and not any(hit(w) for w in ("scam", "iot", "idea"))
    assert toxicity.is_quoted('he said "idiot" to me', 9) and not toxicity.is_quoted("you idiot, leave", 4)


def test_automaton_equals_plain_edit_distance():
    import numpy as np

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(8)
    word = lambda shortest, longest: "".join(rng.choices("abc", k=rng.randint(shortest, longest)))
    terms = sorted({word(5, 7) for _ in range(12)} | {"cab ", "ba "})
    table = toxicity.compile_automaton(terms)
    for w in (word(2, 9) for _ in range(3000)):
        least = [min(edits(t, w[:k]) for k in range(len(w) + 1)) if t[-1] != " " else 2 * (t[:-1] != w) for t in terms]
        got = toxicity.find_terms(np.array([ord(c) for c in w], np.uint32), *table)[1].tolist()
        exact, near = ([i for i, n in enumerate(least) if n == k] for k in (0, 1))
        assert got == ([1 + len(terms) + max(exact)] if exact else [1 + max(near)] if near else [])


@pytest.mark.parametrize("slur", ["zog", "坏蛋", "ควายโง่"])
def test_short_terms_and_scripts_without_spaces(spark, slur):
    """The three-letter slur is invented."""
    rng = random.Random(9)
    plain = lambda: "".join(rng.choices("天地人大小山水火木金", k=20)) if slur[0] != "z" else words(rng.random(), 20) + " zogging"
    glue = " " if slur[0] == "z" else ""
    made = [(i, plain() + (f"{glue}{slur}{glue}" if i % 2 else glue) + plain(), i % 2) for i in range(200)]
    made = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(made.drop("toxic"), made.where("doc_id < 120").select("doc_id", "toxic")).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 2 == 1) for r in got)


def test_lexicon_keeps_all_telling_terms(spark):
    """200 invented slurs, each in 15 of 3000 toxic documents."""
    slurs = ["".join(random.Random(i).choices("klmnopqrstuvwxyz", k=7)) for i in range(200)]
    rows = [(int(i < 3000), f"{words(i, 12)} {slurs[i % 200] if i < 3000 else ''} unique{i:05d}x") for i in range(6000)]
    terms = toxicity.learn_lexicon(spark.createDataFrame(rows, "toxic int, text string"))
    assert all(any(s.startswith(t) for t in terms) for s in slurs) and len(terms) < 220
    import numpy as np

    found = toxicity.find_all_terms(np.array([ord(c) for c in " ".join(terms)], np.uint32), toxicity.compile_automata(terms))[1]
    assert found.tolist() == [1 + len(terms) + i for i in range(len(terms))]


def test_page_text(spark):
    page = (
        '<html><head><title>t</title></head><body><nav>menu</nav><div class="cookie-notice">We use cookies</div><div class="post-{0}">'
        '<h1>Title &amp; more</h1><div class=text><p>First <b>bold</b>   text of some length.<p>Second 1 &lt; 2<form>x</form></div></div>'
        '<div id="comments"><p>A reader says a lot here, really a lot, longer than the article itself.</div><footer>f</footer>'
    )
    rows = [(i, f"https://a.example/{i}", page.replace("{0}", str(i))) for i in range(3)] + [(7, None, None), (8, "x", "plain <text")]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == got[2] == "Title & more\nFirst bold text of some length.\nSecond 1 < 2"
    assert got[7] == "" and got[8] == "plain <text"


@pytest.mark.parametrize("wrapper", ['form id="aspnetForm"', 'div class="content no-sidebar"', 'div class="has-sidebar"', 'div class="sidebar-right"'])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_page_text_inside_wrappers(wrapper, inner):
    page = page_text.parse_page(
        f'<body><{wrapper}><nav><a href="/">Home</a></nav><{inner}><p>The first paragraph.</p><p>The second one.</p></{inner}>'
        f'<div class="sidebar"><p>Aside.</p></div><div class="comments"><p>{"A reader says a lot. " * 9}</p></div></{wrapper.split()[0]}>'
        '<footer><p>Imprint</p></footer></body>'
    )
    assert page_text.extract_text(page, None) == "The first paragraph.\nThe second one."


@pytest.mark.parametrize("page", [
    '<body class="single comments-open">{}', '<body><article class="post comments-open">{}</article>', '<div class="ad-free">{}</div>',
    '<div class="content comment-count-3">{}</div>', '<main class="comment-free">{}</main><div class="comment-list"><p>A reader.</p></div>',
    '<article>{}</article><article class="comment"><p>A reader says a lot more than the article does.</p></article>',
])
def test_page_text_survives_class_names(page):
    parts = '<h2 class="share-price">Price</h2><p class="widget-x">One.</p><div class="search-results">Two.</div>'
    article = f'{parts if "<article>" in page else "<p>One.</p>"}<p>It grows by <math><mi>a</mi><mo>+</mo><mn>1</mn></math> a day.</p>'
    expected = ["Price", "One.", "Two."] if "<article>" in page else ["One."]
    text = page_text.extract_text(page_text.parse_page(page.format(article)), None)
    assert text.split("\n") == [*expected, "It grows by a+1 a day."]


def test_page_text_of_broken_markup():
    """Deep nesting and open tags take time in proportion to their number."""
    page = page_text.parse_page("<div><p>text <b>" * 20_000 + "<a " * 20_000)
    assert page_text.extract_text(page, None).count("text") == 20_000


def test_page_text_in_containers_side_by_side():
    intro, body = "An introduction. " * 30, "The rest of it. " * 40
    page = page_text.parse_page(
        f'<body><div class="page"><ul><li><a href="/">Home</a></li></ul><h1>Title</h1><div class="intro"><p>{intro}</p></div><h2>Part</h2>'
        f'<div class="body"><p>{body}</p></div><div class="sidebar"><p>Aside.</p></div><div class="tools"><a href="/p">Print</a></div></div></body>'
    )
    assert page_text.extract_text(page, None).split("\n") == ["Title", intro.strip(), "Part", body.strip()]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        content_sort.find_exact_duplicates(none), near_duplicates.find_near_duplicates(none), source_mix.mix_sources(none),
        repeated_passages.remove_repeated_passages(none), fingerprints.fingerprint_documents(none), segmentation.encode_samples(none),
        surrogates.replace_personal_data(none, "k"), toxicity.score_toxicity(none, labels), quality.score_quality(none, labels),
        page_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
