"""The training-data operators on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import glob
import hashlib
import os
import random
import re
import tempfile
import time

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from feedrecon.llm import common, decontamination, extraction, fingerprints, language, near_duplicates, packing, quality, repeated_text, warc
from feedrecon.llm.components import components

DOCS = "doc_id long, text string"
BASE = " ".join(f"word{i}" for i in range(80))
# Empty, null, repeated, near-copied, one-word, periodic and long texts; all made up.
ODD = [
    (1, None), (2, ""), (3, BASE), (4, BASE), (5, BASE.replace("word40", "other")), (6, "one"), (7, "é" * 300),
    (8, "ab " * 200), (9, " \t\n "), (10, " ".join(f"x{i}" for i in range(9000))), (11, "start " + BASE[:250] + " end"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


def test_near_duplicates_match_a_direct_comparison(odd):
    sets = {}
    for i, text in ODD:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group(odd, 4, 85).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_repeats_match_a_direct_search(odd):
    seen, want = set(), {}
    for i, text in ODD:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 99):
            gone[k : k + 100] |= data[k : k + 100] in seen
            seen.add(data[k : k + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        want[i] = (len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in repeated_text.remove_repeats(odd).collect()} == want


def test_suffix_ranks_are_those_of_sorted_runs():
    data = np.frombuffer(b"abracadabra, abracadabra; " * 3 + bytes(range(200, 256)), np.uint8)
    for length in (1, 6, 7, 8, 20, 29):
        runs = [data[i : i + length].tobytes() for i in range(len(data) - length + 1)]
        order = {run: i for i, run in enumerate(sorted(set(runs)))}
        assert repeated_text.run_ranks(data, length).tolist() == [order[run] for run in runs]
    assert len(repeated_text.run_ranks(data[:5], 6)) == 0


@pytest.mark.parametrize("group_bytes", [0, 2000, repeated_text.GROUP_BYTES])
def test_passages_between_other_words_are_removed_as_by_direct_search(spark, monkeypatch, group_bytes):
    """Made-up texts that share passages with different neighbours, so that triggers have many phrases; also split groups."""
    monkeypatch.setattr(repeated_text, "GROUP_BYTES", group_bytes)
    chance = random.Random(3)
    passages = ["".join(chance.choices("abcd ", k=chance.randrange(60, 400))) for _ in range(6)] + ["xy" * 90]
    texts = [" ".join(x for _ in range(4) for x in (chance.choice(passages), "".join(chance.choices("efgh", k=9)))) for _ in range(80)]
    rows = list(enumerate(texts))
    chance.shuffle(rows)
    want, seen = {}, set()
    for i, text in enumerate(texts):
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 99):
            gone[k : k + 100] |= text[k : k + 100] in seen
            seen.add(text[k : k + 100])
        want[i] = "".join(c for c, g in zip(text, gone) if not g)
    assert {r.doc_id: r.text for r in repeated_text.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()} == want


def test_stages_pass_on_columns_named_like_their_own(spark):
    """The first and third stage, with made-up columns that the operators have themselves."""
    rows = [(i, f"A made-up text number {i} in plain words", "en", len(BASE), i, "x", [i]) for i in range(1, 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, score long, n_removed string, `Lang_Pred` array<int>")
    for stage in (corpus_pipeline.identify_languages, corpus_pipeline.remove_repeated_passages):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and {(r[0], *r[4:6], *r[6]) for r in kept.collect()} == {(i, i, "x", i) for i in range(1, 12)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_packing_places_every_piece_once_without_gaps(spark):
    lengths = [4096, 4000, 96, 3000, 1000, 90, 6, 2048, 2048, 1, 1, 1] * 5
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = sorted(packing.pack(pieces).collect(), key=lambda r: (r.sequence_id, r.offset))
    assert sorted(r.length for r in rows) == sorted(lengths)
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096 and len(ends) == -(-sum(lengths) // 4096)


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 80
    pages = [(1, "http://www.a.org/x y", long), (2, None, long), (3, "http://b.org", None), (4, "http://[bad", "short"), (5, "http://a.org/x", "short")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archives"))
    found = {r.page_id: r for r in warc.capture_histories(warc.read_archives(spark, str(tmp_path / "archives"))).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)
    }
    for i, _, html in pages:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href="/">Menu</a></nav>
      <div class="cookie-notice">We use cookies</div><script>var a = "</p><p>no";</script>
      <article><h1>Head &amp; line</h1><p title="a > b">One <b>two<br>three<p>Four<div class="ad">Buy</div>
      <section id="comments"><p>First!</p></section></article><aside>More</aside><footer>&copy; us</footer>"""
    assert extraction.main_text(page) == "Head & line\n\nOne two three\n\nFour"
    assert extraction.main_text(None) == extraction.main_text("<p") == ""
    pages = [f"<body><div>Site name</div><p>Story {i} of the day</p></body>" for i in range(4)]
    template = frozenset(extraction.template_texts(pages))
    assert extraction.main_text(pages[0], template) == "Story 0 of the day"


def test_articles_survive_containers_that_merely_surround_them():
    story = "<h1>Head</h1><p>A story of some length</p>"
    for around in ('<div class="layout has-sidebar">', '<div id="no-comments">', '<div class="page-sidebar">', '<form action="/">'):
        end = "</form>" if "form" in around else "</div>"
        for body in (f"<article>{story}</article>", f"<main>{story}</main>", f"<div>{story}</div>"):
            page = f'<body>{around}{body}<div class="related-posts"><p>Other</p></div>{end}<footer>End</footer></body>'
            assert extraction.main_text(page) == "Head\n\nA story of some length", page


def test_the_wrapper_decides_on_pages_with_articles_too(spark):
    notice, site = "<div><p>Read our new terms</p><p>They apply from May</p></div>", "http://{}.example/{}"
    cards = "".join(f'<article><a href="/{k}">Teaser {k}</a> in short</article>' for k in range(9))
    pages = []
    for i in range(8):
        story = f"<p>Story {i} tells of the day and what became of it in the end</p><p><a href='/'>Source number {i}</a></p>"
        pages += [(i, site.format("a", i), f"<body><article>{story}{notice}</article></body>"), (10 + i, site.format("b", i), f"<body><div>{story}</div>{cards}</body>")]
    pages += [(20 + i, site.format("c", i), "<body><article><p>One text at many addresses</p></article></body>") for i in range(5)]
    found = {r.page_id: r.text for r in extraction.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    want = {k + i: f"Story {i} tells of the day and what became of it in the end\n\nSource number {i}" for i in range(8) for k in (0, 10)}
    assert found == {**want, **{20 + i: "One text at many addresses" for i in range(5)}}


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    item = " ".join(f"term{i}" for i in range(30))
    changed = item.replace("term7 ", "else ").replace("term20 ", "")
    docs = [(1, f"{BASE} {item} {BASE}"), (2, f"{BASE} {changed}"), (3, BASE), (4, None), (5, " ".join(reversed(item.split())))]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.leaks(spark.createDataFrame(docs, DOCS), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}


def test_long_benchmark_items_are_found(spark):
    rng = np.random.default_rng(5)
    items = {n: [f"w{k}" for k in rng.integers(0, 5000, n)] for n in (45, 100, 130, 200, 350, 500)}
    docs = [(i, " ".join(f"w{k}" for k in rng.integers(0, 5000, 1000))) for i in range(5000, 5040)]  # make words differ in rarity
    for n, words in items.items():
        changed = [f"other{k}" if k % 4 == 1 else w for k, w in enumerate(words)]
        docs += [(n, f"{BASE} {' '.join(words)} {BASE}"), (1000 + n, f"{BASE} {' '.join(changed)} {BASE}"), (2000 + n, f"{BASE} {' '.join(words[: n // 2])} {BASE}")]
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = decontamination.leaks(spark.createDataFrame(docs, DOCS), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted((k + n, n) for k in (0, 1000) for n in items)


def test_models_handle_odd_texts_and_missing_labels(spark, odd):
    codes = language.fit(spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), ("x", None)], "text string, lang string"))
    texts = spark.createDataFrame([(1, "the dog"), (2, "die katze"), (3, None), (4, "12 !?")], DOCS)
    assert [r.lang_pred for r in language.identify(texts, codes).orderBy("doc_id").collect()] == ["en", "de", "und", "und"]
    assert quality.fit(spark.createDataFrame([], "text string, label int")) == 0.5
    labelled = spark.createDataFrame([(t, i % 2) for i, (_, t) in enumerate(ODD)] + [("a", None)], "text string, label int")
    scores = [r.score for r in quality.score(odd, quality.fit(labelled)).collect()]
    assert len(scores) == len(ODD) and all(0 <= x <= 1 for x in scores)


def test_documents_without_any_language_label_are_kept(spark):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(1, "the dog", None, "a", 7), (2, None, None, "a", 0), (3, "12 !?", None, "b", 5), (4, "été", None, "b", 3)], columns)
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert kept.columns == docs.columns and {(r.doc_id, r.text, r.lang) for r in kept.collect()} == {(1, "the dog", None), (4, "été", None)}


def test_equal_texts_have_equal_fingerprints(odd):
    printed = fingerprints.fingerprint(odd, {"text": "f"}, fingerprints.lexicon(odd))
    found = {r.doc_id: r.f for r in printed.collect()}
    assert found[3] == found[4] != found[10] and found[1] == found[2]


def test_lexicon_holds_exactly_the_terms_within_the_band(spark):
    """Rare terms are ruled out by shared hash slots; no term of the band may be lost with them. The texts are made up."""
    chance = random.Random(4)
    texts = [" ".join(f"t{int(chance.paretovariate(0.6))}" for _ in range(40)) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], DOCS)
    found = fingerprints.lexicon(docs, 0.02, 0.3)
    words = {w for t in texts for w in t.split()}
    inside = {w for w in words if 0.02 * 402 <= sum(w in t.split() for t in texts) <= 0.3 * 402}
    hashes = common.word_hashes(*common.buffer(pa.array([" ".join(sorted(inside))]))).hashes
    assert len(inside) > 10 and found.tolist() == sorted(hashes.tolist())


def test_a_large_group_of_near_copies_comes_together_as_by_direct_comparison(spark):
    """Edited copies, some linked only with the middle of their group, and texts that merely share a passage; made up."""
    chance = random.Random(9)
    texts = []
    for i in range(240):
        words = [f"w{k}" for k in range(120)]
        for k in chance.sample(range(120), chance.choice((0, 1, 2, 3, 4, 6))):
            words[k] = f"edit{i}x{k}"
        texts.append(" ".join(words))
    texts += [" ".join([f"own{i}x{k}" for k in range(30)] + [f"w{k}" for k in range(60)]) for i in range(60)]
    sets = [{tuple(w[k : k + 4]) for k in range(len(w) - 3)} for w in (t.split() for t in texts)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: r.component_id for r in near_duplicates.group(spark.createDataFrame([*enumerate(texts)], DOCS), 4, 85).collect()}
    assert found == dict(enumerate(group)) and 60 < len(set(group)) < 240


def test_only_documents_that_may_link_are_compared(spark):
    """Of 100 documents that share an n-gram, those with too little left from it on are no candidates."""
    rows = [(7, i, 100, 99 if i < 3 else 90, i) for i in range(100)]
    apart = spark.createDataFrame(rows, "token long, doc_id long, n long, left long, component long")
    assert {tuple(r) for r in near_duplicates._candidates(apart, 85).collect()} == {(1, 0), (2, 0), (2, 1)}


def test_stored_tables_leave_no_shuffled_data_behind(spark):
    folder = spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())

    def shuffled():
        return set(glob.glob(f"{folder}/blockmgr-*/*/shuffle_*.data"))

    before = shuffled()
    found = common.stored(spark.range(1000).repartition(7, "id"), "test")
    until = time.monotonic() + 20  # files are deleted in the background
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before and found.count() == 1000


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicates.group(none).count() == repeated_text.remove_repeats(none).count() == 0


def test_token_ids_are_those_of_whole_texts():
    """Words encoded once each and forgotten in between give what the tokenizer gives; the texts are made up."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    chance = random.Random(2)
    words = ["Hus", "don't", "a,b", "é", "x\x1cy", "tab\tbed", "<|startoftext|>", "a<|startoftext|>b", "<|", "", "\n", *(f"n{i}" for i in range(40))]
    texts = [" ".join(chance.choices(words, k=30)) for _ in range(60)] + [None, "", " "]
    encode = packing.WordTokens(path, kept=20)
    found = [ids for i in range(0, len(texts), 5) for ids in encode(texts[i : i + 5])]
    whole = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [x.ids for x in whole]


def test_a_word_is_encoded_once_whatever_ends_its_sentence(monkeypatch):
    encode = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    asked, plain = [], encode._encode
    monkeypatch.setattr(encode, "_encode", lambda words: asked.extend(words) or plain(words))
    texts = ["hus hus, hus. hus!? hus", "hus' it's… it's…, a<|endoftext|> x\x01 \x01, 1. é\u0301."]  # made up for the test
    found = encode(texts[:1]) + encode(texts[1:])
    assert asked.count("hus") == 1 and not {"hus,", "hus.", "hus!?", "hus'"} & set(asked)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [encode.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_word_is_encoded_once_whatever_its_capitals(monkeypatch):
    encode = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    asked, plain = [], encode._encode
    monkeypatch.setattr(encode, "_encode", lambda words: asked.extend(words) or plain(words))
    # Made up for the test: accents that only small letters join, special tokens in capitals, and letters at the edges of texts.
    texts = ["Hus HUS hus", "(Hus) hus-Hus\tДом, ΟΔΟΣ.", "J\u030c E\u0301 T\u0308, İ, İ", "a", ".b's, DON'T", "É", "<|STARTOFTEXT|>", "A<|endoftext|>B"]
    found = encode(texts[:1]) + encode(texts[1:6]) + encode(texts[6:])
    assert asked.count("hus") == 1 and not {"Hus", "HUS", "Дом,"} & set(asked)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [encode.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_of_letters_need_no_marks():
    """Also beside a word that lower-casing splits in two."""

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encode = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    asked, plain, encode.tokenizer = [], encode.tokenizer, Recorder()
    texts = ["hus Gate überfahrenen", "İstanbul veien hus"]
    found = encode(texts[:1])
    assert asked and not any(packing.MARK in text for text in asked)
    found += encode(texts[1:])
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_classifiers_learn_from_a_bounded_sample(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "'x' text")
    labels = docs.selectExpr("doc_id", "if(doc_id % 10 = 0, null, int(doc_id % 2)) label")
    assert common.labelled(docs, labels).count() == 3600
    assert 900 < common.labelled(docs, labels, most=1000).count() < 1100


def test_headings_and_paragraphs_that_articles_share_are_kept(spark):
    """A site's notice in a container of its own goes; a common heading and edited copies of one text stay whole."""
    page = "<html><body><article><h1>Title {0}</h1><h2>Background</h2><p>{1}</p><p>Own words {0}</p><div>Read this on our app</div></article></body></html>"
    shared = "The same paragraph stands in four edited copies."
    rows = [(i, f"https://made-up.example/{i}", page.format(i, shared if i < 4 else f"Paragraph {i}")) for i in range(7)]
    found = {r.page_id: r.text for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\n\nBackground\n\n{shared if i < 4 else f'Paragraph {i}'}\n\nOwn words {i}" for i in range(7)}
    assert len(extraction.template_texts([html for *_, html in rows])) == 1
