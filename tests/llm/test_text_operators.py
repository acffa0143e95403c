"""Text operators against plain versions of themselves, on small invented texts with odd rows among them."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockyard.llm import exact_duplicates, languages, near_duplicates, packing, page_text, quality_rules, quality_votes, token_files

DOCS = "doc_id long, text string, lang string, source string, kept string, size int, id long"
WORD = r"[^\x20\x09-\x0D]+"


def _texts() -> list[str | None]:
    """Invented texts: near copies that differ by a few words, short and odd ones, and one very long one."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghilmnoprstuv", k=rng.randint(2, 8))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "two  words", "Two\nwords", "a b c d e", "a b c d e", "é\x1cß <|endoftext|> 12", "x " * 30]
    for size in (12, 25, 60, 200, 900):
        base = rng.choices(words, k=size)
        for changes in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(copy))
    passage = " ".join(rng.choices(words, k=30))
    texts += [passage + " " + " ".join(rng.choices(words, k=k)) for k in range(1, 60)]  # all share most or half of one passage
    return [*texts, "\n".join([passage, passage, " ".join(rng.choices(words, k=30000))])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", None, "de")[i % 3], ("a", None, "b.org")[i % 3], "x", 1, 7) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_equal_all_pairs(docs, empty, monkeypatch):
    monkeypatch.setattr(near_duplicates, "COLD_GROUP", 6)  # so that the shared passage makes crowded groups
    sets = {}
    for r in docs.collect():
        words = re.findall(WORD, (r["text"] or "").lower())
        sets[r["doc_id"]] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        before = dict(component)
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
        if before == component:
            break
    found = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (component[i], len(s)) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    """One id with two different texts, and rows without id, keep the links of each text."""
    words = [f"w{k}" for k in range(60)]
    text = lambda *changed: " ".join("x" if k in changed else w for k, w in enumerate(words))
    other = " ".join(reversed(words))
    rows = [(7, text()), (7, other), (3, text(2)), (5, other + " y"), (None, text(59)), (None, "quite another text of more than five words"), (None, None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 0), (0, 3), (3, 3), (5, 5), (7, 3), (7, 5)]


def test_segment_keys_meet_for_every_linked_pair():
    rng = np.random.default_rng(5)
    for size in [*range(1, 40), 77, 300, 1000]:
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        for drop, add in ((size // 4, 0), (0, size // 3), (size // 7, size // 7)):
            b = np.unique(np.concatenate([a[drop:], rng.integers(0, 2**63, add).astype(np.uint64)]))
            shared = len(np.intersect1d(a, b))
            if 4 * shared < 3 * (len(a) + len(b) - shared):
                continue
            keys = [set(np.concatenate([near_duplicates.segment_keys(s, k) for k in near_duplicates.bands(len(s))]).tolist()) for s in (a, b)]
            assert keys[0] & keys[1], (size, drop, add)


def test_exact_duplicates(docs, empty):
    bare = {r["doc_id"]: (re.sub(r"[\x20\x09-\x0D]", "", r["text"] or ""), len(r["text"] or "")) for r in docs.collect()}
    for r in exact_duplicates.exact_duplicates(docs.drop("kept")).collect():
        group = [(-n, i) for i, (t, n) in bare.items() if t == bare[r["doc_id"]][0]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (min(group)[1], len(group), r["doc_id"] == min(group)[1])
    left = exact_duplicates.drop_exact_duplicates(docs.union(docs))
    assert left.columns == docs.columns and left.count() == len({t for t, _ in bare.values()})
    assert exact_duplicates.exact_duplicates(empty).count() == 0 == exact_duplicates.drop_exact_duplicates(empty).count()


def test_quality_rules_count_like_a_plain_version(docs, empty):
    found = {r["doc_id"]: r for r in quality_rules.quality_rules(docs).collect()}
    for d in docs.collect():
        text, r = d["text"] or "", found[d["doc_id"]]
        words = re.findall(WORD, text)
        seen = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {p for k in range(len(words) - 4) if seen[tuple(words[k : k + 5])] > 1 for p in range(k, k + 5)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert quality_rules.quality_rules(empty).count() == 0


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(token_files.default_tokenizer())
    token_files.write_token_files(docs, str(tmp_path / "a"))
    found = {r["doc_id"]: r for r in token_files.token_files_digest(spark, str(tmp_path / "a")).collect()}
    start = 0
    for d in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids = np.array([*encoder.encode(d["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(found[d["doc_id"]][c] for c in ("start", "n_tokens", "ids_crc32")) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.count_token(spark, str(tmp_path / "a"), 1).agg(F.sum("n")).first()[0] >= len(found)
    token_files.write_token_files(empty, str(tmp_path / "b"))
    assert token_files.token_files_digest(spark, str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("n", [1, 7, 4096, 10001])
def test_wavelet_matrix_reads_counts_and_finds(n):
    ids = np.random.default_rng(n).integers(0, 50, n).astype(np.uint16)
    matrix = token_files.WaveletMatrix(n, *token_files.WaveletMatrix.build(ids))
    assert (matrix.decode() == ids).all() and [matrix.access(k) for k in range(0, n, 97)] == ids[::97].tolist()
    for value in (0, 7, 49, 9999):
        assert matrix.count(value) == (ids == value).sum() and (matrix.locate(value) == np.flatnonzero(ids == value)).all()


def test_packing_is_gapless_and_tight(docs, empty):
    rows = packing.pack_documents(docs, capacity=256).collect()
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256 and len(ends) <= 1.05 * sum(r["length"] for r in rows) / 256 + 1
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in docs.collect()}
    assert packing.pack_documents(empty).count() == 0


def test_page_text_by_wrappers(spark, empty):
    # Pages made up for this test; each has one article among parts that are not.
    shell = '<html><body class="x"><header>Top</header><div class="menu">Home</div>{}<div id="comments"><p>Nice!</p></div><form>Mail</form><footer>End</footer></body></html>'
    named = shell.format("<article><h1>Title {0}</h1><p>A &amp; <b>b</b>old\n\n {0}<p>Next<script>x</script></article>")
    plain = shell.format("<div class='post'><p>Long story number {0} of this host</p><p>goes on and on</p></div>")
    rows = [(i, f"http://h{i % 2}.example.org/{i}", (named if i % 2 else plain).format(i)) for i in range(8)] + [(90, None, None), (91, "http://h1.example.org", ""), (92, "x", "no tags")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_page_text(pages).collect()}
    expected = {i: f"Title {i} A & bold {i} Next" if i % 2 else f"Long story number {i} of this host goes on and on" for i in range(8)}
    assert found == expected | {90: "", 91: "", 92: "no tags"}
    assert page_text.extract_page_text(pages.limit(0)).count() == 0


def _article(*pages: str) -> list[str]:
    """Texts of pages of one host."""
    wrapper = page_text.page_items(pages[0])
    for page in pages[1:]:
        wrapper = page_text.align(wrapper, page_text.page_items(page))
    return [page_text.page_text(page, page_text.article_paths(wrapper)) for page in pages]


@pytest.mark.parametrize("around", ['<body class="has-sidebar">{}</body>', '<body><div id="header-and-content"><nav>Home</nav>{}</div></body>', "<body><form action='/'><div class='search'>Find</div>{}</form></body>"])
def test_page_text_inside_marked_containers(around):
    # Pages made up for this test.
    pages = ["<html>" + around.format(f"<div class='story'><p>Story {k} is told here at some length.</p><p>It ends {k} times.</p></div>") + "</html>" for k in range(3)]
    assert _article(*pages) == [f"Story {k} is told here at some length. It ends {k} times." for k in range(3)]


def test_page_text_keeps_every_part_of_the_article():
    # Pages made up for this test.
    cards = "<html><body><main><p>Story {0} is long and is told in the main element, not in a card.</p></main><article class='card'>Teaser {0}</article></body></html>"
    parts = "<html><body><div class='lead'>Lead {0}</div><div class='story'><p>Story {0} is much longer than its lead and its end together.</p></div><div class='last'>End {0}</div><div class='legal'>All rights kept</div></body></html>"
    assert _article(*(cards.format(k) for k in range(3))) == [f"Story {k} is long and is told in the main element, not in a card." for k in range(3)]
    assert _article(*(parts.format(k) for k in range(3))) == [f"Lead {k} Story {k} is much longer than its lead and its end together. End {k}" for k in range(3)]


def test_languages_of_short_texts_follow_their_host(spark):
    # Made up for this test: two languages with letters of their own, and hosts that speak one each.
    rng = random.Random(1)
    say = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    rows = [(i, say("abcde" if i % 2 else "vwxyz", 40), "en" if i % 2 else "de", f"https://{'a' if i % 2 else 'b'}.example.org/{i}") for i in range(200)]
    rows += [(1000, "mnm", None, "https://a.example.org/"), (1001, "mnm", None, "https://b.example.org/"), (1002, say("abcde", 30), "de", "https://b.example.org/")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r["doc_id"]: r["language"] for r in languages.identify_languages(docs).collect()}
    assert found[1002] == "en" and all(found[i] == ("en" if i % 2 else "de") for i in range(200))


def test_languages_know_every_declared_language(spark):
    # Made up for this test: 104 languages, each with letters of its own, and one declared in several ways.
    say = lambda k, n: " ".join(chr(0x4E00 + 5 * k + j % 5) * 2 + chr(0x4E00 + 5 * k + j % 3) for j in range(n))
    codes = [f"q{a}{b}" for a in "abcd" for b in "abcdefghijklmnopqrstuvwxyz"]
    rows = [(2 * k + j, say(k, 30 + j), code, "a") for k, code in enumerate(codes) for j in range(2)]
    rows += [(1000 + j, say(200, 30 + j), spelling, "a") for j, spelling in enumerate(("en", "en_US", "English", "EN-gb", "eng"))]
    found = {r["doc_id"]: r["language"] for r in languages.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert found == {i: "en" if i >= 1000 else lang for i, _, lang, _ in rows}


def test_votes_agree_with_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = quality_votes.quality_votes_query(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    assert scored.where("predicted = quality").count() >= 0.95 * scored.count()
