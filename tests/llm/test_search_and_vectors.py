"""Lexical search, spot signatures and whitening against plain versions, on small invented rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from stockyard.llm import lexical_search, spot_signatures, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score long, term string"


def _docs():
    """Invented texts with skewed words, repeats, empty and null ones, and many equal scores."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgilmnoprstuv", k=rng.randint(1, 8))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, weights=range(150, 0, -1), k=rng.randint(1, 120))) for _ in range(300)]
    texts += [texts[3]] * 30 + [None, "", " \n", "É été_été, 12-A", "a" * 50000, texts[5] + " " + texts[6] * 40]
    return [(3 * k, t, 1, "x") for k, t in enumerate(texts)], words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_docs()[0], DOCS).repartition(7)


def _terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def test_ranked_search_equals_scores_of_all_documents(spark, docs):
    rows, words = _docs()
    asked = [(1, " ".join(words[:70])), (2, "ÉTÉ a-12 Été"), (3, None), (4, "unheard"), (5, words[140]), (5, words[0].upper()), (None, words[9]), (6, " ".join(words[40:44]))]
    counts = {i: Counter(_terms(t)) for i, t, *_ in rows}
    n, length, held = sum(map(bool, counts.values())), sum(c.total() for c in counts.values()), Counter(t for c in counts.values() for t in c)
    want = set()
    for item in {i for i, _ in asked}:
        terms = {t for i, text in asked if i == item for t in _terms(text) if t in held}
        scores = []
        for doc, c in counts.items():
            m = 10 + 90 * c.total() * n // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t]), doc))
        want |= {(item, k + 1, doc, -s) for k, (s, doc) in enumerate(sorted(scores)[:10]) if s < 0}
    items = spark.createDataFrame(asked, "item_id long, text string")
    assert {tuple(r) for r in lexical_search.ranked_search(docs, items).collect()} == want
    assert lexical_search.ranked_search(docs.limit(0), items).count() == lexical_search.ranked_search(docs, items.limit(0)).count() == 0


def test_searches_in_turns_give_the_same(spark, docs, monkeypatch):
    items = spark.createDataFrame([(k, w) for k, w in enumerate(_docs()[1][:6])], "item_id long, text string")
    whole = set(lexical_search.ranked_search(docs, items).collect())
    monkeypatch.setattr(lexical_search, "QUERIES_AT_A_TIME", 2)
    assert set(lexical_search.ranked_search(docs, items).collect()) == whole


def test_edited_texts_and_their_likeness(docs, monkeypatch):
    monkeypatch.setattr(spot_signatures, "ROWS_IN_ORDER", 20)  # so that many ranges meet
    found = {r["doc_id"]: r for r in spot_signatures.compare_edited(docs).collect()}
    rows = [(i, t or "") for i, t, *_ in _docs()[0]]
    assert len(found) == len(rows)
    sets = lambda r, name: set(r[name].split())
    for (i, text), (after, following) in zip(rows, rows[1:] + rows[:1]):
        r, cut = found[i], len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and r["n_chars"] == len(text)
        for name, other in (("near_edited", sets(r, "edited_fingerprint")), ("near_next", sets(found[after], "fingerprint"))):
            own = sets(r, "fingerprint")
            jaccard = len(own & other) / len(own | other) if own | other else 1.0
            assert r[name] == pytest.approx(jaccard if jaccard >= spot_signatures.LEAST else 0.0)
    assert len({r["fingerprint"] for i, r in found.items() if dict(rows)[i] == rows[3][1]}) == 1
    long = [r for i, r in found.items() if len(dict(rows)[i]) > 300 and " " in dict(rows)[i]]
    assert np.median([r["near_edited"] for r in long]) > 0.4


def test_repeated_and_missing_ids_have_a_next_text(spark):
    odd = spark.createDataFrame([(None, None), (5, "one two"), (5, "one two"), (None, ""), (9, "three")], "doc_id long, text string")
    assert spot_signatures.compare_edited(odd).count() == 5
    assert spot_signatures.compare_edited(odd.limit(0)).count() == 0


def test_whitening_equals_dense_eigenvectors(spark):
    rng = np.random.default_rng(2)
    x = (rng.standard_normal((400, 40)) * np.linspace(2, 1, 40)).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(1000 + k, x[0].tolist()) for k in range(200)]
    rows += [(2000, None), (2001, [None] + [0.0] * 39), (2002, [math.nan] * 40), (2003, [math.inf] * 40), (2004, [1.0]), (None, x[1].tolist())]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)).toPandas()
    steps = np.floor(256 * x.astype(float))
    centred = steps - steps.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    want = centred @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert len(got) == 4 * 601 and set(got["n"]) == {400} and got["identity_error"].max() < 1e-9
    for k in range(4):
        part = got[got["component"] == k + 1]
        mine = part[part["vec_id"] < 400].sort_values("vec_id")
        sign = np.sign(mine["whitened"].iloc[0] * want[0, k])
        assert np.abs(sign * mine["whitened"].to_numpy() - want[:, k]).max() < 1e-8
        assert np.allclose(part["explained"], values[-1 - k] / values.sum(), rtol=1e-9)
        assert (mine["deviation"].to_numpy() == ((400 * steps - steps.sum(0)) ** 2).sum(1)).all()


def test_whitening_without_variance(spark):
    one = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], "vec_id long, embedding array<float>")
    rows = whitening.whiten(one).collect()
    assert len(rows) == 4 and all(r["whitened"] == r["explained"] == r["deviation"] == 0 for r in rows)
    assert whitening.whiten(one.limit(0)).count() == 0


def test_words_encode_as_whole_texts():
    """Any mixture of control characters, scripts and symbols gets the ids of the tokenizer itself."""
    from tokenizers import Tokenizer

    from stockyard.llm.token_files import default_tokenizer
    from stockyard.llm.words import WordEncoder

    words, whole = WordEncoder(default_tokenizer(), remembered=500), Tokenizer.from_file(default_tokenizer())
    rng = random.Random(1)
    signs = [chr(c) for c in range(256)] + list(" \n\tabcdeABC'sll<|>’“éÉİß漢字́ ​") * 4 + ["<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 25)))
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_copies_are_dropped_whatever_other_columns_are_called(spark):
    from stockyard.llm.exact_duplicates import drop_exact_duplicates

    odd = spark.createDataFrame([(1, "a b", 1, 2), (1, "a b", 1, 2), (2, "ab", 3, 4), (None, "ab", 5, 6)], "doc_id long, text string, known_text int, row int")
    kept = drop_exact_duplicates(odd)
    assert kept.columns == odd.columns and sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1]
