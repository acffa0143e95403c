"""Language of documents by Bayesian fusion of evidence.

A text's letters give a likelihood for every language.  Around it stand three
weaker witnesses: the language its markup declares, the suffix of its address
and its host.  How far each can be trusted is counted over the whole corpus; a
host with few texts leans on its suffix, and that on the corpus.  Long texts
speak for themselves, short ones are decided by where they come from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.words import tidy
from stockyard.session import cut_lineage
from stockyard.sources.tables import read_table

#: About so many texts of each declared language fit the letter model.
TEXTS_PER_LANGUAGE = 1000
#: Names and three-letter codes that stand for a two-letter code.
SPELLINGS = {
    name: code
    for code, names in {
        "ar": "arabic ara", "cs": "czech ces cze", "da": "danish dan", "de": "german deutsch deu ger", "el": "greek ell gre", "en": "english eng", "es": "spanish español espanol spa",
        "fi": "finnish fin", "fr": "french français francais fra fre", "he": "hebrew heb iw", "hi": "hindi hin", "hu": "hungarian hun", "id": "indonesian ind in", "it": "italian italiano ita",
        "ja": "japanese jpn", "ko": "korean kor", "nl": "dutch nederlands nld dut", "no": "norwegian nor", "pl": "polish polski pol", "pt": "portuguese português portugues por",
        "ro": "romanian ron rum", "ru": "russian rus", "sv": "swedish svenska swe", "tr": "turkish tur", "uk": "ukrainian ukr", "vi": "vietnamese vie", "zh": "chinese zho chi",
    }.items()
    for name in names.split()
}
TRIGRAMS = 2**16
#: Trigrams of one text are not independent: together they count as this many at most.
FULL_EVIDENCE = 60
#: Texts that the next wider group weighs in a host's or suffix's shares.
PRIOR_TEXTS = 20.0
#: Probability from which a language is accepted.
CONFIDENT = 0.5
UNKNOWN = "und"


def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x250)])


_LETTERS = _letters()


def trigrams(text: str) -> np.ndarray:
    """Hashed trigrams of a text's letters; everything else is a single space."""
    code = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    letter = (code >= 0x250) | _LETTERS[np.minimum(code, 0x24F)]
    code = np.where(letter, code, 32)
    code = code[letter | np.append(True, letter[:-1])].astype(np.uint64)
    if len(code) < 3:
        return np.empty(0, np.int64)
    joined = (code[:-2] << np.uint64(42)) ^ (code[1:-1] << np.uint64(21)) ^ code[2:]
    return ((joined * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def language_code(declared: Column) -> Column:
    """A declared language without region or script, by its two-letter code where it has a known spelling."""
    first = F.regexp_extract(F.lower(declared), r"^\s*([^\s_.,;-]+)", 1)
    spellings = F.create_map(*(F.lit(x) for pair in SPELLINGS.items() for x in pair))
    return F.when(first != "", F.coalesce(F.try_element_at(spellings, first), first))


def fit_letters(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """All declared languages and their log-probabilities of trigrams, from a sample of each language's texts."""
    declared = docs.where("declared is not null and text is not null")
    sizes = {r[0]: r[1] for r in declared.groupBy("declared").count().orderBy("declared").collect()}
    known = list(sizes)
    if not known:
        return [], np.empty((0, TRIGRAMS), np.float32)
    place = {language: k for k, language in enumerate(known)}
    shares = docs.sparkSession.createDataFrame([(k, per_language / n) for k, n in sizes.items()], "declared string, share double")
    draw = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(2**30)) / 2**30

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.setdefault(language, np.zeros(TRIGRAMS, np.int64))
                np.add.at(found[language], trigrams(text.as_py()), 1)
        for language, counts in found.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(at)), pa.array(at), pa.array(counts[at])], ["declared", "trigram", "n"])

    texts = declared.join(F.broadcast(shares), "declared").where(draw < F.col("share")).select("declared", "text")
    rows = texts.mapInArrow(tidy(count), "declared string, trigram long, n long").groupBy("declared", "trigram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(known), TRIGRAMS))
    counts[[place[x] for x in rows["declared"].to_pylist()], rows["trigram"].to_numpy()] = rows["n"].to_numpy()
    counts += 0.05
    return known, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def _shares(counts: DataFrame, keys: list[str], known: list[str]) -> DataFrame:
    """Texts of each language in every group, as an array in the order of ``known``."""
    return counts.groupBy(*keys).agg(F.array(*(F.sum(F.when(F.col("spoken") == k, F.col("n")).otherwise(0)).cast("double") for k in known)).alias("seen"))


def _smoothed(seen: Column, wider: Column) -> Column:
    """Shares of a group, leaning on those of a wider one."""
    total = F.aggregate(seen, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(seen, wider, lambda n, p: (n + PRIOR_TEXTS * p) / (total + PRIOR_TEXTS))


def identify_languages(docs: DataFrame, declared: str = "lang", address: str = "source") -> DataFrame:
    """The most probable language of every text: ``doc_id, language, probability, accepted``.

    Reads ``doc_id, text`` and the columns named for the declared language and
    the address (a URL or the name of a source); others are ignored, and missing
    values are no evidence.  A text without letters, or whose letters fit no
    language better than chance, is ``und`` and not accepted.  Repeated rows get
    equal results.
    """
    host = F.lower(F.regexp_replace(F.col(address), r"^[a-zA-Z][a-zA-Z0-9+.-]*://|[/?#:].*$", ""))
    docs = docs.select("doc_id", "text", language_code(F.col(declared)).alias("declared"), host.alias("host"))
    known, table = fit_letters(docs)
    if not known:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    shared = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(table.T))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            evidence, fits = [], []
            for text in batch.column(1):
                found = trigrams(text.as_py() or "")
                mean = table[found].mean(0) if len(found) else np.zeros(table.shape[1], np.float32)
                evidence.append((mean - mean.max()) * min(len(found), FULL_EVIDENCE))
                fits.append(bool(len(found)) and bool(mean.max() > -np.log(TRIGRAMS)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), batch.column(3), pa.array([e.astype(float) for e in evidence], pa.list_(pa.float64())), pa.array(fits, pa.bool_())], ["doc_id", "declared", "host", "evidence", "fits"])

    texts = cut_lineage(docs.mapInArrow(tidy(score), "doc_id long, declared string, host string, evidence array<double>, fits boolean"), "letters")
    names = F.array(*map(F.lit, known))
    suffix = F.when(F.col("host").contains("."), F.substring_index("host", ".", -1))
    spoken = F.get(names, (F.array_position("evidence", F.array_max("evidence")) - 1).cast("int"))
    counts = cut_lineage(texts.where("fits").groupBy("host", suffix.alias("suffix"), "declared", spoken.alias("spoken")).agg(F.count("*").alias("n")), "spoken")

    flat = F.array(*(F.lit(1.0 / len(known)) for _ in known))
    corpus = _shares(counts, [], known).select(_smoothed(F.coalesce("seen", F.transform(flat, lambda _: F.lit(0.0))), flat).alias("corpus"))
    suffixes = _shares(counts.where("suffix is not null"), ["suffix"], known).crossJoin(F.broadcast(corpus)).select(F.col("suffix").alias("of_suffix"), _smoothed(F.col("seen"), F.col("corpus")).alias("wide"))
    hosts = _shares(counts.where("host is not null"), ["host", "suffix"], known).join(suffixes, F.col("suffix") == F.col("of_suffix"), "left").crossJoin(F.broadcast(corpus))
    hosts = hosts.select(F.col("host").alias("of_host"), _smoothed(F.col("seen"), F.coalesce("wide", "corpus")).alias("prior"))
    # How often each language is declared this way: the share of the declaration among texts of the language.
    totals = _shares(counts, [], known).select(F.col("seen").alias("all"))
    trust = _shares(counts.where("declared is not null"), ["declared"], known).crossJoin(F.broadcast(totals))
    trust = trust.select(F.col("declared").alias("of_declared"), F.zip_with("seen", "all", lambda n, t: (n + 0.5) / (t + len(known))).alias("trust"))

    judged = texts.join(hosts, F.col("host") == F.col("of_host"), "left").join(trust, F.col("declared") == F.col("of_declared"), "left").crossJoin(F.broadcast(corpus))
    log = lambda c: F.transform(c, lambda p: F.log(p))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    score = add(add("evidence", log(F.coalesce("prior", "corpus"))), log(F.coalesce("trust", flat)))
    judged = judged.select("doc_id", "fits", score.alias("score")).withColumn("best", F.array_max("score"))
    chance = 1 / F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))
    sure = F.col("fits") & (chance >= CONFIDENT)
    return judged.select(
        "doc_id", F.when(F.col("fits"), F.get(names, (F.array_position("score", F.col("best")) - 1).cast("int"))).otherwise(UNKNOWN).alias("language"),
        F.when(F.col("fits"), chance).otherwise(0.0).alias("probability"), sure.alias("accepted"),
    )


def identify_languages_query(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the documents table, with the source as address."""
    return identify_languages(read_table(spark, root, "documents"))
