"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A text's terms are the trigrams of its character kinds (small letter, capital,
digit, space, each common symbol) and marks for words that repeat the one
before them, so they show how a text is written in any language.  A bounded
sample of labelled texts gives the latent space and the voters.  Both are
broadcast, and every document's cosine to every voter is computed in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.words import utf8_list
from stockyard.sources.tables import read_table

#: Labelled texts of each label that are fitted and vote; at 200 bytes each, a broadcast of under 2 MB.
VOTERS_PER_LABEL = 3000
DIMENSIONS = 48
NEIGHBOURS = 15
#: A neighbour's vote counts with this power of its similarity.
SHARPNESS = 8
#: Score from which a text is predicted to be good.
THRESHOLD = 0.3
BLOCK = 512

KINDS = 16
TERMS = KINDS**3 + 2


def _kinds() -> np.ndarray:
    """Kind of each byte of a UTF-8 text; bytes of other letters count as small letters."""
    kinds = np.zeros(256, np.uint16)
    kinds[:128] = 15
    kinds[ord("a") : ord("z") + 1] = 0
    kinds[ord("A") : ord("Z") + 1] = 1
    kinds[ord("0") : ord("9") + 1] = 2
    for kind, chars in enumerate((" \t\r", "\n", ".;:", ",", "!?", "#", "*", "$", "%", "&", "|", "<>/\\=@_"), 3):
        kinds[[ord(c) for c in chars]] = kind
    return kinds


_KINDS = _kinds()


def term_vectors(texts: list[bytes]) -> np.ndarray:
    """Unit vectors of term frequencies, one row for each text."""
    out = np.zeros((len(texts), TERMS), np.float32)
    for row, text in zip(out, texts):
        k = _KINDS[np.frombuffer(b"\n" + text + b"\n\n", np.uint8)]
        row[:-2] = np.bincount(k[:-2] * (KINDS * KINDS) + k[1:-1] * KINDS + k[2:], minlength=KINDS**3)
        words = text.split()
        row[-2] = 6 * sum(map(bytes.__eq__, words, words[1:]))
        row[-1] = 6 * max(0, len(words) - 2 * len(set(words)))
    out = np.sqrt(out)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def latent_space(terms: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Leading right singular vectors of a term matrix, by subspace iteration."""
    basis = np.random.default_rng(0).standard_normal((terms.shape[1], dimensions + 8)).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(terms.T @ (terms @ basis))
    _, _, turn = np.linalg.svd(terms @ basis, full_matrices=False)
    return np.ascontiguousarray((basis @ turn.T)[:, :dimensions], np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit_voters(docs: DataFrame, labels: DataFrame, per_label: int = VOTERS_PER_LABEL) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The latent space, the voters' vectors in it and their labels, from at most ``per_label`` texts of each label."""
    chosen = labels.where("quality in (0, 1)").dropna(subset=["doc_id"]).dropDuplicates(["doc_id"]).select("doc_id", "quality")
    order = F.xxhash64("doc_id")
    chosen = chosen.where("quality = 0").orderBy(order).limit(per_label).union(chosen.where("quality = 1").orderBy(order).limit(per_label))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = term_vectors(utf8_list(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t.astype(np.float16).tobytes() for t in terms], pa.binary())], ["quality", "terms"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text").mapInArrow(vectors, "quality int, terms binary").toArrow()
    if not rows.num_rows:
        return np.zeros((TERMS, 1), np.float32), np.zeros((1, 1), np.float32), np.ones(1, np.float32)
    terms = np.stack([np.frombuffer(t, np.float16) for t in rows["terms"].to_pylist()]).astype(np.float32)
    space = latent_space(terms, min(DIMENSIONS, len(terms)))
    return space, _unit(terms @ space), rows["quality"].to_numpy().astype(np.float32)


def quality_votes(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Score every text from 0 to 1 by the labels of its most similar labelled texts.

    Reads ``doc_id`` and ``text`` of documents and ``doc_id, quality`` of labels;
    other columns are ignored.  ``learn_from`` is a condition on doc_id that
    limits which labels are learnt.  Null and empty texts are scored as empty
    texts; repeated rows get equal scores; without labels every score is 1.
    Returns ``doc_id, score, predicted``.
    """
    fitted = fit_voters(docs, labels if learn_from is None else labels.where(learn_from))
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, voters, quality = shared.value
        nearest = min(NEIGHBOURS, len(voters))
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                cosine = _unit(term_vectors(utf8_list(block.column(1))) @ space) @ voters.T
                best = np.argpartition(-cosine, nearest - 1, axis=1)[:, :nearest]
                weight = np.clip(np.take_along_axis(cosine, best, 1), 1e-3, 1) ** SHARPNESS
                score = np.clip((weight * quality[best]).sum(1) / weight.sum(1), 0, 1)
                yield pa.RecordBatch.from_arrays([block.column(0), pa.array(score.astype(float))], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(vote, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_votes_query(spark: SparkSession, root: str) -> DataFrame:
    """Score the documents table; a fifth of the labels, chosen by a hash of doc_id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = quality_votes(read_table(spark, root, "documents"), read_table(spark, root, "labels"), learn_from=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
