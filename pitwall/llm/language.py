"""Language of texts by string kernels: which n-grams a text shares with landmark texts.

The kernel of two texts is the number of different n-grams (1 to 4 letters) that
both have, over the geometric mean of how many each has. Some training texts serve
as landmarks; ridge regression, one language against the rest, is fitted in the
space their kernel values span (the Nyström approximation). As the kernel is a
product of presence vectors, landmarks and weights fold into one matrix, and a
batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import batch_of, map_batches
from pitwall.llm.words import text_buffers

BINS_LOG2, LENGTHS = 14, (1, 2, 3, 4)
#: Training texts per language, and how many of all of them are landmarks.
TEXTS_PER_CLASS, LANDMARKS, RIDGE = 300, 400, 1e-2

_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[0x80:] = np.arange(0x80, 0x100)
_FOLD[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def presence(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Rows of 0 and 1: which n-gram bins occur in each text. Case, digits and punctuation do not count."""
    letters = _FOLD[data].astype(np.uint32)
    upper = np.flatnonzero((letters[:-1] == 0xC3) & (letters[1:] >= 0x80) & (letters[1:] <= 0x9E)) + 1
    letters[upper] += 0x20
    out = np.zeros((len(offsets) - 1, 1 << BINS_LOG2), np.float32)
    flat, row = out.reshape(-1), np.repeat(np.arange(len(offsets) - 1) << BINS_LOG2, np.diff(offsets))
    rest = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    code = letters
    for n in LENGTHS:
        if n > 1:
            code = code[:-1] | letters[n - 1:] << np.uint32(8 * (n - 1))
        bins = (code * np.uint32(0x9E3779B1) + np.uint32(n * 0x85EBCA77 % (1 << 32))) * np.uint32(0xC2B2AE3D) >> np.uint32(32 - BINS_LOG2)
        inside = rest[:len(code)] >= n
        flat[row[:len(code)][inside] + bins[inside]] = 1
    return out


@dataclass(frozen=True)
class LanguageModel:
    classes: list[str]
    weights: np.ndarray

    def scores(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        seen = presence(offsets, data)
        return seen @ self.weights / np.sqrt(np.maximum(seen.sum(axis=1, keepdims=True), 1))


def fit_language(texts: list[str], labels: list[str]) -> LanguageModel:
    """Kernel ridge regression over landmarks, which are taken from all classes in turn."""
    seen = np.concatenate([presence(*text_buffers(pa.array(texts[i:i + 64]))) for i in range(0, len(texts), 64)])
    seen /= np.sqrt(np.maximum(seen.sum(axis=1, keepdims=True), 1))
    classes = sorted(set(labels))
    target = np.array([[c == label for c in classes] for label in labels], float)
    nth = [labels[:i].count(label) for i, label in enumerate(labels)]
    marks = seen[np.argsort(nth, kind="stable")[:LANDMARKS]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > 1e-6 * values[-1]
    to_space = vectors[:, kept] / np.sqrt(values[kept])
    space = (seen @ marks.T) @ to_space
    weights = np.linalg.solve(space.T @ space + RIDGE * np.eye(space.shape[1]), space.T @ target)
    return LanguageModel(classes, (marks.T @ (to_space @ weights)).astype(np.float32))


def sample_by_class(rows: DataFrame, id_col: str, class_col: str, most: int) -> DataFrame:
    """Ids of up to ``most`` rows of each class, those with the smallest hashes, in one pass over the rows.

    Each class is first cut down in parts, so that no task sorts a whole one.
    """
    order = [F.xxhash64(id_col), F.col(id_col)]
    part = F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(64))
    out = rows.where(F.col(class_col).isNotNull()).select(id_col, class_col)
    for keys in ([F.col(class_col), part], [F.col(class_col)]):
        out = out.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("_place") <= most).drop("_place")
    return out


def train_language(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   per_class: int = TEXTS_PER_CLASS) -> LanguageModel | None:
    """Fit on up to ``per_class`` texts of each language; None if no text has a language."""
    # At most per_class ids for each language, so this side of the join is small whatever the input.
    chosen = sample_by_class(documents.where(F.col(text_col).isNotNull()), id_col, lang_col, per_class).select(F.col(id_col).alias("_chosen"))
    rows = (documents.join(F.broadcast(chosen), F.col(id_col) == F.col("_chosen"), "left_semi")
            .select(id_col, F.col(lang_col).alias("label"), F.col(text_col).alias("text")).orderBy(id_col).collect())
    return fit_language([r.text for r in rows], [r.label for r in rows]) if rows else None


def predict_language(documents: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns id, ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    Texts without a letter, null ones included, are ``und`` with score 0, as is
    every text if there is no model. Ties go to the first language by name.
    Rows may repeat; other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    ascii_letter = np.zeros(256, bool)
    ascii_letter[[*range(65, 91), *range(97, 123)]] = True

    def step(batch: pa.RecordBatch):
        offsets, data = text_buffers(batch.column("text"))
        known, at = shared.value, 0
        while at < batch.num_rows:
            end = min(at + 256, max(at + 1, int(np.searchsorted(offsets, offsets[at] + (1 << 20), "right")) - 1))
            part, own = offsets[at:end + 1] - offsets[at], data[offsets[at]:offsets[end]]
            letters = np.diff(np.concatenate([[0], np.cumsum(ascii_letter[own])])[part]) > 0
            for i in np.flatnonzero(~letters):
                letters[i] = any(c.isalpha() for c in own[part[i]:part[i + 1]].tobytes().decode())
            if known:
                scores = known.scores(part, own)
                best = scores.argmax(axis=1)
                top = np.clip(scores[np.arange(len(best)), best], 0, 1).astype(float)
            names = [known.classes[best[i]] if known and has else "und" for i, has in enumerate(letters)]
            yield batch_of(id=batch.column("id").slice(at, end - at), lang_pred=pa.array(names, pa.string()),
                           score=np.where(letters, top, 0.0) if known else np.zeros(end - at))
            at = end
    return (map_batches(texts, step, f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))
