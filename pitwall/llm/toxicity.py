"""Toxicity of texts: a bidirectional gated recurrent network with attention over windows of words.

Each word enters as four values: how strongly the word itself marks toxic training
texts, and the largest, smallest and mean mark of its runs of four characters, which
also judge words never seen. The network reads windows of 64 words that overlap by
a quarter, attention weighs its states, and a text scores as its most toxic window.
Everything is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.language import sample_by_class
from pitwall.llm.licenses import WORDS
from pitwall.llm.tables import batch_of, map_batches
from pitwall.llm.words import Block, mix, word_blocks

WINDOW, STRIDE, HIDDEN, INPUTS = 64, 48, 8, 4
TABLE_LOG2 = 18
#: Most labelled texts of each class that are learned from.
TEXTS_PER_CLASS = 2000
STEPS, STEP_TEXTS, RATE, SEED = 200, 64, 0.02, 42
REJECT = 0.7
#: Texts with the usual share of toxic ones that every entry is taken to have been in before counting.
PRIOR_TEXTS = 2
#: Odds within so many standard errors of even count as chance.
STANDARD_ERRORS = 2
#: One text in so many sets the level of the scores instead of training the network.
HELD_BACK = 5
#: Share of clean texts that may score ``REJECT`` or more.
CLEAN_REJECTED = 0.01

_FOLD = np.where(WORDS.is_word, np.arange(256), 0x20).astype(np.uint64)
_FOLD[ord("A"):ord("Z") + 1] += 32


def _bins(codes: np.ndarray) -> np.ndarray:
    return (mix(codes) >> np.uint64(64 - TABLE_LOG2)).astype(np.int64)


@dataclass
class Vocabulary:
    """The different words of a block: bins of the words and of their character runs, and each word's place among them."""

    words: np.ndarray
    runs: np.ndarray
    first_run: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, block: Block) -> Vocabulary:
        hashes, first, place = np.unique(block.hashes, return_index=True, return_inverse=True)
        letters = np.concatenate([[np.uint64(0x20)], _FOLD[block.data], np.full(4, 0x20, np.uint64)])
        code = letters[:-3] | letters[1:-2] << np.uint64(8) | letters[2:-1] << np.uint64(16) | letters[3:] << np.uint64(24)
        size = np.maximum(block.ends[first] - block.starts[first] - 1, 1)
        at = np.concatenate([[0], np.cumsum(size)])
        runs = code[np.arange(at[-1]) + np.repeat(block.starts[first] - at[:-1], size)]
        single = np.repeat(block.ends[first] - block.starts[first] == 1, size)
        return cls(_bins(hashes), _bins(np.where(single, runs & np.uint64(0xFFFFFF), runs)), at[:-1], place)


def _marks(toxic: np.ndarray, clean: np.ndarray, texts: tuple[int, int]) -> np.ndarray:
    """From -1 to 1: log odds of an entry in toxic against clean texts, less what chance alone often gives."""
    prior = PRIOR_TEXTS * np.array(texts) / max(1, sum(texts)) + 1e-9
    odds = np.log((toxic + prior[0]) / (texts[0] + 1e-9)) - np.log((clean + prior[1]) / (texts[1] + 1e-9))
    chance = STANDARD_ERRORS * np.sqrt(1 / (toxic + prior[0]) + 1 / (clean + prior[1]))
    return (np.sign(odds) * np.tanh(np.maximum(np.abs(odds) - chance, 0))).astype(np.float32)


@dataclass
class ToxicityModel:
    words: np.ndarray
    runs: np.ndarray
    weights: dict[str, np.ndarray]

    def scores(self, block: Block) -> np.ndarray:
        """Score of each row; rows without words score 0."""
        if not len(block.starts):
            return np.zeros(len(block.rows) - 1)
        index, owner = windows(block.rows)
        values = features(block, self.words, self.runs)
        out = np.full(len(block.rows) - 1, -np.inf)
        for at in range(0, len(index), 512):
            some = index[at:at + 512].T
            np.maximum.at(out, owner[at:at + 512], forward(self.weights, values[some], some >= 0)[0])
        return 1 / (1 + np.exp(-out))


def features(block: Block, words: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The network's inputs for each word of a block, and zeros at index -1."""
    vocabulary = Vocabulary.of(block)
    marks, first = runs[vocabulary.runs], vocabulary.first_run
    count = np.diff(np.append(first, len(marks)))
    values = np.stack([words[vocabulary.words], np.maximum.reduceat(marks, first), np.minimum.reduceat(marks, first),
                       np.add.reduceat(marks, first) / count], axis=1, dtype=np.float32)
    return np.concatenate([values[vocabulary.place], np.zeros((1, INPUTS), np.float32)])


def windows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word indexes of all windows (-1 past a text's end) and the row of each; every word is in one at least."""
    size = np.diff(rows)
    count = np.where(size > 0, np.maximum(-(-(size - WINDOW) // STRIDE), 0) + 1, 0)
    owner = np.repeat(np.arange(len(size)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    index = (rows[owner] + nth * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(index < rows[owner + 1][:, None], index, -1), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def forward(w: dict[str, np.ndarray], inputs: np.ndarray, real: np.ndarray, learn: bool = False) -> tuple[np.ndarray, dict]:
    """Logits of windows, from inputs by (word, window, value), and what ``backward`` needs."""
    steps, n, width = inputs.shape
    states, kept = np.zeros((steps, n, 2 * HIDDEN), inputs.dtype), {}
    on = real[:, :, None].astype(inputs.dtype)
    for side, order in (("f", range(steps)), ("b", range(steps - 1, -1, -1))):
        gates = (inputs.reshape(-1, width) @ w["x" + side] + w["c" + side]).reshape(steps, n, -1)
        state, trace = np.zeros((n, HIDDEN), inputs.dtype), []
        for t in order:
            inner = state @ w["h" + side]
            both = _sigmoid(gates[t, :, :2 * HIDDEN] + inner[:, :2 * HIDDEN])
            keep, reset = both[:, :HIDDEN], both[:, HIDDEN:]
            new = np.tanh(gates[t, :, 2 * HIDDEN:] + reset * inner[:, 2 * HIDDEN:])
            after = state + on[t] * (1 - keep) * (new - state)
            if learn:
                trace.append((t, state, keep, reset, new, inner[:, 2 * HIDDEN:]))
            state = after
            states[t, :, (side == "b") * HIDDEN:][:, :HIDDEN] = state
        kept[side] = trace
    look = np.where(real, (states.reshape(-1, 2 * HIDDEN) @ w["a"]).reshape(steps, n), -1e9)
    share = np.exp(look - look.max(axis=0))
    share /= share.sum(axis=0)
    pooled = (share[:, :, None] * states).sum(axis=0)
    return pooled @ w["o"] + w["bias"][0], {"states": states, "share": share, "pooled": pooled, "trace": kept}


def backward(w: dict[str, np.ndarray], inputs: np.ndarray, real: np.ndarray, kept: dict, error: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of all weights, given the loss's gradient by each logit."""
    states, share = kept["states"], kept["share"]
    grad = {"o": kept["pooled"].T @ error, "bias": np.array([error.sum()])}
    pooled = error[:, None] * w["o"]
    by_share = (pooled * states).sum(axis=2)
    look = share * (by_share - (share * by_share).sum(axis=0))
    grad["a"] = (look[:, :, None] * states).sum(axis=(0, 1))
    outer = share[:, :, None] * pooled + look[:, :, None] * w["a"]
    for side in "fb":
        part = outer[:, :, (side == "b") * HIDDEN:][:, :, :HIDDEN]
        flow = np.zeros_like(part[0])
        grad["x" + side], grad["h" + side], grad["c" + side] = (np.zeros_like(w[k + side]) for k in "xhc")
        for t, state, keep, reset, new, inner in reversed(kept["trace"][side]):
            flow = flow + part[t]
            on = real[t][:, None]
            live = flow * on
            d_new = live * (1 - keep) * (1 - new ** 2)
            d_keep = live * (state - new) * keep * (1 - keep)
            d_reset = d_new * inner * reset * (1 - reset)
            gates = np.concatenate([d_keep, d_reset, d_new], axis=1)
            hidden = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            grad["x" + side] += inputs[t].T @ gates
            grad["c" + side] += gates.sum(axis=0)
            grad["h" + side] += state.T @ hidden
            flow = hidden @ w["h" + side].T + live * keep + flow * ~on
    return grad


def _start(rng: np.random.Generator) -> dict[str, np.ndarray]:
    small = lambda *shape: rng.normal(0, 0.3, shape)
    return {**{k: v for s in "fb" for k, v in (("x" + s, small(INPUTS, 3 * HIDDEN)), ("h" + s, small(HIDDEN, 3 * HIDDEN)), ("c" + s, np.zeros(3 * HIDDEN)))},
            "a": small(2 * HIDDEN), "o": small(2 * HIDDEN), "bias": np.zeros(1)}


def _limit(weights: dict[str, np.ndarray], held: list[tuple[np.ndarray, np.ndarray, float]]) -> float:
    """The logit that few clean texts reach; half way to the toxic ones where both are well apart."""
    logits = {kind: [forward(weights, inputs, real)[0].max() for inputs, real, toxic in held if toxic == kind] for kind in (0, 1)}
    if not logits[0]:
        return np.log(REJECT / (1 - REJECT))
    clean = np.quantile(logits[0], 1 - CLEAN_REJECTED)
    return max(clean, (clean + np.quantile(logits[1], 0.1)) / 2) if logits[1] else clean


def fit_toxicity(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Learn marks of words and character runs, then the network.

    While the network is trained, each half of the texts sees marks counted on
    the other half, so it learns how far marks hold for unseen texts. Texts held back
    from the network then set the level of its scores.
    """
    rng, labels = np.random.default_rng(SEED), np.array(toxic, bool)
    blocks = [next(word_blocks(pa.array([t]), WORDS)) for t in texts]
    half = np.arange(len(texts)) % 2
    order = np.argsort(labels, kind="stable")
    half[order] = np.arange(len(texts)) % 2
    counts = np.zeros((2, 2, 2, 1 << TABLE_LOG2), np.float32)
    for block, label, side in zip(blocks, labels, half, strict=True):
        if len(block.starts):
            seen = Vocabulary.of(block)
            counts[side, int(label), 0, np.unique(seen.words)] += 1
            counts[side, int(label), 1, np.unique(seen.runs)] += 1
    many = [(int((labels & (half == s)).sum()), int((~labels & (half == s)).sum())) for s in (0, 1)]
    tables = [[_marks(counts[1 - s, 1, k], counts[1 - s, 0, k], many[1 - s]) for k in (0, 1)] for s in (0, 1)]
    ready = []
    for block, label, side in zip(blocks, labels, half, strict=True):
        if len(block.starts):
            index, _ = windows(block.rows)
            ready.append((features(block, *tables[side])[index.T], index.T >= 0, float(label)))
    turn = rng.permutation(len(ready)) % HELD_BACK
    held, ready = [r for r, t in zip(ready, turn, strict=True) if not t], [r for r, t in zip(ready, turn, strict=True) if t]
    weights = {k: v.astype(np.float32) for k, v in _start(rng).items()}
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    share = np.clip(np.mean([r[2] for r in ready]) if ready else 0.5, 0.01, 0.99)
    step = 0
    while ready and step < STEPS:
        fresh = not step
        for at in np.array_split(rng.permutation(len(ready)), max(1, -(-len(ready) // STEP_TEXTS))):
            if not len(at):
                continue
            some = [ready[i] for i in at]
            inputs, real = np.concatenate([s[0] for s in some], axis=1), np.concatenate([s[1] for s in some], axis=1)
            owner = np.repeat(np.arange(len(some)), [s[0].shape[1] for s in some])
            logit = forward(weights, inputs, real)[0] if not fresh else inputs.max(axis=2).sum(axis=0)
            # The window that decides a text's score is the one to learn from.
            top = np.lexsort((logit, owner))[np.append(np.flatnonzero(np.diff(owner)), len(owner) - 1)]
            inputs, real, target = inputs[:, top], real[:, top], np.array([s[2] for s in some])
            logit, kept = forward(weights, inputs, real, learn=True)
            step += 1
            for name, grad in backward(weights, inputs, real, kept, (_sigmoid(logit) - target) * np.where(target > 0, 0.5 / share, 0.5 / (1 - share)) / len(some)).items():
                first, second = moment[name]
                first += 0.1 * (grad - first)
                second += 0.001 * (grad ** 2 - second)
                weights[name] -= RATE * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    weights["bias"] += np.log(REJECT / (1 - REJECT)) - _limit(weights, held)
    final = [_marks(counts[:, 1, k].sum(axis=0), counts[:, 0, k].sum(axis=0), (int(labels.sum()), int((~labels).sum()))) for k in (0, 1)]
    return ToxicityModel(*final, {k: v.astype(np.float32) for k, v in weights.items()})


def train_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   per_class: int = TEXTS_PER_CLASS) -> ToxicityModel | None:
    """Fit on up to ``per_class`` labelled texts of each class; None unless both classes have texts. Labels of other documents don't count."""
    known = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_toxic"))
             .join(documents.select(F.col(id_col).alias("_id")), "_id", "left_semi"))
    # At most per_class ids for each class, so this side of the join is small whatever the input.
    chosen = sample_by_class(known, "_id", "_toxic", per_class).dropDuplicates(["_id"])
    rows = (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), F.col("id") == F.col("_id"))
            .select("id", "text", "_toxic").orderBy("id").collect())
    return fit_toxicity([r.text or "" for r in rows], [r._toxic for r in rows]) if len({r._toxic for r in rows}) == 2 else None


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns id and ``score`` (0 to 1, higher for toxic) for every whole text.

    Null and empty texts and texts without a letter or digit score 0, as do all
    texts if there is no model. Rows may repeat; other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def step(batch: pa.RecordBatch):
        for block in word_blocks(batch.column("text"), WORDS):
            rows = len(block.rows) - 1
            yield batch_of(id=batch.column("id").slice(block.first, rows),
                           score=shared.value.scores(block).astype(float) if shared.value else np.zeros(rows))
    return map_batches(texts, step, f"id {texts.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def filter_toxic(documents: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that score below ``REJECT``, with their own columns; rows without an id stay."""
    rejected = score_toxicity(documents, model, id_col, text_col).where(F.col("score") >= REJECT).select(F.col(id_col).alias("_rejected"))
    return documents.join(rejected, F.col(id_col) == F.col("_rejected"), "left_anti")
