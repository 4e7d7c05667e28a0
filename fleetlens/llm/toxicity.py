"""Toxicity of texts by a bidirectional gated recurrent network over overlapping windows.

Every word enters as a hashed word vector beside the sum of its hashed character
vectors, so inflected and unseen forms of a word resemble it.  The network reads a window
in both directions, attention picks the words that matter, and a document scores as its
most toxic window.  The weights are trained here, in numpy, on a bounded sample of
labelled rows; scoring reads every window of every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm import arrays

WINDOW, STRIDE = 24, 12
_WORD_BITS, _CHAR_BITS, _SIZE, _STATE = 16, 14, 8, 8
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[b for b in range(128) if not chr(b).isalnum()]] = True


def _text_words(column):
    """Distinct words of a batch of texts and, for each word in order, its distinct form:
    word buckets, character buckets with their offsets, forms, and each row's first word."""
    data, offsets = arrays.text_bytes(column)
    data = arrays.LOWER[data]
    starts, ends, first = arrays.spans(~_BREAKS[data], offsets)
    hashes, at, forms = np.unique(arrays.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    sizes = ends[at] - starts[at]
    begins = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) - np.repeat(begins, sizes)  # of every character in its word
    where = np.repeat(starts[at], sizes) + places
    grams = np.zeros(len(where), dtype=np.uint64)
    for back in range(4):
        grams = grams << np.uint64(8) | np.where(places >= back, data[np.maximum(where - back, 0)], 0).astype(np.uint64)
    return (
        (hashes >> np.uint64(64 - _WORD_BITS)).astype(np.int64),
        (arrays.mix64(grams) >> np.uint64(64 - _CHAR_BITS)).astype(np.int64), begins, forms, first,
    )


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all overlapping windows, -1 beyond a text's end, and their rows."""
    counts = np.diff(first)
    per_row = np.where(counts > 0, 1 + np.maximum(-(-(counts - WINDOW) // STRIDE), 0), 0)
    rows = np.repeat(np.arange(len(counts)), per_row)
    number = np.arange(len(rows)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    words = (first[rows] + number * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(words < first[rows + 1][:, None], words, -1), rows


def new_weights(seed: int = 7) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    shapes = {
        "words": (1 << _WORD_BITS, _SIZE), "chars": (1 << _CHAR_BITS, _SIZE), "attention": (2 * _STATE,),
        "out": (2 * _STATE,), "bias": (1,),
    }
    for way in ("ahead", "back"):
        shapes |= {f"{way}_in": (2 * _SIZE, 3 * _STATE), f"{way}_state": (_STATE, 3 * _STATE), f"{way}_bias": (3 * _STATE,)}
    scale = {"words": 0.1, "chars": 0.1, "bias": 0.0, "ahead_bias": 0.0, "back_bias": 0.0}
    return {name: (draw.normal(size=shape) * scale.get(name, 0.3)).astype(np.float32) for name, shape in shapes.items()}


def _inputs(weights: dict, words: np.ndarray, chars: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Vector of every distinct word, and a row of zeros for the place after a text."""
    out = np.zeros((len(words) + 1, 2 * _SIZE), dtype=np.float32)
    out[:-1, :_SIZE] = weights["words"][words]
    if len(words):
        out[:-1, _SIZE:] = np.add.reduceat(weights["chars"][chars], begins, axis=0)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * 0.5) * 0.5 + 0.5


def _run(weights: dict, way: str, gates: np.ndarray, forms: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of one direction after every word: (window, word, state)."""
    matrix, n = weights[f"{way}_state"], _STATE
    state = np.zeros((len(forms), n), dtype=np.float32)
    out = np.empty((WINDOW, len(forms), n), dtype=np.float32)
    for k in range(WINDOW) if way == "ahead" else range(WINDOW - 1, -1, -1):
        given, past = gates[forms[:, k]], state @ matrix
        mix = _sigmoid(given[:, : 2 * n] + past[:, : 2 * n])
        keep, reset = mix[:, :n], mix[:, n:]
        new = np.tanh(given[:, 2 * n :] + reset * past[:, 2 * n :])
        here = (forms[:, k] < len(gates) - 1)[:, None]
        if trace is not None:
            trace.append((k, state, keep, reset, new, past[:, 2 * n :], here))
        state = np.where(here, new + keep * (state - new), state)
        out[k] = state
    return out


def _forward(weights: dict, inputs: np.ndarray, forms: np.ndarray, traces: dict | None = None):
    """Logit of every window, with what the backward pass needs."""
    ways = []
    for way in ("ahead", "back"):
        gates = inputs @ weights[f"{way}_in"] + weights[f"{way}_bias"]
        ways.append(_run(weights, way, gates, forms, None if traces is None else traces.setdefault(way, [])))
    states = np.concatenate(ways, axis=2)
    attention = states @ weights["attention"]
    attention = np.where(forms.T < len(inputs) - 1, attention, -1e9)
    attention = np.exp(attention - attention.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention[:, :, None] * states).sum(axis=0)
    return pooled @ weights["out"] + weights["bias"][0], states, attention, pooled


def _gradients(weights: dict, inputs: np.ndarray, forms: np.ndarray, labels: np.ndarray):
    """Gradients of the mean log loss by weight, and by input vector."""
    traces: dict = {}
    logits, states, attention, pooled = _forward(weights, inputs, forms, traces)
    error = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
    d_pooled = error[:, None] * weights["out"]
    d_attention = attention * (((states - pooled) * d_pooled).sum(axis=2))
    d_states = attention[:, :, None] * d_pooled + d_attention[:, :, None] * weights["attention"]
    grads["attention"] = np.einsum("tb,tbs->s", d_attention, states)
    d_inputs, n = np.zeros_like(inputs), _STATE
    for way, part in (("ahead", slice(0, n)), ("back", slice(n, 2 * n))):
        matrix = weights[f"{way}_state"]
        d_matrix, d_gates = np.zeros_like(matrix), np.zeros((len(inputs), 3 * n), dtype=np.float32)
        later = np.zeros((len(forms), n), dtype=np.float32)
        for k, state, keep, reset, new, past, here in reversed(traces[way]):
            total = later + d_states[k][:, part]
            inner = np.where(here, total, 0)
            d_new = inner * (1 - keep) * (1 - new**2)
            d_keep = inner * (state - new) * keep * (1 - keep)
            d_reset = d_new * past * reset * (1 - reset)
            d_past = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            d_matrix += state.T @ d_past
            np.add.at(d_gates, forms[:, k], np.concatenate([d_keep, d_reset, d_new], axis=1))
            later = np.where(here, inner * keep, total) + d_past @ matrix.T
        grads |= {f"{way}_state": d_matrix, f"{way}_bias": d_gates.sum(axis=0), f"{way}_in": inputs.T @ d_gates}
        d_inputs += d_gates @ weights[f"{way}_in"].T
    return grads, d_inputs


def word_evidence(words: np.ndarray, forms: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For every word bucket, the log ratio of its share among toxic texts to that among others.

    One text of each kind is taken off first, so a word that a single text has says nothing."""
    rows = np.repeat(np.arange(len(toxic)), np.diff(first))
    seen, holders = np.divmod(np.unique(words[forms] * len(toxic) + rows), len(toxic))
    shares = []
    for kind in (toxic, ~toxic):
        held = np.bincount(seen[kind[holders]], minlength=1 << _WORD_BITS)
        shares.append(np.maximum(held - 1, 0) / kind.sum() + 1 / len(toxic))
    return np.log(shares[0] / shares[1]).astype(np.float32)


def train(texts: list[str], labels: list[int], steps: int = 160, batch: int = 128, rate: float = 0.01,
          seed: int = 7) -> dict[str, np.ndarray]:
    """Weights learned from labelled texts.

    A text's label stands for its most toxic window: training takes the highest window of
    every text, scored anew every second round, and in the first two that whose words tell most.

    Word vectors start with what the labels tell of each word, see ``word_evidence``.  A few
    dozen toxic texts are too few to find the words that matter by descent alone.
    """
    weights = new_weights(seed)
    draw = np.random.default_rng(seed)
    words, chars, begins, forms, first = _text_words(pa.array(texts, pa.string()))
    windows, rows = _windows(first)
    if not len(rows) or len(set(labels)) < 2:
        return weights
    targets = np.array(labels, dtype=np.float32)
    evidence = word_evidence(words, forms, first, targets > 0)
    weights["words"][:, 0] = evidence
    forms = np.append(forms, len(words))[windows]
    sizes = np.diff(np.append(begins, len(chars)))
    moments = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in weights.items()}
    step = 0
    for turn in range(max(4, steps * batch // len(texts))):
        if turn < 2:
            score = np.append(evidence[words], 0)[forms].sum(axis=1)
        elif turn % 2 == 0:
            inputs = _inputs(weights, words, chars, begins)
            score = np.concatenate([_forward(weights, inputs, part)[0] for part in np.array_split(forms, 1 + len(forms) // 4096)])
        order = np.lexsort((score, rows))
        top = order[np.append(rows[order][1:] != rows[order][:-1], True)]
        draw.shuffle(top)
        for low in range(0, len(top), batch):
            chosen = top[low : low + batch]
            used, local = np.unique(forms[chosen], return_inverse=True)
            used = used[used < len(words)]
            count = sizes[used]
            own_begins = np.cumsum(count) - count
            own_chars = chars[np.repeat(begins[used] - own_begins, count) + np.arange(count.sum())]
            inputs = _inputs(weights, words[used], own_chars, own_begins)
            grads, d_inputs = _gradients(weights, inputs, local.reshape(-1, WINDOW), targets[rows[chosen]])
            grads["words"], grads["chars"] = np.zeros_like(weights["words"]), np.zeros_like(weights["chars"])
            np.add.at(grads["words"], words[used], d_inputs[:-1, :_SIZE])
            np.add.at(grads["chars"], own_chars, np.repeat(d_inputs[:-1, _SIZE:], count, axis=0))
            step += 1
            for name, grad in grads.items():
                mean, square = moments[name]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad**2 - square)
                weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return weights


def score_texts(weights: dict, column) -> np.ndarray:
    """Score of every text: the probability of its most toxic window, 0 without words."""
    words, chars, begins, forms, first = _text_words(column)
    windows, rows = _windows(first)
    out = np.zeros(len(column))
    forms = np.append(forms, len(words)).astype(np.int32)
    inputs = _inputs(weights, words, chars, begins)
    for low in range(0, len(rows), 4096):
        part = slice(low, low + 4096)
        np.maximum.at(out, rows[part], _sigmoid(_forward(weights, inputs, forms[windows[part]])[0]))
    return out


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", sample_rows: int = 1000) -> dict[str, np.ndarray]:
    """Weights learned from at most ``sample_rows`` labelled rows of each class, chosen by a
    hash of the id.  Rows without a text or a label are left out."""
    known = labels.select(id_column, F.col(label_column).alias("label")).filter(f"`{id_column}` is not null").distinct()
    chosen = [
        known.filter(F.col("label") == label).orderBy(F.xxhash64(id_column), id_column).limit(sample_rows) for label in (0, 1)
    ]
    sample = docs.select(id_column, F.col(text_column).alias("text")).join(
        F.broadcast(chosen[0].union(chosen[1])), id_column
    ).filter("text is not null").toArrow().sort_by([(id_column, "ascending"), ("text", "ascending")])
    return train(sample.column("text").to_pylist(), sample.column("label").to_pylist())


def score_toxicity(docs: DataFrame, weights: dict[str, np.ndarray], text_column: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, of every whole text.

    Null or empty texts, or those without words, score 0; repeated rows score alike; an
    empty table gives an empty result.  Other columns are passed through, but for one
    named ``score``, which is replaced.
    """
    own = [field for field in docs.schema.fields if field.name != "score"]
    names = [field.name for field in own]
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches):
        for batch in arrays.chunks(batches, text_column):
            scores = pa.array(score_texts(shared.value, batch.column(text_column)))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), scores], names=[*names, "score"])

    return docs.select(*(f"`{name}`" for name in names)).mapInArrow(
        score, T.StructType([*own, T.StructField("score", T.DoubleType())])
    )
