"""Language of a text by character models with interpolated Kneser-Ney smoothing.

A model gives the probability of every letter, and of every word end, after up to three
letters of its word.  Letters are taken as they are, in lower case, so that languages of
any script differ by what they write.  The n-grams of each length lie in one array, sorted by
hash, beside their log probability in every language; those not seen in training back off to
the next shorter length.  The language with the lowest cross-entropy per character wins.
Texts far above what held-back texts of that language reach are rejected.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm import arrays
from fleetlens.sources.scratch import Scratch

UNDETERMINED = "und"
ORDER = 4
_DISCOUNT = 0.75
#: N-grams rarer than this share of a language's letters are left to the shorter ones, so a
#: language has ten million at most, however large the corpus is.
RAREST = 1e-7
_LEAST = np.log(2.0**-16)
_MASKS = [np.uint64((1 << 16 * n) - 1) for n in range(ORDER + 1)]
_LETTER = np.uint64(16)


def letter_codes() -> np.ndarray:
    """16-bit code of every letter in lower case; 0 for all other characters.

    Letters beyond 16 bits share the codes of surrogates and of private use."""
    codes = np.zeros(sys.maxunicode + 1, dtype=np.uint16)
    for code in range(sys.maxunicode + 1):
        if unicodedata.category(letter := chr(code))[0] == "L":
            lower = ord(letter.lower()[0])
            codes[code] = lower if lower < 1 << 16 else 0xD800 + lower % 0x2100
    return codes


def text_keys(column, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every letter and word end with up to three letters of its word before it, 16 bits each,
    and the row each stands in."""
    texts = ["" if text is None else text for text in column.to_pylist()]
    joined = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    letters = codes[joined]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    rows = np.concatenate([[0], np.repeat(np.arange(len(texts)), sizes)])
    use = letters > 0
    use[1:] |= letters[:-1] > 0
    use[0] = True
    letters, rows = letters[use].astype(np.uint64), rows[use]
    keys, before = letters.copy(), letters
    for back in range(1, ORDER):
        shifted = np.zeros_like(letters)
        shifted[back:] = letters[:-back]
        before = np.where(before > 0, shifted, 0) if back > 1 else shifted
        keys |= before << np.uint64(16 * back)
    return keys[1:], rows[1:]


@dataclass
class CharacterModels:
    """``grams``, ``logs``: for each length from 1, sorted hashes and their log probability in
    every language.  ``contexts``, ``weights``: the same for what stands before the last letter,
    with the logarithm of the weight of the next shorter length."""

    languages: list[str]
    codes: np.ndarray
    grams: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    entropy: np.ndarray
    spread: np.ndarray
    limit: np.ndarray


def count_keys(docs: DataFrame, codes) -> DataFrame:
    """``lang, key, n, n_held`` over all of ``docs(lang, text, held_back)``: how often a key
    occurs, and how often in texts held back."""

    def count(batches):
        totals: dict[tuple[str, bool], tuple[np.ndarray, np.ndarray]] = {}
        for batch in arrays.chunks(batches, "text"):
            keys, rows = text_keys(batch.column("text"), codes.value)
            kinds = list(zip(batch.column("lang").to_pylist(), batch.column("held_back").to_pylist()))
            names = sorted(set(kinds))
            which = np.array([names.index(kind) for kind in kinds])
            for k, name in enumerate(names):
                new, times = np.unique(keys[which[rows] == k], return_counts=True)
                old, before = totals.get(name, (new[:0], times[:0]))
                every, at = np.unique(np.concatenate([old, new]), return_inverse=True)
                totals[name] = every, np.bincount(at, np.concatenate([before, times]), len(every)).astype(np.int64)
        for (name, held), (keys, times) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(times), pa.array(times * held)],
                names=["lang", "key", "n", "n_held"])

    return docs.mapInArrow(count, "lang string, key long, n long, n_held long").groupBy("lang", "key").agg(
        F.sum("n").alias("n"), F.sum("n_held").alias("n_held"))


def build_models(languages: list[str], counted: dict[str, tuple[np.ndarray, np.ndarray]], codes: np.ndarray) -> CharacterModels:
    """Models from the distinct keys of every language and how often each occurs.

    As usual with this smoothing, a shorter n-gram counts as often as it continues different
    longer ones."""
    models = CharacterModels(languages, codes, [], [], [], [], *(np.zeros(len(languages)) for _ in range(2)), np.full(len(languages), 1.75))
    own = {}
    for language in languages:
        own[language, ORDER] = counted[language]
        for size in range(ORDER - 1, 0, -1):
            own[language, size] = np.unique(own[language, size + 1][0] & _MASKS[size], return_counts=True)
    shorter, lower = np.zeros(1, np.uint64), np.full((1, len(languages)), np.exp(_LEAST))
    for size in range(1, ORDER + 1):
        grams = np.unique(np.concatenate([np.zeros(0, np.uint64), *(own[language, size][0] for language in languages)]))
        contexts, at = np.unique(grams >> _LETTER, return_inverse=True)
        inner = np.searchsorted(shorter, grams & _MASKS[size - 1])
        weights, shares = np.ones((len(contexts), len(languages))), np.zeros((len(grams), len(languages)))
        for k, language in enumerate(languages):
            keys, times = own[language, size]
            place = np.searchsorted(contexts, keys >> _LETTER)
            total, kinds = np.bincount(place, times, len(contexts)), np.bincount(place, minlength=len(contexts))
            weights[:, k] = np.where(total > 0, _DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            shares[np.searchsorted(grams, keys), k] = (times - _DISCOUNT) / total[place]
        lower, shorter = shares + weights[at] * lower[inner], grams
        for table, values, hashes, logs in ((models.grams, models.logs, grams, lower), (models.contexts, models.weights, contexts, weights)):
            hashes = arrays.mix64(hashes)
            order = np.argsort(hashes)
            table.append(hashes[order])
            values.append(np.log(logs[order]).astype(np.float32))
    for k, language in enumerate(languages):
        keys, times = own[language, ORDER]
        logs = np.log(lower[np.searchsorted(shorter, keys), k])
        models.entropy[k] = -(times * logs).sum() / times.sum()
        models.spread[k] = np.sqrt((times * (logs + models.entropy[k]) ** 2).sum() / times.sum())
    return models


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of every key in a sorted table of hashes, and whether it is there."""
    hashes = arrays.mix64(keys)
    at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return at, table[at] == hashes


def log_probabilities(keys: np.ndarray, models: CharacterModels) -> np.ndarray:
    """Log probability of every key in every language."""
    out = np.zeros((len(keys), len(models.languages)), dtype=np.float32)
    left = np.arange(len(keys))
    for size in range(ORDER, 0, -1):
        part = keys[left] & _MASKS[size]
        at, seen = _find(models.grams[size - 1], part)
        out[left[seen]] += models.logs[size - 1][at[seen]]
        left, part = left[~seen], part[~seen]
        at, seen = _find(models.contexts[size - 1], part >> _LETTER)
        out[left[seen]] += models.weights[size - 1][at[seen]]
    out[left] += np.float32(_LEAST)
    return out


def _cross_entropies(keys: np.ndarray, rows: np.ndarray, count: int, models: CharacterModels) -> tuple[np.ndarray, np.ndarray]:
    """Nats per key of every row in every language, and the number of keys."""
    distinct, at = np.unique(keys, return_inverse=True)
    logs = log_probabilities(distinct, models)[at]
    sizes = np.bincount(rows, minlength=count)
    out = np.zeros((count, len(models.languages)))
    full = np.flatnonzero(sizes)
    if len(full):
        starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        out[full] = -np.add.reduceat(logs, starts, axis=0, dtype=np.float64) / sizes[full, None]
    return out, sizes


def _excess(nats: np.ndarray, sizes: np.ndarray, language: np.ndarray, models: CharacterModels) -> np.ndarray:
    """Cross-entropy as a multiple of what the language's texts of that length have at most."""
    usual = models.entropy[language] + 3 * models.spread[language] / np.sqrt(np.maximum(sizes, 1))
    return nats / np.maximum(usual, 1e-9)


def _highest_excess(docs: DataFrame, models: CharacterModels) -> dict[str, float]:
    """For every language, the excess that one in a thousand of its texts in ``docs`` passes."""
    shared = docs.sparkSession.sparkContext.broadcast(SimpleNamespace(**vars(models)))

    def measure(batches):
        known = shared.value
        for batch in arrays.chunks(batches, "text"):
            keys, rows = text_keys(batch.column("text"), known.codes)
            nats, sizes = _cross_entropies(keys, rows, batch.num_rows, known)
            names = batch.column("lang").to_pylist()
            own = np.array([known.languages.index(name) if name in known.languages else -1 for name in names])
            use = np.flatnonzero((own >= 0) & (sizes > 0))
            excess = _excess(nats[use, own[use]], sizes[use], own[use], known)
            yield pa.RecordBatch.from_arrays([pa.array([names[k] for k in use], pa.string()), pa.array(excess)], names=["lang", "excess"])

    found = docs.mapInArrow(measure, "lang string, excess double").groupBy("lang").agg(F.percentile_approx("excess", 0.999, 10_000))
    return dict(map(tuple, found.collect()))


def learn_languages(docs: DataFrame, language_column: str = "lang", text_column: str = "text", slack: float = 1.5) -> CharacterModels:
    """Models of every language in ``docs``, counted over all its texts.

    How unlike its language a text may be is measured with models that don't know one text in
    ten: ``slack`` times what all but one in a thousand of these keep below.  The driver gets
    one row per language and n-gram, see ``RAREST``.
    """
    spark, codes = docs.sparkSession, letter_codes()
    docs = docs.select(
        F.col(language_column).cast("string").alias("lang"), F.col(text_column).alias("text"),
        (F.pmod(F.xxhash64(text_column), F.lit(10)) == 0).alias("held_back"),
    ).filter("lang is not null and text is not null")
    scratch = Scratch(spark, "languages")
    counts = scratch.save(count_keys(docs, spark.sparkContext.broadcast(codes)), "counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    table = counts.join(totals, "lang").filter(F.col("n") >= F.col("total") * RAREST).drop("total").toArrow()
    scratch.drop("counts")
    names = table.column("lang").to_pandas().to_numpy(dtype=object)
    keys, times, held = (table.column(c).to_numpy() for c in ("key", "n", "n_held"))
    every, known = {}, {}
    for language in sorted(set(names)):
        own = names == language
        every[language] = keys[own].view(np.uint64), times[own]
        rest = own & (times > held)
        if rest.any():
            known[language] = keys[rest].view(np.uint64), (times - held)[rest]
    models = build_models(list(every), every, codes)
    if known:
        highest = _highest_excess(docs.filter("held_back"), build_models(list(known), known, codes))
        for k, language in enumerate(models.languages):
            models.limit[k] = slack * highest.get(language, models.limit[k] / slack)
    return models


def identify_language(docs: DataFrame, models: CharacterModels, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the share of the chosen language in the likelihoods of all, for a text of the
    same cross-entropies and at most 100 letters: longer ones would nearly all score 1.
    ``rejected`` marks texts without letters, and texts less like the language than its own
    held-back texts were (see ``learn_languages``).

    * Null or empty text, or no letter: ``und``, score 0, rejected.
    * No language learned: ``und`` for every text.
    * Repeated rows are judged alike; an empty table gives an empty result.
    * Other columns are passed through, but those named like a result are replaced.
    """
    results = {"lang_pred": T.StringType(), "score": T.DoubleType(), "rejected": T.BooleanType()}
    own = [field for field in docs.schema.fields if field.name not in results]
    shared = docs.sparkSession.sparkContext.broadcast(SimpleNamespace(**vars(models)))

    def identify(batches):
        known = shared.value
        for batch in arrays.chunks(batches, text_column):
            keys, rows = text_keys(batch.column(text_column), known.codes)
            count = batch.num_rows
            if known.languages:
                nats, sizes = _cross_entropies(keys, rows, count, known)
                best = nats.argmin(axis=1)
                least = nats[np.arange(count), best]
                score = 1 / np.exp(-(nats - least[:, None]) * np.minimum(sizes, 100)[:, None]).sum(axis=1)
                far = _excess(least, sizes, best, known) > known.limit[best]
                names = np.array([*known.languages, UNDETERMINED], dtype=object)
                best = np.where(sizes > 0, best, len(known.languages))
                rejected = (sizes == 0) | far
                score = np.where(sizes > 0, score, 0.0)
            else:
                names, best = np.array([UNDETERMINED], dtype=object), np.zeros(count, dtype=int)
                score, rejected = np.zeros(count), np.ones(count, dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in own), pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)],
                names=[*(f.name for f in own), *results],
            )

    schema = T.StructType([*own, *(T.StructField(name, kind) for name, kind in results.items())])
    return docs.select(*(f"`{f.name}`" for f in own)).mapInArrow(identify, schema)
