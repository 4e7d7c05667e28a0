"""Text operators against plain Python versions, on small rows made up for the tests."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import byte_bpe, language_id, line_dedup, near_duplicates, text_quality, toxicity
from fleetlens.llm.decontamination import find_passages, items_in_passages, words_in_passages
from fleetlens.llm.line_dedup import drop_repeated_lines

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, hash string, positions string, n_lines string"


def words_of(start, count):
    return " ".join(f"w{k}" for k in range(start, start + count))


ROWS = [
    (1, f"{words_of(0, 60)}\nA shared line of text\nshort"),
    (2, f"{words_of(0, 60)} end\n  a SHARED line of text\t\nshort"),
    (3, f"{words_of(200, 40)}\nA shared line of text\nA shared line of text"),
    (4, f"{words_of(200, 40)}\nA shared line of text\nA shared line of text"),
    (4, f"{words_of(200, 40)}\nA shared line of text\nA shared line of text"),
    (5, ""),
    (6, None),
    (7, " \t\n\n "),
    (8, "one two"),
    (9, "ONE two"),
    (10, "É lan É lan É lan É lan # $ 50%"),
    (None, "A shared line of text"),
    (11, words_of(500, 3000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like those that the operators use or add.
    return spark.createDataFrame([(*row, "h", "p", "n") for row in ROWS], SCHEMA)


def by_key(rows):
    return sorted(rows, key=lambda row: tuple((value is None, str(value)) for value in row))


def test_repeated_lines_stay_in_the_smallest_id(docs):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(UPPER)

    last = 1 << 63
    owner = {}
    for doc, text in ROWS:
        for line in (text or "").split("\n"):
            owner[key(line)] = min(owner.get(key(line), last), last if doc is None else doc)
    want = []
    for doc, text in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == (last if doc is None else doc)]
        want.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    for batches in (1, 3, 9):
        out = drop_repeated_lines(docs, batches=batches)
        assert out.columns == ["doc_id", "text", "hash", "positions", "n_lines", "n_dropped"]
        assert by_key(map(tuple, out.select("doc_id", "text", "n_lines", "n_dropped").collect())) == by_key(want)


def test_line_runs_are_merged_only_for_later_batches(docs, monkeypatch):
    steps = []

    class Watched(line_dedup.LineRuns):
        def runs(self):
            steps.append(sum(map(len, self.levels[1:])))
            return super().runs()

        def _write(self, rows):
            steps.append("write")
            return super()._write(rows)

    monkeypatch.setattr(line_dedup, "LineRuns", Watched)
    drop_repeated_lines(docs)
    # The last batch meets a merged run, and nothing is written after its own.
    assert steps[-2:] == [1, "write"]


def test_near_duplicates_match_all_pairs(docs):
    out = near_duplicates.near_duplicates(docs, shingle_words=4)
    got = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in out.collect()}
    assert out.count() == len(ROWS)
    assert got[1][1:] == (1, True) and got[2][1:] == (1, False)
    assert got[3][1:] == (3, True) and got[4][1:] == (3, False)
    assert got[8] == (1, 8, True) and got[9] == (1, 8, False)
    assert got[5] == (0, 5, True) and got[6] == (0, 6, True) and got[7] == (0, 7, True)
    assert got[None][1:] == (None, True)
    assert got[11] == (2997, 11, True)


def test_sketches_never_differ_more_than_their_sets():
    random = np.random.default_rng(3)
    pool = random.integers(0, 1 << 63, 3000).astype(np.uint64)
    sets = [np.sort(random.choice(pool, size, replace=False)) for size in (0, 1, 40, 41, 700, 2900)]
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    sketches = near_duplicates.parity_sketches(np.concatenate(sets), offsets)
    for x, a in zip(sets, sketches):
        for y, b in zip(sets, sketches):
            assert np.bitwise_count(a ^ b).sum() <= len(np.setxor1d(x, y))


def test_near_duplicates_follow_chains_of_edits(spark):
    # Each text changes one more word of the same sixty: near its neighbours, far from the first.
    base = words_of(0, 60).split()
    rows = [(k, " ".join(["x"] * 0 + [f"z{i}" if i < 3 * k else w for i, w in enumerate(base)])) for k in range(8)]
    sets = {k: {tuple(t.split()[i : i + 4]) for i in range(57)} for k, t in rows}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    out = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4)
    assert {row.doc_id: row.component_id for row in out.collect()} == group


def test_benchmark_passages_match_a_plain_search(spark, docs):
    items = [(1, words_of(10, 25)), (2, "One, TWO"), (3, words_of(900, 9)), (4, ""), (5, None), (1, words_of(10, 25)), (6, "no such words"),
             (7, "w0 w1 " * 30), (8, "é lan " * 40)]
    find = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+").findall
    windows = {}
    for item, text in items:
        words = find((text or "").translate(UPPER))
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add(str(item))
    want = []
    for doc, text in ROWS:
        words, hit, found = find((text or "").translate(UPPER)), set(), set()
        for window, ids in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= ids
        want.append((doc, len(words), len(hit), sorted(found)))
    out = find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = out.select("doc_id", "n_words", words_in_passages(F.col("passages")), items_in_passages(F.col("passages")))
    assert by_key(map(tuple, got.collect())) == by_key(want)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert drop_repeated_lines(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert find_passages(none, items).count() == 0
    assert byte_bpe.decode(byte_bpe.encode(none)).count() == 0
    models = language_id.learn_languages(none.withColumn("lang", F.lit("xx")))
    assert language_id.identify_language(none, models).count() == 0
    ratios = text_quality.learn_ratios(none.withColumn("trusted", F.lit(True)), "trusted")
    assert text_quality.judge_quality(none, ratios).count() == 0
    assert toxicity.score_toxicity(none, toxicity.new_weights()).count() == 0


def test_quality_counts(spark, docs):
    ratios = text_quality.learn_ratios(docs.withColumn("trusted", F.col("doc_id") == 1), "trusted")
    got = {row.doc_id: row for row in text_quality.judge_quality(docs, ratios).collect()}
    row = got[10]
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_repeat_words) == (11, 21, 3, 8)
    assert got[3].n_dup_lines == 1 and got[1].n_dup_lines == 0
    assert got[6].n_words == 0 and got[6].base_failed and not got[6].kept
    assert got[1].score > got[11].score
    # One trusted text says too little against another by the usual threshold, enough by a higher one.
    assert got[1].kept and got[11].kept
    strict = text_quality.judge_quality(docs, ratios, least_score=0.1).filter("kept").collect()
    assert {1, 2} <= {row.doc_id for row in strict} and 11 not in {row.doc_id for row in strict}


def test_bad_texts_stand_out_among_many_words(spark):
    # Made-up words: nearly all stand once in good texts, those of bad texts ten times each.
    draw = np.random.default_rng(2)
    good = [" ".join(f"{word:x}" for word in row) for row in draw.integers(1 << 40, size=(600, 2500)).tolist()]
    bad = [" ".join(f"z{word}" for word in row) for row in draw.integers(2500, size=(10, 2500)).tolist()]
    rows = [(k, text, k < 300) for k, text in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trusted boolean").repartition(4)
    ratios = text_quality.learn_ratios(docs, "trusted")
    judged = text_quality.judge_quality(docs, ratios).filter("kept").select("doc_id").collect()
    assert sorted(row.doc_id for row in judged) == list(range(600))


def test_tokens_decode_to_the_text(docs):
    encoded = byte_bpe.encode(docs)
    rows = byte_bpe.decode(encoded.withColumn("copy", F.col("token_ids"))).collect()
    assert len(rows) == len(ROWS)
    assert all(bytes(row.decoded).decode() == (row.text or "") for row in rows)
    assert all(ends.token_ends[-1] == len(ends.text.encode()) for ends in encoded.filter("length(text) > 0").collect())


def test_tokens_equal_those_of_the_public_library():
    import base64
    import os

    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    own = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    vocabulary, classes = byte_bpe.read_ranks(path), byte_bpe.character_classes()
    draw = np.random.default_rng(3)
    parts = [" ", "  ", "\n", "'", "'s", "'re", "'ll", "s", "the", "é", "12", "!", "日本", " ", "x" * 90, "<|endoftext|>"]
    for _ in range(400):
        text = "".join(draw.choice(parts, size=draw.integers(1, 30)))
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        starts = np.flatnonzero(byte_bpe.slice_starts(codes, np.array([0, len(codes)]), classes)).tolist()
        slices = [text[a:b].encode() for a, b in zip(starts, [*starts[1:], len(text)])]
        assert byte_bpe._encode_slices(vocabulary, slices).tolist() == own.encode_ordinary(text)


def test_languages_of_held_out_texts(spark):
    # Invented languages that differ in their syllables.
    draw = np.random.default_rng(5)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["ster", "ung", "ich"], "cc": ["éau", "oui", "très"]}

    def text(lang):
        return " ".join("".join(draw.choice(syllables[lang], size=3)) for _ in range(40))

    rows = [(k, text(lang), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 20)]
    models = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(text(lang), lang) for lang in ["aa", "bb", "cc"] * 5]
    asked += [(None, "und"), ("", "und"), ("12 !? 😀", "und")]
    out = language_id.identify_language(spark.createDataFrame(asked, "text string, score string"), models)
    rows = out.withColumnRenamed("lang_pred", "got").collect()
    want = dict(asked)
    assert all(row.got == want[row.text] and 0 <= row.score <= 1 for row in rows)
    assert {row.text for row in rows if row.rejected} == {None, "", "12 !? 😀"}


def test_languages_of_one_script_and_foreign_texts(spark):
    # Two invented languages in Georgian letters, whose words share no three letters in a row.
    draw = np.random.default_rng(6)
    syllables = {"aa": ["\u10d0\u10d1", "\u10d2\u10d3", "\u10d4\u10d5"], "bb": ["\u10d1\u10d0", "\u10d3\u10d2", "\u10d5\u10d4"]}

    def text(lang, words=30):
        return " ".join("".join(draw.choice(syllables[lang], size=3)) for _ in range(words))

    rows = [(text(lang), lang) for lang in ["aa", "bb"] * 60]
    models = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = {text(lang, words): lang for lang in ["aa", "bb"] * 20 for words in (3, 30)}
    foreign = ["The lamp is on the table", "\u0416\u0438\u043b \u0431\u044b\u043b \u043a\u043e\u0442"]
    out = language_id.identify_language(spark.createDataFrame([(t,) for t in [*asked, *foreign]], "text string"), models)
    rows = {row.text: row for row in out.collect()}
    assert all(rows[t].lang_pred == lang and not rows[t].rejected for t, lang in asked.items())
    assert all(rows[t].rejected for t in foreign)


def test_probabilities_of_what_may_follow_sum_to_one():
    keys = np.array([0x61, 0x610062, 0x6100620063, 0x610062006300, 0x61006200630064, 0x62], np.uint64)
    models = language_id.build_models(["xx"], {"xx": (keys, np.array([5, 3, 2, 1, 1, 2]))}, np.zeros(1, np.uint16))
    every = np.arange(1 << 16, dtype=np.uint64)
    for before in (0, 0x61, 0x610062, 0x6100620063, 0x7A0062):
        logs = language_id.log_probabilities(every | np.uint64(before << 16), models)
        assert abs(np.exp(logs.astype(float)).sum() - 1) < 1e-4


def test_toxicity_of_held_out_texts():
    # Neutral filler words; "grubling" with any ending stands for an insult.
    draw = np.random.default_rng(11)
    neutral = ["".join(draw.choice(list("aeioklmnprst"), size=5)) for _ in range(300)]

    def text(toxic):
        words = list(draw.choice(neutral, size=80))
        if toxic:
            for at in draw.integers(80, size=3):
                words[at] = "grubling" + draw.choice(["", "s", "er", "ish"])
        return " ".join(words)

    labels = [0, 1] * 100
    weights = toxicity.train([text(label) for label in labels], labels)
    asked = [text(label) for label in labels]
    scores = toxicity.score_texts(weights, pa.array([*asked, None, "", "..."]))
    assert ((scores[:200] >= 0.7) == np.array(labels, bool)).mean() > 0.95
    assert scores[200:].tolist() == [0, 0, 0]
    digest = hashlib.sha1(toxicity.score_texts(weights, pa.array(asked)).round(4).tobytes()).hexdigest()
    assert digest == hashlib.sha1(scores[:200].round(4).tobytes()).hexdigest()


def test_words_tell_what_several_texts_share():
    # Made up: "snorfer" stands for an insult that three of four toxic texts share.
    texts = ["snorfer a b", "b snorfer snorfer", "snorfer c", "d", "a e", "a b", "a f", "a g", "h b", None]
    toxic = np.array([True] * 4 + [False] * 6)
    words, _, _, forms, first = toxicity._text_words(pa.array(texts))
    got = toxicity.word_evidence(words, forms, first, toxic)[words[forms]]
    flat = [word for text in texts for word in (text or "").split()]
    for word, value in zip(flat, got):
        held = [sum(word in (t or "").split() for t, own in zip(texts, toxic) if own == kind) for kind in (True, False)]
        want = np.log((max(held[0] - 1, 0) / 4 + 0.1) / (max(held[1] - 1, 0) / 6 + 0.1))
        assert abs(value - want) < 1e-5
    assert got[flat.index("snorfer")] > 1.5 and got[flat.index("d")] == 0 > got[flat.index("a")]


def test_few_labelled_texts_suffice(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").filter("toxic is not null")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = toxicity.learn_toxicity(docs, labels.filter(~held_out))
    asked = docs.join(labels.filter(held_out).select("doc_id", "toxic"), "doc_id")
    rows = toxicity.score_toxicity(asked, weights).select("toxic", "score").collect()
    toxic, clean = ([row.score >= 0.7 for row in rows if row.toxic == kind] for kind in (1, 0))
    assert np.mean(toxic) > 0.5 and np.mean(clean) < 0.05


def test_gradients_match_finite_differences():
    draw = np.random.default_rng(2)
    weights = {name: value.astype(float) for name, value in toxicity.new_weights(3).items()}
    inputs = np.vstack([draw.normal(size=(9, 16)), np.zeros((1, 16))])
    forms = draw.integers(10, size=(4, toxicity.WINDOW))
    forms[:, 0] = 1
    labels = np.array([0.0, 1.0, 1.0, 0.0])

    def loss():
        logits = toxicity._forward(weights, inputs, forms)[0].astype(float)
        return (np.logaddexp(0, logits) - labels * logits).mean()

    grads, _ = toxicity._gradients(weights, inputs, forms, labels)
    for name in ("ahead_in", "ahead_state", "back_state", "back_bias", "attention", "out", "bias"):
        flat, step = weights[name].reshape(-1), 1e-2
        at = int(np.abs(grads[name]).reshape(-1).argmax())
        before = flat[at]
        flat[at] = before + step
        above = loss()
        flat[at] = before - step
        below = loss()
        flat[at] = before
        assert abs((above - below) / (2 * step) - grads[name].reshape(-1)[at]) < 1e-3 + 0.02 * abs(grads[name]).max()
