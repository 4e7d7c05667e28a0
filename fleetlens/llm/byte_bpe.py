"""Byte-level BPE encoding and decoding of whole texts.

Where a token run begins depends on the characters before it only through a few
states.  Each character is therefore a function from states to states; functions
compose associatively, so a scan over blocks of characters finds the state before
every character without reading the text one by one, and the state tells the
boundaries.  The slices between them are merged by rank, each distinct slice once per
worker while its cache lasts.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from itertools import chain
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetlens.llm import arrays

_CACHED_SLICES = 400_000
_NO_RANK = np.iinfo(np.int32).max

# Characters, told apart by what follows them: letter, number, other, white space
# before more of it or at the end, a space and any other white space before something
# else, and apostrophes that begin a contraction of two or three characters.
_LETTER, _NUMBER, _OTHER, _SPACES, _SPACE, _BREAK, _SHORT, _LONG = range(8)
# States after a character: in a run of letters, numbers, others or white space, after a
# space that joins what follows, one or two letters before a contraction's end, or done.
_IN_LETTERS, _IN_NUMBERS, _IN_OTHERS, _IN_SPACES, _JOINING, _ONE_MORE, _TWO_MORE, _DONE = range(8)
_FIRST_IN_TEXT = 8


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a slice begins, by character kind and state; kinds from
    ``_FIRST_IN_TEXT`` on are those of a text's first character, which forget the state."""
    after = {
        _LETTER: _IN_LETTERS, _NUMBER: _IN_NUMBERS, _OTHER: _IN_OTHERS, _SPACES: _IN_SPACES,
        _SPACE: _JOINING, _BREAK: _DONE, _SHORT: _ONE_MORE, _LONG: _TWO_MORE,
    }
    following = np.zeros((16, 8), dtype=np.uint8)
    begins = np.ones((16, 8), dtype=bool)
    for kind, state in after.items():
        following[kind] = following[kind + _FIRST_IN_TEXT] = state
    for kind in (_LETTER, _NUMBER, _OTHER):
        begins[kind, [after[kind], _JOINING]] = False
    for kind in (_SHORT, _LONG):  # not at the start of a slice: an ordinary character
        following[kind, [_IN_OTHERS, _JOINING]] = _IN_OTHERS
        begins[kind, [_IN_OTHERS, _JOINING]] = False
    begins[_SPACES, _IN_SPACES] = False
    following[_LETTER, [_TWO_MORE, _ONE_MORE]] = _ONE_MORE, _DONE
    begins[_LETTER, [_TWO_MORE, _ONE_MORE]] = False
    return following, begins


def _compositions(following: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All state functions that sequences of characters can have: the functions, the
    number of each kind's own one, and the number of one followed by another."""
    numbers = {tuple(range(8)): 0}
    for function in following.tolist():
        numbers.setdefault(tuple(function), len(numbers))
    own = np.array([numbers[tuple(function)] for function in following.tolist()], dtype=np.uint8)
    while True:
        known = list(numbers)
        table = [[tuple(then[state] for state in first) for then in known] for first in known]
        for function in chain.from_iterable(table):
            numbers.setdefault(function, len(numbers))
        if len(numbers) == len(known):
            then = np.array([[numbers[function] for function in row] for row in table], dtype=np.uint8)
            return np.array(known, dtype=np.uint8), own, then


def _states_before(numbers: np.ndarray, functions: np.ndarray, then: np.ndarray, block: int = 64) -> np.ndarray:
    """State before every character, from the numbers of the characters' functions."""

    def scan(numbers: np.ndarray) -> np.ndarray:
        """Number of the function of everything before each element."""
        blocks = np.append(numbers, np.zeros(-len(numbers) % block, np.uint8)).reshape(-1, block).T.copy()
        out = np.zeros_like(blocks)
        for k in range(1, block):
            out[k] = then[out[k - 1], blocks[k - 1]]
        if out.shape[1] > 1:
            before = scan(then[out[-1], blocks[-1]])
            out = then[before[None, :], out]
        return out.T.reshape(-1)[: len(numbers)]

    return functions[scan(numbers), _DONE]


def character_classes() -> np.ndarray:
    """0 letter, 1 number, 2 other, 3 white space, by code point."""
    classes = np.full(sys.maxunicode + 1, 2, dtype=np.uint8)
    for code in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LN":
            classes[code] = "LN".index(kind)
    classes[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = 3
    return classes


def slice_starts(codes: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Whether a slice begins at each character of texts that stand at ``offsets``."""
    count = len(codes)
    if not count:
        return np.zeros(0, dtype=bool)
    kinds = classes[codes]
    first = np.zeros(count + 3, dtype=bool)
    first[offsets] = True
    next_kind = np.append(kinds[1:], 3)
    next_kind[first[1 : count + 1]] = 3
    spaces = kinds == 3
    kinds[spaces] = np.where(next_kind[spaces] == 3, _SPACES, np.where(codes[spaces] == 0x20, _SPACE, _BREAK))
    quotes = np.flatnonzero(codes == 0x27)
    ahead = np.append(codes, [0, 0])
    one, two = ahead[quotes + 1], ahead[quotes + 2]
    inside = ~first[quotes + 1]
    kinds[quotes[inside & np.isin(one, [ord(c) for c in "stmd"])]] = _SHORT
    pairs = np.zeros(len(quotes), dtype=bool)
    for a, b in ("re", "ve", "ll"):
        pairs |= (one == ord(a)) & (two == ord(b))
    kinds[quotes[inside & ~first[quotes + 2] & pairs]] = _LONG
    kinds[first[:count]] += _FIRST_IN_TEXT
    following, begins = _transitions()
    functions, own, then = _compositions(following)
    return begins[kinds, _states_before(own[kinds], functions, then)]


def read_ranks(path: str) -> SimpleNamespace:
    """Vocabulary of a rank file: token bytes by id, and the id of every mergeable pair."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    pairs = {
        ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
        for token, rank in ranks.items() for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    }
    keys = np.fromiter(pairs, np.int64, len(pairs))
    order = np.argsort(keys)
    byte_pairs = np.full((256, 256), _NO_RANK, dtype=np.int32)
    for token, rank in ranks.items():
        if len(token) == 2:
            byte_pairs[token[0], token[1]] = rank
    return SimpleNamespace(
        tokens=tokens, byte_pairs=byte_pairs, single=np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32),
        pairs=keys[order], merged=np.fromiter(pairs.values(), np.int32, len(pairs))[order], known={},
    )


def _pair_ranks(vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    keys = left.astype(np.int64) << 32 | right
    at = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
    return np.where(vocabulary.pairs[at] == keys, vocabulary.merged[at], _NO_RANK)


def _merge_all(vocabulary, slices: list[bytes]) -> list[bytes]:
    """Token ids (32 bits each) of many slices, merged side by side: one pair of each slice at a time,
    that of the lowest rank, the leftmost first."""
    sizes = np.fromiter(map(len, slices), np.int64, len(slices))
    data = np.frombuffer(b"".join(slices), np.uint8)
    ids, starts = vocabulary.single[data], np.cumsum(sizes) - sizes
    ranks = np.append(vocabulary.byte_pairs[data[:-1], data[1:]], _NO_RANK)
    ranks[starts[1:] - 1] = _NO_RANK
    out: list = [None] * len(slices)
    open_slices = np.arange(len(slices))
    while len(open_slices):
        least = np.minimum.reduceat(ranks, starts)
        ended = least == _NO_RANK
        if ended.any():
            done = np.repeat(ended, sizes)
            merged, ends = ids[done].tobytes(), 4 * np.cumsum(sizes[ended])
            for at, start, end in zip(open_slices[ended].tolist(), (ends - 4 * sizes[ended]).tolist(), ends.tolist()):
                out[at] = merged[start:end]
            ids, ranks, sizes = ids[~done], ranks[~done], sizes[~ended]
            open_slices, least, starts = open_slices[~ended], least[~ended], np.cumsum(sizes) - sizes
            if not len(open_slices):
                break
        hits = np.flatnonzero(ranks == np.repeat(least, sizes))
        hits = hits[np.searchsorted(hits, starts)]
        ids[hits] = least
        ranks[hits] = ranks[hits + 1]
        keep = np.ones(len(ids), dtype=bool)
        keep[hits + 1] = False
        ids, ranks = ids[keep], ranks[keep]
        order = np.arange(len(hits))
        hits, starts, sizes = hits - order, starts - order, sizes - 1
        right, left = hits[hits < starts + sizes - 1], hits[hits > starts] - 1
        for at in (right, left):
            ranks[at] = _pair_ranks(vocabulary, ids[at], ids[at + 1])
    return out


def _merge_long(vocabulary, piece: bytes) -> bytes:
    """Token ids (32 bits each) of one slice, by a queue of its pairs: no slower per byte for long ones."""
    ids = vocabulary.single[np.frombuffer(piece, np.uint8)]
    ranks = _pair_ranks(vocabulary, ids[:-1], ids[1:]).tolist()
    ids = ids.tolist()
    after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    queue = [(rank, at) for at, rank in enumerate(ranks) if rank != _NO_RANK]
    ranks.append(_NO_RANK)
    heapq.heapify(queue)
    while queue:
        rank, at = heapq.heappop(queue)
        if ranks[at] != rank:
            continue
        gone = after[at]
        ids[at], ids[gone], ranks[gone] = rank, -1, _NO_RANK
        after[at] = after[gone]
        if after[at] < len(ids):
            before[after[at]] = at
        for left in (before[at], at):
            if left >= 0:
                right = after[left]
                ranks[left] = _NO_RANK
                if right < len(ids):
                    ranks[left] = int(_pair_ranks(vocabulary, np.array([ids[left]]), np.array([ids[right]]))[0])
                if ranks[left] != _NO_RANK:
                    heapq.heappush(queue, (ranks[left], left))
    return np.array([token for token in ids if token >= 0], np.int32).tobytes()


def _encode_slices(vocabulary, slices: list[bytes]) -> np.ndarray:
    """Token ids of all slices in order; distinct slices are merged once while the cache lasts."""
    known = vocabulary.known
    if len(known) > _CACHED_SLICES:
        known.clear()
    new = list(set(slices).difference(known))
    if short := [piece for piece in new if len(piece) <= 64]:
        known.update(zip(short, _merge_all(vocabulary, short)))
    known.update((piece, _merge_long(vocabulary, piece)) for piece in new if len(piece) > 64)
    return np.frombuffer(b"".join(map(known.__getitem__, slices)), np.int32)


def encode(docs: DataFrame, ranks_path: str | None = None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``token_ends`` of every whole text.

    ``token_ends`` holds the byte offset in the UTF-8 text at which each token ends, so
    any run of tokens can be traced to the text.  ``ranks_path`` names a rank file on the
    machine that starts the job (default: ``byte_bpe_50k.tiktoken`` in the folder
    ``TOKENIZER_DIR``).  Special tokens are ordinary text.

    Null or empty texts have no tokens; repeated rows are encoded alike; an empty table
    gives an empty result.  Other columns are passed through, but those named like a
    result are replaced.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    shared = docs.sparkSession.sparkContext.broadcast((read_ranks(path), character_classes()))
    own = [field.name for field in docs.schema.fields if field.name not in ("token_ids", "token_ends")]

    def encode_batches(batches):
        vocabulary, classes = shared.value
        sizes = np.fromiter(map(len, vocabulary.tokens), np.int64, len(vocabulary.tokens))
        for batch in arrays.chunks(batches, text_column):
            data, offsets = arrays.text_bytes(batch.column(text_column))
            raw = data.tobytes()
            heads = np.flatnonzero((data & 0xC0) != 0x80)
            codes = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), "<u4")
            starts = heads[slice_starts(codes, np.searchsorted(heads, offsets), classes)]
            cuts = [*starts.tolist(), len(raw)]
            ids = _encode_slices(vocabulary, [raw[a:b] for a, b in zip(cuts, cuts[1:])])
            ends = np.cumsum(sizes[ids])
            rows = np.searchsorted(ends, offsets, side="right")
            rows[0] = 0
            lists = pa.array(rows, pa.int32())
            counts = np.diff(rows)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(name) for name in own), pa.ListArray.from_arrays(lists, pa.array(ids)),
                    pa.ListArray.from_arrays(lists, pa.array((ends - np.repeat(offsets[:-1], counts)).astype(np.int32))),
                ],
                names=[*own, "token_ids", "token_ends"],
            )

    kept = docs.select(*(f"`{name}`" for name in own))
    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([*kept.schema, T.StructField("token_ids", numbers), T.StructField("token_ends", numbers)])
    return kept.mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``token_ids`` stand for, in place of
    ``token_ids`` and ``token_ends``.  Null ids give null bytes."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(path).tokens)
    kept = encoded.drop("token_ids", "token_ends", "decoded")
    own = kept.columns

    def decode_batches(batches):
        tokens = shared.value
        for batch in batches:
            texts = [
                b"".join(map(tokens.__getitem__, row.values.to_pylist())) if row.is_valid else None
                for row in batch.column("token_ids")
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in own), pa.array(texts, pa.binary())],
                names=[*own, "decoded"],
            )

    schema = T.StructType([*kept.schema, T.StructField("decoded", T.BinaryType())])
    return encoded.select(*kept.columns, "token_ids").mapInArrow(decode_batches, schema)
