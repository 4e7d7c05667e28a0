"""Main text of web pages by a recurrent labeller of text blocks.

A page becomes the sequence of its text blocks.  Each block enters a bidirectional LSTM
as the sum of hashed vectors of its tag path (tags, classes, ids and roles), the mean of
its hashed word vectors, its length and its share of link text, so every decision sees
the whole page.  The weights are trained here, in numpy, on a bounded sample of pages
that mark their article; there, sections are renamed, and sections that the pages lack
are put in, so that the network learns the names that pages in general use.
"""

from __future__ import annotations

import zlib
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm import arrays

_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("head script style template noscript title svg iframe select button textarea object".split())
_IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
_CLOSED_BY_NEXT = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}

ARTICLE_NAMES = (
    "article", "main", "div content", "div article body", "div post", "div entry content", "section story",
    "div main content", "div role main", "div text", "section", "div",
)
OTHER_NAMES = (
    "nav", "nav menu", "div menu", "ul menu", "div navbar", "div breadcrumbs", "header", "div header", "div masthead",
    "footer", "div footer", "div copyright", "aside", "aside sidebar", "div sidebar", "div widget", "div related",
    "div notice", "div cookie notice", "div cookie banner", "div consent", "div alert", "div ad", "div ads", "div advert",
    "div advertisement", "div sponsored", "div promo", "form", "form search", "form newsletter", "div subscribe",
    "div login", "div share", "div social", "section comments", "div comments", "div comment", "ol comments", "div replies",
)
_PATH_BITS, _WORD_BITS, _PATH_SIZE, _WORD_SIZE, _STATE = 12, 12, 12, 4, 8
_INPUT = _PATH_SIZE + _WORD_SIZE + 2


class _Blocks(HTMLParser):
    """Text blocks of a page: (path names, text, characters inside links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.unseen = self.links = self.linked = 0
        self.text: list[str] = []

    def _end_block(self):
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                path = tuple(name for tag, names in self.open if tag not in _INLINE for name in names)
                self.blocks.append((path, text, self.linked))
            self.text, self.linked = [], 0

    def _pop(self, tag: str):
        while True:
            last = self.open.pop()[0]
            self.unseen -= last in _UNSEEN
            self.links -= last == "a"
            if last == tag:
                return

    def _leave_head(self):
        """An open head ends, also without its end tag, where anything begins that it cannot hold."""
        if self.open and self.open[-1][0] == "head":
            self._pop("head")

    def handle_starttag(self, tag, attrs):
        if tag not in _IN_HEAD:
            self._leave_head()
        if tag == "br":
            self.text.append(" ")
            return
        if tag not in _INLINE:
            self._end_block()
        if tag in _CLOSED_BY_NEXT:
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in _CLOSED_BY_NEXT[tag].split():
                    self._pop(self.open[at][0])
                    break
                if self.open[at][0] not in _INLINE:
                    break
        if tag not in _VOID:
            names = [tag]
            for key, value in attrs:
                if key in ("class", "id", "role") and value:
                    names += value.lower().replace("-", " ").replace("_", " ").split()
            self.open.append((tag, tuple(names)))
            self.unseen += tag in _UNSEEN
            self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in ("script", "style"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self._end_block()
        if any(tag == other for other, _ in self.open):
            self._pop(tag)

    def handle_data(self, data):
        if not data.isspace():
            self._leave_head()
        if not self.unseen:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def text_blocks(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """Visible text blocks in page order, character references decoded, white space as one space."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.blocks


def _features(pages: list[list]) -> dict[str, np.ndarray]:
    """Hashed path names and words of all blocks of all pages, with offsets, and two measures."""
    blocks = [block for page in pages for block in page]
    known: dict[str, int] = {}
    paths = [[known.setdefault(n, zlib.crc32(n.encode("utf-8", "replace")) >> (32 - _PATH_BITS)) for n in ("", *path)] for path, _, _ in blocks]
    data, offsets = arrays.text_bytes(pa.array([text for _, text, _ in blocks], pa.string()))
    starts, ends, first = arrays.spans(~arrays.WHITE_SPACE[data], offsets)
    sizes = np.array([len(text) for _, text, _ in blocks], dtype=np.float32)
    linked = np.array([linked for _, _, linked in blocks], dtype=np.float32)
    return {
        "names": np.array([n for path in paths for n in path], dtype=np.int64),
        "name_counts": np.array([len(path) for path in paths], dtype=np.int64),
        "words": (arrays.span_hashes(arrays.LOWER[data], starts, ends) >> np.uint64(64 - _WORD_BITS)).astype(np.int64),
        "word_counts": np.diff(first),
        "measures": np.stack([np.log1p(sizes) / 5, np.minimum(linked / np.maximum(sizes, 1), 1)], axis=1),
    }


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def _inputs(weights: dict, f: dict) -> np.ndarray:
    """Vector of every block, and a row of zeros for the place after a page."""
    out = np.zeros((len(f["measures"]) + 1, _INPUT), dtype=np.float32)
    out[:-1, :_PATH_SIZE] = np.add.reduceat(weights["names"][f["names"]], _starts(f["name_counts"]), axis=0)
    words = np.add.reduceat(weights["words"][f["words"]], _starts(f["word_counts"]), axis=0)
    out[:-1, _PATH_SIZE:-2] = words / f["word_counts"][:, None]
    out[:-1, -2:] = f["measures"]
    return out


def _layout(counts: np.ndarray) -> np.ndarray:
    """Block numbers by (place in page, page), the number of all blocks where a page has ended."""
    places = np.arange(counts.max(initial=0))[:, None]
    return np.where(places < counts, _starts(counts) + places, counts.sum())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * 0.5) * 0.5 + 0.5


def _run(weights: dict, way: str, inputs: np.ndarray, layout: np.ndarray, trace: list | None = None) -> np.ndarray:
    """LSTM states of one direction at every block."""
    gates = inputs @ weights[f"{way}_in"] + weights[f"{way}_bias"]
    matrix, n = weights[f"{way}_state"], _STATE
    state = cell = np.zeros((layout.shape[1], n), dtype=np.float32)
    out = np.zeros((len(inputs), n), dtype=np.float32)
    for at in layout if way == "ahead" else layout[::-1]:
        here = (at < len(inputs) - 1)[:, None]
        given = gates[at] + state @ matrix
        take, keep, show = np.split(_sigmoid(given[:, : 3 * n]), 3, axis=1)
        new = np.tanh(given[:, 3 * n :])
        next_cell = np.where(here, keep * cell + take * new, cell)
        squashed = np.tanh(next_cell)
        if trace is not None:
            trace.append((at, here, state, cell, take, keep, show, new, squashed))
        cell = next_cell
        state = np.where(here, show * squashed, state)
        out[at] = state
    return out


def _gradients(weights: dict, f: dict, layout: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    inputs, n = _inputs(weights, f), _STATE
    traces: dict[str, list] = {"ahead": [], "back": []}
    states = np.concatenate([_run(weights, way, inputs, layout, traces[way]) for way in traces], axis=1)
    error = np.append(_sigmoid(states[:-1] @ weights["out"] + weights["bias"][0]) - labels, 0).astype(np.float32) / len(labels)
    grads = {"out": states.T @ error, "bias": error.sum(keepdims=True)}
    d_inputs = np.zeros_like(inputs)
    for way, part in (("ahead", slice(0, n)), ("back", slice(n, 2 * n))):
        matrix, own = weights[f"{way}_state"], weights["out"][part]
        d_gates, d_matrix = np.zeros((len(inputs), 4 * n), dtype=np.float32), np.zeros_like(matrix)
        d_state = d_cell = np.zeros((layout.shape[1], n), dtype=np.float32)
        for at, here, state, cell, take, keep, show, new, squashed in reversed(traces[way]):
            total = d_state + error[at][:, None] * own
            inner = np.where(here, total, 0)
            through = d_cell + inner * show * (1 - squashed**2)
            moved = np.where(here, through, 0)
            d_given = np.concatenate([
                moved * new * take * (1 - take), moved * cell * keep * (1 - keep),
                inner * squashed * show * (1 - show), moved * take * (1 - new**2),
            ], axis=1)
            d_gates[at] = d_given
            d_matrix += state.T @ d_given
            d_state = np.where(here, 0, total) + d_given @ matrix.T
            d_cell = np.where(here, through * keep, through)
        d_gates[-1] = 0
        grads |= {f"{way}_in": inputs.T @ d_gates, f"{way}_state": d_matrix, f"{way}_bias": d_gates.sum(axis=0)}
        d_inputs += d_gates @ weights[f"{way}_in"].T
    grads |= {"names": np.zeros_like(weights["names"]), "words": np.zeros_like(weights["words"])}
    np.add.at(grads["names"], f["names"], np.repeat(d_inputs[:-1, :_PATH_SIZE], f["name_counts"], axis=0))
    words = d_inputs[:-1, _PATH_SIZE:-2] / f["word_counts"][:, None]
    np.add.at(grads["words"], f["words"], np.repeat(words, f["word_counts"], axis=0))
    return grads


def _renamed(page: list, others: list, draw: np.random.Generator) -> tuple[list, list[int]]:
    """A training page: its sections under names drawn anew, more sections put in around the
    article and inside it, and whether each block is main text."""

    def section(names: tuple[str, ...], within: tuple[str, ...]) -> list:
        name = tuple(names[draw.integers(len(names))].split())
        wrap = ("div",) * int(draw.integers(3))
        chosen = [others[k] for k in draw.integers(len(others), size=draw.integers(1, 6))]
        return [((*within, *wrap, *name, *(("p",) if draw.random() < 0.5 else ())), text, linked if draw.random() < 0.5 else 0)
                for _, text, linked in chosen]

    own = tuple(ARTICLE_NAMES[draw.integers(len(ARTICLE_NAMES))].split())
    blocks, labels, outer = [], [], {}
    inside = [k for k, (path, _, _) in enumerate(page) if "article" in path or "main" in path]
    breaks = set(draw.choice([inside[0], *inside], size=2).tolist()) | {inside[-1] + 1} if inside else set()
    for k, (path, text, linked) in enumerate([*page, ((), "", 0)]):
        if k in breaks and draw.random() < 0.6:
            added = section(OTHER_NAMES, ("html", "body", *(own if k != inside[0] and draw.random() < 0.5 else ())))
            blocks += added
            labels += [0] * len(added)
        if not text:
            continue
        if main := k in inside:
            cut = max(at for at, name in enumerate(path) if name in ("article", "main"))
            path = (*path[:cut], *own, *path[cut + 1 :]) if draw.random() < 0.98 else path
        elif draw.random() < 0.5 and len(path) > 2:
            name = outer.setdefault(path, OTHER_NAMES[draw.integers(len(OTHER_NAMES))])
            path = (*path[:2], *name.split(), *path[3:])
        blocks.append((path, text, linked))
        labels.append(int(main))
    return blocks, labels


def train(pages: list[str], steps: int = 160, batch: int = 24, rate: float = 0.01, seed: int = 7) -> dict[str, np.ndarray]:
    """Weights learned from pages that mark their article with ``article`` or ``main``."""
    draw = np.random.default_rng(seed)
    shapes = {"names": (1 << _PATH_BITS, _PATH_SIZE), "words": (1 << _WORD_BITS, _WORD_SIZE), "out": (2 * _STATE,), "bias": (1,)}
    for way in ("ahead", "back"):
        shapes |= {f"{way}_in": (_INPUT, 4 * _STATE), f"{way}_state": (_STATE, 4 * _STATE), f"{way}_bias": (4 * _STATE,)}
    weights = {name: (0.2 * draw.normal(size=shape)).astype(np.float32) for name, shape in shapes.items()}
    parsed = [page for page in map(text_blocks, pages) if any({"article", "main"} & set(path) for path, _, _ in page)]
    others = [block for page in parsed for block in page if not {"article", "main"} & set(block[0])] or [((), "menu", 4)]
    moments = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in weights.items()}
    for step in range(1, steps + 1 if parsed else 1):
        chosen = [_renamed(parsed[k], others, draw) for k in draw.integers(len(parsed), size=batch)]
        counts = np.array([len(labels) for _, labels in chosen])
        labels = np.array([label for _, own in chosen for label in own], dtype=np.float32)
        for name, grad in _gradients(weights, _features([blocks for blocks, _ in chosen]), _layout(counts), labels).items():
            mean, square = moments[name]
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad**2 - square)
            weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return weights


def main_texts(weights: dict, pages: list[str | None]) -> list[str]:
    """Main text of every page: its blocks labelled as such, one a line."""
    parsed = [text_blocks(page) for page in pages]
    out = [""] * len(pages)
    full = sorted((k for k, page in enumerate(parsed) if page), key=lambda k: len(parsed[k]))
    while full:  # pages of similar length together, so that few places stay empty
        group = [k for k in full if len(parsed[k]) <= 2 * len(parsed[full[0]])]
        full = full[len(group) :]
        chosen = [parsed[k] for k in group]
        counts = np.array(list(map(len, chosen)))
        inputs, layout = _inputs(weights, _features(chosen)), _layout(counts)
        states = np.concatenate([_run(weights, way, inputs, layout) for way in ("ahead", "back")], axis=1)
        main = iter((states[:-1] @ weights["out"] + weights["bias"][0] > 0).tolist())
        for k, page in zip(group, chosen):
            out[k] = "\n".join(text for (_, text, _), keep in zip(page, main) if keep)
    return out


def learn_blocks(pages: DataFrame, html_column: str = "html", sample_rows: int = 300) -> dict[str, np.ndarray]:
    """Weights learned from at most ``sample_rows`` pages, chosen by a hash of their html."""
    html = F.col(html_column)
    marked = pages.filter(html.rlike("(?i)<(article|main)[ >]")).select(html.alias("html"), F.xxhash64(html).alias("order"))
    sample = marked.orderBy("order", "html").limit(sample_rows).select("html").toArrow()
    return train(sample.column("html").to_pylist())


def extract_main_text(pages: DataFrame, weights: dict[str, np.ndarray], html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of every whole page.

    Null or empty html, or a page without main text: an empty text.  Broken markup is read
    as browsers do in the common cases.  Repeated rows are treated alike; an empty table
    gives an empty result.  Other columns are passed through, but for one named ``text``,
    which is replaced.
    """
    own = [field for field in pages.schema.fields if field.name != "text"]
    names = [field.name for field in own]
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def extract(batches):
        for batch in arrays.chunks(batches, html_column):
            texts = main_texts(shared.value, batch.column(html_column).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(texts, pa.string())], names=[*names, "text"]
            )

    return pages.select(*(f"`{name}`" for name in names)).mapInArrow(
        extract, T.StructType([*own, T.StructField("text", T.StringType())])
    )
