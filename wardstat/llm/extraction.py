"""Main text of web pages: a linear-chain conditional random field over the leaf blocks of the DOM.

Each leaf block is labelled as main text or not. What a block says about itself (its
ancestors' tags and class names, its share of link text, its length) gives the state
scores; transition weights let neighbours decide together. Viterbi finds the best labelling.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wardstat.llm.labelled_pages import LABEL, labelled_pages

#: Comments and declarations, elements whose content isn't text, and tags. Only scripts and styles
#: run to the end of the page if nothing closes them. In a tag, a quote opens a value only behind ``=``.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<unseen>template|svg|iframe)(?=[\s/>])(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+(?<!/)>(?:(?!<(?P=unseen)[\s/>]).)*?</(?P=unseen)\s*>"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements that flow inside a line of text and don't end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr br "
    "math semantics annotation mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle merror mpadded mphantom menclose maction "
    "msub msup msubsup munder mover munderover mmultiscripts mprescripts none mtable mtr mtd svg".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same kind ends.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
_ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav "
    "ol p pre section table ul".split()
)


@dataclass
class Block:
    """Text between two block borders, with the tag and the class and id names of each ancestor."""

    text: str
    ancestors: tuple[tuple[str, tuple[str, ...]], ...]
    link_chars: int = 0


def _singular(word: str) -> str:
    """``ads`` and ``ad`` say the same."""
    return word[:-1] if len(word) > 2 and word.endswith("s") and not word.endswith("ss") else word


def leaf_blocks(page: str) -> list[Block]:
    """The leaf blocks with text, in page order. Character references are decoded, white space becomes one space."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    at, links, linked = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, tuple(x for x in stack if x[0] not in _INLINE), min(linked, len(text))))
        parts.clear()
        linked = 0

    for match in _MARKUP.finditer(page):
        if match.start() > at:
            parts.append(page[at : match.start()])
            linked += links * (match.start() - at)
        at = match.end()
        name = match["name"]
        if name is None:
            continue
        name = name.lower()
        if name in ("br", "annotation"):
            parts.append(" ")
        if name in _INLINE:
            links = max(0, links + (-1 if match["end"] else 1)) if name == "a" else links
            continue
        end_block()
        links = 0
        if match["end"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
            continue
        if name in _ENDS_P and stack and stack[-1][0] == "p":
            stack.pop()
        if stack and stack[-1][0] in _CLOSES.get(name, ()):
            stack.pop()
        if name not in _VOID:
            names = " ".join(_NAMES.findall(match["attributes"])).lower()
            stack.append((name, tuple(_singular(word) for word in re.findall(r"[a-z]+", names))))
    if at < len(page):
        parts.append(page[at:])
    end_block()
    return blocks


def _place_features(ancestors: tuple[tuple[str, tuple[str, ...]], ...]) -> set[str]:
    features = {"any"}
    for tag, names in ancestors:
        features.add(f"in <{tag}>")
        features.update(f"in {name}" for name in names)
    if ancestors:
        features.add(f"is <{ancestors[-1][0]}>")
    return features


def _text_features(block: Block) -> set[str]:
    words = block.text.count(" ") + 1
    features = {f"words {min(5, words.bit_length())}", f"links {4 * block.link_chars // len(block.text)}"}
    if block.text[-1] in ".!?…:\"”»":
        features.add("ends like a sentence")
    if "©" in block.text or "all rights reserved" in block.text.lower():
        features.add("copyright")
    return features


@dataclass
class PageModel:
    """Weights of the field for two labels: 0 for the rest of the page, 1 for main text."""

    weights: dict[str, float]
    transitions: np.ndarray
    _places: dict = field(default_factory=dict, repr=False)

    def _score(self, block: Block) -> float:
        place = self._places.get(block.ancestors)
        if place is None:
            if len(self._places) > 50_000:
                self._places.clear()
            place = self._places[block.ancestors] = sum(self.weights.get(f, 0.0) for f in _place_features(block.ancestors))
        return place + sum(self.weights.get(f, 0.0) for f in _text_features(block))

    def label(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels, by Viterbi."""
        (rest_rest, rest_main), (main_rest, main_main) = self.transitions.tolist()
        rest, main, back = 0.0, 0.0, []
        for k, block in enumerate(blocks):
            if k:
                from_rest, from_main = main_rest + main > rest_rest + rest, main_main + main > rest_main + rest
                rest, main = max(rest_rest + rest, main_rest + main), max(rest_main + rest, main_main + main)
                back.append((from_rest, from_main))
            main += self._score(block)
        state, labels = main > rest, []
        for k in range(len(blocks) - 1, -1, -1):
            labels.append(state)
            if k:
                state = back[k - 1][state]
        return labels[::-1]


def train_page_model(pages: Iterable[tuple[list[Block], list[bool]]], steps: int = 300, penalty: float = 0.02) -> PageModel:
    """Fit the field to labelled pages: gradient ascent on the penalised log-likelihood.

    All pages run through the forward and backward passes together, padded to the longest.
    """
    pages = [(blocks, labels) for blocks, labels in pages if blocks]
    index: dict[str, int] = {}
    length = max(len(blocks) for blocks, _ in pages)
    cells = [[sorted(index.setdefault(f, len(index)) for f in sorted(_place_features(b.ancestors) | _text_features(b))) for b in blocks] for blocks, _ in pages]
    x = np.zeros((len(pages), length, len(index)))
    y = np.zeros((len(pages), length), int)
    there = np.zeros((len(pages), length), bool)
    for p, (blocks, labels) in enumerate(pages):
        for k, label in enumerate(labels):
            x[p, k, cells[p][k]] = 1
            y[p, k], there[p, k] = label, True
    w, t = np.zeros(len(index)), np.zeros((2, 2))
    w_square, t_square = np.full(len(index), 1e-6), np.full((2, 2), 1e-6)
    both = there[:, 1:] & there[:, :-1]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][both], y[:, 1:][both]), 1)
    for _ in range(steps):
        state = np.stack([np.zeros(x.shape[:2]), x @ w], -1)
        forward, backward = np.zeros_like(state), np.zeros_like(state)
        forward[:, 0] = state[:, 0]
        for k in range(1, length):
            forward[:, k] = np.where(there[:, k, None], np.logaddexp.reduce(forward[:, k - 1, :, None] + t, 1) + state[:, k], forward[:, k - 1])
        total = np.logaddexp.reduce(forward[:, -1], 1)
        for k in range(length - 2, -1, -1):
            backward[:, k] = np.where(there[:, k + 1, None], np.logaddexp.reduce(t + (state[:, k + 1] + backward[:, k + 1])[:, None], 2), 0)
        main = np.exp(forward[..., 1] + backward[..., 1] - total[:, None])
        pair = np.exp(forward[:, :-1, :, None] + t + (state[:, 1:] + backward[:, 1:])[:, :, None] - total[:, None, None, None])
        w_step = np.einsum("pk,pkf->f", (y - main) * there, x) - penalty * w
        t_step = seen - (pair * both[..., None, None]).sum((0, 1)) - penalty * t
        w_square, t_square = w_square + w_step**2, t_square + t_step**2
        w, t = w + 0.3 * w_step / np.sqrt(w_square), t + 0.3 * t_step / np.sqrt(t_square)
    return PageModel({name: float(w[k]) for name, k in index.items()}, t)


def shipped_training_pages() -> Iterator[tuple[list[Block], list[bool]]]:
    """The labelled pages that come with the package, as blocks and labels; the label isn't among the features."""
    for page in labelled_pages():
        blocks = leaf_blocks(page)
        labels = [any(LABEL in names for _, names in block.ancestors) for block in blocks]
        for block in blocks:
            block.ancestors = tuple((tag, tuple(n for n in names if n != LABEL)) for tag, names in block.ancestors)
        yield blocks, labels


def main_text(page: str | None, model: PageModel) -> str:
    """The main blocks of a page, joined by an empty line."""
    blocks = leaf_blocks(page or "")
    return "\n\n".join(block.text for block, main in zip(blocks, model.label(blocks)) if main)


def extract_pages(pages: DataFrame, model: PageModel) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text.

    NULL, an empty page and one without main text give an empty text. Broken and cut-off
    markup is read as far as it goes. Other columns pass through; one named ``text`` is
    replaced.
    """
    kept = [c for c in pages.columns if c.lower() not in ("html", "text")]
    pages = pages.select(*(F.col(f"`{c}`") for c in kept), F.col("html").alias("text"))
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                texts = pa.array([main_text(page.as_py(), shared.value) for page in rows.column(len(kept))], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], texts], rows.schema.names)

    return pages.mapInArrow(extract, pages.schema)
