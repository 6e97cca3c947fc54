"""Language identification in two steps: the language family, then the language within it.

Each step is a set of one-versus-one linear support vector machines on the relative
frequencies of hashed byte 1- to 3-grams of the lower-cased text. Splitting by family
keeps each machine to languages that are truly alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from wardstat.llm.arrays import text_chunks

#: Hashed n-gram features.
FEATURES = 1 << 12

#: Languages by family, as ISO 639-1 codes. Any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "an ca co es fr gl it la lb oc pt rm ro sc",
    "slavic": "be bg bs cs hr mk pl ru sh sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd gv kw",
    "uralic": "et fi hu se",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "iranian": "fa ku ps tg",
    "indic": "as bn gu hi mr ne or pa sa sd si ur",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt ti",
    "bantu": "rw sn st sw tn xh zu",
    "austronesian": "fj id jv mg mi ms sm su tl to",
    "sinitic": "yue zh",
}


def family_of(language: str) -> str:
    code = language.lower().replace("_", "-").partition("-")[0]
    return next((family for family, codes in FAMILIES.items() if code in codes.split()), language)


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(feature of the n-gram from each byte on, whether it ends within its text) for n = 1, 2, 3."""
    x = data.astype(np.uint32)
    text_end = np.repeat(offsets[1:], np.diff(offsets))
    code = np.zeros(len(x), np.uint32)
    for n, factor in enumerate((2654435761, 2246822519, 3266489917)):
        shifted = np.zeros_like(x)
        shifted[: len(x) - n] = x[n:] + np.uint32(1)
        code = (code ^ (shifted * np.uint32(factor))) * np.uint32(0x9E3779B1)
        yield code >> np.uint32(20), np.arange(len(x)) + n < text_end


def frequencies(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Relative n-gram frequencies, one row per text."""
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    total = np.zeros((len(offsets) - 1) * FEATURES)
    for features, inside in _grams(data, offsets):
        total += np.bincount(texts[inside] * FEATURES + features[inside], minlength=len(total))
    return total.reshape(-1, FEATURES) / np.maximum(np.diff(offsets), 1)[:, None]


@dataclass
class PairwiseMachines:
    """One-versus-one linear machines; ``weights`` has a column per pair of classes."""

    classes: list[str]
    weights: np.ndarray
    bias: np.ndarray

    @property
    def pairs(self) -> list[tuple[int, int]]:
        return list(combinations(range(len(self.classes)), 2))

    def decide(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(class index, confidence) per row of pair margins: most pairs won, then the larger sum of margins."""
        if len(self.classes) == 1:
            return np.zeros(len(margins), int), np.ones(len(margins))
        sure = 1 / (1 + np.exp(-np.clip(2 * margins, -50, 50)))
        votes, belief = np.zeros((len(margins), len(self.classes))), np.zeros((len(margins), len(self.classes)))
        for k, (a, b) in enumerate(self.pairs):
            votes[:, a] += margins[:, k] >= 0
            votes[:, b] += margins[:, k] < 0
            belief[:, a] += sure[:, k]
            belief[:, b] += 1 - sure[:, k]
        belief /= len(self.classes) - 1
        best = np.argmax(votes + belief / 2, axis=1)
        return best, belief[np.arange(len(best)), best]


def train_machines(x: np.ndarray, labels: list[str], penalty: float = 1e-3, steps: int = 400) -> PairwiseMachines:
    """Minimise the hinge loss of each pair by averaged subgradient steps."""
    classes, labels = sorted(set(labels)), np.array(labels)
    scale = 1 / np.sqrt(x.mean(0) + 1e-4)
    columns, bias = [], []
    for a, b in combinations(classes, 2):
        rows = (labels == a) | (labels == b)
        z, y = x[rows] * scale, np.where(labels[rows] == a, 1.0, -1.0)
        share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum())  # both classes weigh the same
        w, c, w_sum, c_sum = np.zeros(z.shape[1]), 0.0, np.zeros(z.shape[1]), 0.0
        for step in range(1, steps + 1):
            wrong = share * y * (y * (z @ w + c) < 1)
            rate = 1 / (penalty * (step + 100))
            w, c = w * (1 - rate * penalty) + rate * (wrong @ z), c + rate * 0.01 * wrong.sum()
            if step > steps // 2:
                w_sum, c_sum = w_sum + w, c_sum + c
        columns.append(w_sum / (steps - steps // 2) * scale)
        bias.append(c_sum / (steps - steps // 2))
    return PairwiseMachines(classes, np.array(columns).T if columns else np.zeros((x.shape[1], 0)), np.array(bias))


@dataclass
class LanguageModel:
    """The machines for families and for the languages of each; without families it knows no language."""

    families: PairwiseMachines | None
    languages: dict[str, PairwiseMachines]

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Most likely language and its score for each text of a chunk of UTF-8 bytes."""
        if self.families is None:
            return ["und"] * (len(offsets) - 1), np.zeros(len(offsets) - 1)
        machines = [self.families, *self.languages.values()]
        weights = np.concatenate([m.weights for m in machines], axis=1)
        margins = np.zeros((len(offsets) - 1, weights.shape[1]))
        grams = [(features, inside) for features, inside in _grams(data, offsets)]
        for k in range(weights.shape[1]):
            column, per_byte = np.ascontiguousarray(weights[:, k]), np.zeros(len(data) + 1)
            for features, inside in grams:
                per_byte[1:] += column[features] * inside
            total = np.cumsum(per_byte)
            margins[:, k] = total[offsets[1:]] - total[offsets[:-1]]
        margins = margins / np.maximum(np.diff(offsets), 1)[:, None] + np.concatenate([m.bias for m in machines])
        cuts = np.cumsum([0, *(m.weights.shape[1] for m in machines)])
        family, score = self.families.decide(margins[:, : cuts[1]])
        names, scores = np.empty(len(family), object), score.copy()
        for k, (name, machine) in enumerate(self.languages.items(), 1):
            rows = np.flatnonzero(np.array(self.families.classes)[family] == name)
            best, sure = machine.decide(margins[rows, cuts[k] : cuts[k + 1]])
            names[rows], scores[rows] = np.array(machine.classes, object)[best], scores[rows] * sure
        return names.tolist(), np.clip(scores, 0, 1)


def train_language_model(labelled: DataFrame, per_language: int = 300) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of a table that also has ``doc_id``.

    Fits on about ``per_language`` documents of each language, chosen by a hash of their
    doc_id, so the sample is bounded whatever the size of the table. Their n-gram
    frequencies are computed on the executors; the driver gets 16 KB per sampled document. Without
    a labelled row, every prediction is ``und``.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(None, {})
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = None
    for language, count in counts.items():
        mine = (F.col("lang") == language) & (draw < int(min(1.0, 1.5 * per_language / count + 1e-4) * 1_000_000))
        chosen = mine if chosen is None else chosen | mine
    order = Window.partitionBy("lang").orderBy(draw, "doc_id", "text")
    sample = labelled.where(chosen).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_language)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_chunks(pc.utf8_lower(batch.column("text")), 250_000):
                for row in range(end - start):
                    part = data[offsets[row] : offsets[row + 1]]
                    vector = frequencies(part, np.array([0, len(part)])).astype("<f4")
                    yield pa.RecordBatch.from_arrays([batch.column("lang").slice(start + row, 1), pa.array([vector.tobytes()])], ["lang", "vector"])

    rows = sample.select("text", "lang").mapInArrow(features, "lang string, vector binary").collect()
    rows.sort(key=lambda r: (r["lang"], r["vector"]))  # the result doesn't depend on the order of arrival
    x = np.stack([np.frombuffer(r["vector"], "<f4") for r in rows])
    languages = [r["lang"] for r in rows]
    families = [family_of(language) for language in languages]
    within = {}
    for name in sorted(set(families)):
        mine = [k for k, family in enumerate(families) if family == name]
        within[name] = train_machines(x[mine], [languages[k] for k in mine])
    return LanguageModel(train_machines(x, families), within)


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole ``text`` alone.

    A text that is NULL or has no letter gets ``und`` and score 0. Other columns pass
    through; columns of the two new names are replaced.
    """
    kept = [c for c in documents.columns if c.lower() not in ("lang_pred", "score")]
    documents = documents.select(*(F.col(f"`{c}`") for c in kept))
    at = next(k for k, c in enumerate(kept) if c.lower() == "text")
    schema = "lang_pred string, score double"
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lower = pc.utf8_lower(batch.column(at))
            letters = pc.fill_null(pc.match_substring_regex(lower, r"\pL"), False).to_numpy(zero_copy_only=False)
            for start, end, data, offsets in text_chunks(lower):
                names, scores = shared.value.predict(data, offsets)
                has = letters[start:end]
                rows = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([n if h else "und" for n, h in zip(names, has)], pa.string()), pa.array(np.where(has, scores, 0.0))],
                    [*rows.schema.names, "lang_pred", "score"],
                )

    fields = StructType([*documents.schema.fields, *StructType.fromDDL(schema).fields])
    return documents.mapInArrow(predict, fields)
