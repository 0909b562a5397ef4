"""The language of each text, and of its parts, by Viterbi over word scores."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .distinct import slices_of
from .labelled import sampled_texts

#: At most so many labelled texts are fitted.
SAMPLE = 6000
GRAMS = 1 << 16
#: What a change of language costs, in units of log likelihood.
SWITCH = 12.0
#: A language uses a script if at least this share of its letters is written in it.
USES = 0.02
UNKNOWN = "und"

#: First code point, last code point, script.
SCRIPTS = [
    (0x0041, 0x024F, "latin"), (0x0370, 0x03FF, "greek"), (0x0400, 0x052F, "cyrillic"), (0x0530, 0x058F, "armenian"),
    (0x0590, 0x05FF, "hebrew"), (0x0600, 0x06FF, "arabic"), (0x0750, 0x077F, "arabic"), (0x0900, 0x097F, "devanagari"),
    (0x0980, 0x09FF, "bengali"), (0x0B80, 0x0BFF, "tamil"), (0x0E00, 0x0E7F, "thai"), (0x10A0, 0x10FF, "georgian"),
    (0x1100, 0x11FF, "hangul"), (0x1E00, 0x1EFF, "latin"), (0x1F00, 0x1FFF, "greek"), (0x3040, 0x30FF, "kana"),
    (0x3400, 0x9FFF, "han"), (0xAC00, 0xD7AF, "hangul"),
]
_NAMES = ["other", *dict.fromkeys(s for _, _, s in SCRIPTS)]
_FIRST = np.array([0, *(a for a, _, _ in SCRIPTS)])
_LAST = np.array([-1, *(b for _, b, _ in SCRIPTS)])
_SCRIPT = np.array([0, *(_NAMES.index(s) for _, _, s in SCRIPTS)])
_letters = np.full(0x110000, -1, np.int8)


def is_letter(points: np.ndarray) -> np.ndarray:
    """Which code points are letters; each is looked up once per worker."""
    known = _letters[points]
    if (known < 0).any():
        new = np.unique(points[known < 0])
        _letters[new] = [unicodedata.category(chr(c))[0] == "L" for c in new.tolist()]
        known = _letters[points]
    return known == 1


def script(points: np.ndarray) -> np.ndarray:
    """The number of each code point's script, 0 outside the ranges."""
    at = np.searchsorted(_FIRST, points, "right") - 1
    return np.where(points <= _LAST[at], _SCRIPT[at], 0)


@dataclass
class Words:
    """The words (runs of letters, lower-cased) of several texts, one text after another."""

    texts: list[str]
    grams: np.ndarray = field(init=False)
    points: np.ndarray = field(init=False)
    starts: np.ndarray = field(init=False)  # of each word, among all letters
    spans: np.ndarray = field(init=False)  # first character and end of each word in its text
    owner: np.ndarray = field(init=False)

    def __post_init__(self):
        lower = [t if len(low := t.lower()) != len(t) else low for t in self.texts]
        sizes = np.array([len(t) + 1 for t in lower], np.int64)
        points = np.frombuffer("".join([t + " " for t in lower]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        letter = is_letter(points)
        held = np.where(letter, points, 0)
        mixed = np.concatenate([[0], held[:-1]]) * 1000003 + held * 8191 + np.concatenate([held[1:], [0]]) * 131
        at = np.flatnonzero(letter)
        self.grams, self.points = ((mixed * 0x9E3779B1 >> 12) & (GRAMS - 1))[at], points[at]
        before = np.concatenate([[False], letter[:-1]]) if len(letter) else letter
        first, last = np.flatnonzero(letter & ~before), np.flatnonzero(~letter & before)
        self.starts = np.searchsorted(at, first)
        text_starts = np.cumsum(sizes) - sizes
        self.owner = np.searchsorted(text_starts, first, "right") - 1
        self.spans = np.stack([first, last], 1) - text_starts[self.owner][:, None]


@dataclass
class Languages:
    """Log likelihoods of hashed letter triples, and the scripts, of each learned language."""

    names: list[str]
    grams: np.ndarray
    scripts: np.ndarray

    @classmethod
    def fit(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> Languages:
        """From each language's counts of letter triples and of scripts."""
        names = sorted(counts)
        grams = np.array([counts[n][0] for n in names], np.float64).reshape(-1, GRAMS) + 0.1
        scripts = np.array([counts[n][1] for n in names], np.float64).reshape(-1, len(_NAMES))
        return cls(names, np.log(grams / grams.sum(1, keepdims=True)).T.astype(np.float32),
                   scripts >= USES * np.maximum(scripts.sum(1, keepdims=True), 1))

    def scores(self, words: Words) -> np.ndarray:
        """Each word's score for each language; languages that do not use its script are out,
        unless none does."""
        total = np.add.reduceat(self.grams[words.grams], words.starts, axis=0)
        fits = self.scripts[:, script(words.points[words.starts])].T
        total[~fits & fits.any(1, keepdims=True)] = -1e9
        return total

    def path(self, scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The best sequence of languages of each text, where a change costs SWITCH.

        All texts advance by one word at a time together, the longest first in line.
        """
        order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        sizes = sizes[order]
        best = np.zeros((len(order), len(self.names)))
        stay = np.ones(scores.shape, bool)
        top = np.zeros(len(scores), np.int64)
        live = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left").tolist()
        for step, n in enumerate(live):
            now, at = best[:n], starts[:n] + step
            if step:
                lead = now.argmax(1)
                floor = now[np.arange(n), lead][:, None] - SWITCH
                stay[at], top[at] = now >= floor, lead
                np.maximum(now, floor, out=now)
            now += scores[at]
        out = np.zeros(len(scores), np.int64)
        state = best.argmax(1)
        for step in range(len(live) - 1, -1, -1):
            n = live[step]
            at = starts[:n] + step
            out[at] = state[:n]
            if step:
                state[:n] = np.where(stay[at, state[:n]], state[:n], top[at])
        return out

    def label(self, texts: list[str]) -> tuple[list, list, list]:
        """For each text: the language of most of its letters, their share, and its spans."""
        words = Words(texts)
        labels, shares, spans = [UNKNOWN] * len(texts), [0.0] * len(texts), [[] for _ in texts]
        if not len(words.starts) or not self.names:
            return labels, shares, spans
        path = self.path(self.scores(words), np.bincount(words.owner, minlength=len(texts)))
        letters = np.diff(np.append(words.starts, len(words.points)))
        held = np.zeros((len(texts), len(self.names)))
        np.add.at(held, (words.owner, path), letters)
        turn = np.flatnonzero(np.concatenate([[True], (np.diff(path) != 0) | (np.diff(words.owner) != 0)]))
        end = np.append(turn[1:], len(path)) - 1
        for text, a, b, name in zip(words.owner[turn].tolist(), words.spans[turn, 0].tolist(), words.spans[end, 1].tolist(), path[turn].tolist()):
            spans[text].append({"start": a, "stop": b, "lang": self.names[name]})
        for text in np.unique(words.owner).tolist():
            most = int(held[text].argmax())
            labels[text], shares[text] = self.names[most], float(held[text, most] / held[text].sum())
        return labels, shares, spans


def fit_languages(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", size: int = SAMPLE) -> Languages:
    """Learn from ``labels`` (key, label) of at most ``size`` documents; rows without key or
    label are left out. The driver gets one row for each language and letter triple."""
    ship_package(docs.sparkSession)
    known = labels.where(F.col(key).isNotNull() & F.col("label").isNotNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for name in dict.fromkeys(names.tolist()):
                words = Words([t or "" for t in batch.column(0).filter(pa.array(names == name)).to_pylist()])
                counts = np.concatenate([np.bincount(words.grams, minlength=GRAMS), np.bincount(script(words.points), minlength=len(_NAMES))])
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], ["label", "at", "n"])

    rows = sampled_texts(docs, known, size, key, text, even=True).mapInArrow(run, "label string, at long, n long").groupBy("label", "at").agg(F.sum("n"))
    counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for label, at, n in rows.collect():
        grams, scripts = counts.setdefault(label, (np.zeros(GRAMS), np.zeros(len(_NAMES))))
        (grams if at < GRAMS else scripts)[at % GRAMS] = n
    return Languages.fit(counts)


def label_languages(docs: DataFrame, model: Languages, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, spans) for every row, from the whole text.

    lang_pred is the language of most letters and score their share; spans are the stretches
    (start, stop in characters, lang) of one language each. A text that is null or has no
    letter is ``und`` with score 0 and no spans. Repeated rows, null keys and further columns
    change nothing; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("lang", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for some in slices_of(batch.column(1)):
                labels, shares, spans = shared.value.label(some.to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(some)), pa.array(labels, pa.string()), pa.array(shares, pa.float64()),
                                                  pa.array(spans, span)], ["doc_id", "lang_pred", "score", "spans"])
                start += len(some)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double, spans array<struct<start:int,stop:int,lang:string>>")
