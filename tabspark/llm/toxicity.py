"""Toxicity by a linear-chain conditional random field over words.

Labels say which documents are toxic, not which words.  A greedy cover finds the word forms that
explain the toxic documents and hardly occur in others; those words are the toxic tokens to learn
from.  A two-state chain (clean, toxic) then weighs each word's form and its neighbours.  Marginals
from the forward-backward algorithm give offending spans.  Their evidence adds up over a document and
is set against its length, since a long clean text meets more of such forms by chance.

Most words carry no sign of toxicity and share one weight, so stretches of them are passed in one
step, by a power of the chain's matrix.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.session import ship_package, table_path

#: Labelled documents to learn from; all documents are scored.
LEARN_DOCS = 6000
#: Toxic documents that a word form has to explain.
MIN_SUPPORT = 6
#: Telling forms that each toxic document should have, if there are so many.
FORMS_PER_DOC = 3
#: What a clean document with a form weighs against a toxic one.
CLEAN_WEIGHT = 0.5
#: Word forms are sorted into classes by the share of toxic documents among those that have them.
SHARES = (0.7, 0.9, 0.98)
CLASSES = len(SHARES) + 2
WINDOW = 32
WORD = re.compile(r"[^\W\d_]+")
REMEMBERED = 1_000_000


def _forms(word: str) -> tuple[str, ...]:
    """The word itself and its beginnings."""
    return (word, *(word[:n] + "*" for n in (3, 4, 5, 6) if len(word) >= n))


def _telling_forms(toxic: list[set[str]], clean: Iterable[set[str]]) -> dict[str, int]:
    """Word forms that mark toxic documents, with a class from 1 up: how surely."""
    having: dict[str, list[int]] = {}
    for i, words in enumerate(toxic):
        for form in {f for w in words for f in _forms(w)}:
            having.setdefault(form, []).append(i)
    having = {f: docs for f, docs in having.items() if len(docs) >= MIN_SUPPORT}
    in_clean: Counter[str] = Counter()
    for words in clean:
        in_clean.update({f for w in words for f in _forms(w)}.intersection(having))
    gain = {f: len(docs) - CLEAN_WEIGHT * in_clean[f] for f, docs in having.items()}
    forms_of: list[list[str]] = [[] for _ in toxic]
    for form, docs in having.items():
        for i in docs:
            forms_of[i].append(form)
    wanted, found = [FORMS_PER_DOC] * len(toxic), {}
    while gain:
        best = max(gain, key=lambda f: (gain[f], len(having[f]), f))
        if gain[best] < MIN_SUPPORT:
            break
        found[best] = 1 + int(np.searchsorted(SHARES, len(having[best]) / (len(having[best]) + in_clean[best])))
        # Shorter and longer forms of the same words tell nothing more.
        stem = best.rstrip("*")
        for form in [f for f in gain if f.startswith(stem) or stem.startswith(f.rstrip("*"))]:
            del gain[form]
        for i in having[best]:
            wanted[i] -= 1
            if not wanted[i]:
                for form in gain.keys() & forms_of[i]:
                    gain[form] -= 1
    return found


@dataclass
class ToxicChain:
    """Forms that tell, and the chain's weights: one per class of word for the toxic state, and moves."""

    forms: dict[str, int]
    emit: np.ndarray = field(default_factory=lambda: np.array([-4.0] + [0.0] * (CLASSES - 1)))
    move: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    whole: np.ndarray = field(default_factory=lambda: np.array([-3.0, 1.0, 0.0]))

    def word_class(self, word: str) -> int:
        return max((self.forms[f] for f in _forms(word) if f in self.forms), default=0)

    def fit(self, seen: np.ndarray, toxic: np.ndarray, steps: int = 300, penalty: float = 1e-5) -> None:
        """Gradient ascent on the likelihood of the states of windows (rows) of word classes.

        Most windows have no telling word, so equal ones are taken once with their number.
        """
        width = seen.shape[1]
        both, times = np.unique(np.hstack([seen, toxic]), axis=0, return_counts=True)
        seen, toxic = both[:, :width], both[:, width:]
        share = (times / times.sum())[:, None]
        counts = np.array([(share * toxic * (seen == c)).sum() for c in range(CLASSES)])
        moves = np.array([[(share * (toxic[:, :-1] == a) * (toxic[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
        rate = 1 / np.maximum(0.02, [(share * (seen == c)).sum() for c in range(CLASSES)])
        for _ in range(steps):
            local = np.stack([np.ones(seen.shape), np.exp(self.emit)[seen]], axis=2)
            step = np.exp(self.move)
            ahead, back = local.copy(), np.ones_like(local)
            for t in range(1, width):
                ahead[:, t] = (ahead[:, t - 1] @ step) * local[:, t]
                ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
            for t in range(width - 2, -1, -1):
                back[:, t] = (back[:, t + 1] * local[:, t + 1]) @ step.T
                back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
            both = ahead * back
            p = both[:, :, 1] / both.sum(axis=2)
            pairs = ahead[:, :-1, :, None] * step * (back * local)[:, 1:, None, :]
            pairs /= pairs.sum(axis=(2, 3), keepdims=True)
            self.emit += rate * (counts - np.array([(share * p * (seen == c)).sum() for c in range(CLASSES)]) - penalty * self.emit)
            self.move += (moves - (share[:, :, None, None] * pairs).sum(axis=(0, 1)) - penalty * self.move) / width

    def evidence(self, chances: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Per document: 1, the summed evidence of its words for toxicity, and its length on a log scale."""
        summed = [-np.log1p(-np.minimum(p, 0.999)).sum() for p in chances]
        return np.stack([np.ones(len(sizes)), summed, np.log1p(sizes)], axis=1)

    def fit_whole(self, evidence: np.ndarray, toxic: np.ndarray, steps: int = 30) -> None:
        """Logistic regression from evidence to document labels, by Newton's method with a small penalty."""
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(evidence @ self.whole, -30, 30)))
            slope = evidence.T @ (toxic - p) - 0.1 * self.whole
            self.whole = self.whole + np.linalg.solve((evidence * (p * (1 - p))[:, None]).T @ evidence + 0.1 * np.eye(3), slope)

    def scores(self, chances: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(chances, sizes) @ self.whole, -30, 30)))

    def marginals(self, classes: list[np.ndarray], places: list[np.ndarray], sizes: np.ndarray) -> list[np.ndarray]:
        """The probability of the toxic state at the telling words of each document.

        ``places`` are those words' positions, ``classes`` their classes, ``sizes`` all words of each text.
        """
        counts = np.array([len(c) for c in classes])
        out = [np.zeros(n) for n in counts]
        plain = np.exp(self.move) * np.array([1.0, np.exp(self.emit[0])])
        values, vectors = np.linalg.eig(plain)
        inverse = np.linalg.inv(vectors)
        large = int(np.argmax(np.abs(values)))
        kept = np.outer(vectors[:, large], inverse[large]).real
        fading, ratio = np.outer(vectors[:, 1 - large], inverse[1 - large]).real, float((values[1 - large] / values[large]).real)

        def over(n: np.ndarray) -> np.ndarray:
            """The chain over ``n`` plain words, up to a factor."""
            return kept + (ratio ** n)[:, None, None] * fading

        step, weight = np.exp(self.move), np.exp(self.emit)
        ahead: list[np.ndarray] = []
        for k in range(counts.max(initial=0)):
            docs = np.flatnonzero(counts > k)
            place = np.array([places[i][k] for i in docs])
            local = np.stack([np.ones(len(docs)), weight[[classes[i][k] for i in docs]]], axis=1)
            if k:
                start, gap = state[docs], place - np.array([places[i][k - 1] for i in docs]) - 1
            else:
                # The first word has no move into it: one plain word is its local weights alone.
                start, gap = np.tile([1.0, weight[0]], (len(docs), 1)), place - 1
            reached = np.einsum("ni,nij->nj", start, over(np.maximum(gap, 0)))
            reached = np.where((gap < 0)[:, None], 1.0, reached @ step) * local
            if not k:
                state = np.ones((len(counts), 2))
            state[docs] = reached / reached.sum(axis=1, keepdims=True)
            ahead.append(state.copy())
        behind = np.ones((len(counts), 2))
        for k in range(counts.max(initial=0) - 1, -1, -1):
            docs = np.flatnonzero(counts > k)
            place = np.array([places[i][k] for i in docs])
            last = counts[docs] == k + 1
            nxt = np.array([sizes[i] if end else places[i][k + 1] for i, end in zip(docs, last, strict=True)])
            tail = over(nxt - place - 1)
            local = np.stack([np.ones(len(docs)), weight[[0 if end else classes[i][k + 1] for i, end in zip(docs, last, strict=True)]]], axis=1)
            after = np.where(last[:, None], 1.0, (behind[docs] * local) @ step.T)
            back = np.einsum("nij,nj->ni", tail, after)
            behind[docs] = back / back.sum(axis=1, keepdims=True)
            both = ahead[k][docs] * behind[docs]
            for i, p in zip(docs, both[:, 1] / both.sum(axis=1), strict=True):
                out[i][k] = p
        return out


def learn_toxicity(labelled: DataFrame, learn_docs: int = LEARN_DOCS) -> ToxicChain:
    """Learn from at most ``learn_docs`` rows of ``labelled`` (doc_id, text, toxic), chosen by a hash.

    Rows with a null text or label are left out, and repeated texts count once.
    """
    usable = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "text", "toxic")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    # Chosen by their ids alone, so that only the texts to learn from leave the executors.
    chosen = usable.select("doc_id").orderBy(*order).limit(learn_docs)
    rows = (usable.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
            .orderBy(*order).limit(learn_docs).toPandas().drop_duplicates("text"))
    words = [WORD.findall(text.lower()) for text in rows.text]
    toxic = rows.toxic.to_numpy() == 1
    chain = ToxicChain(_telling_forms([set(w) for w, t in zip(words, toxic, strict=True) if t],
                                      (set(w) for w, t in zip(words, toxic, strict=True) if not t)))
    known: dict[str, int] = {}
    found, seen, states = [], [], []
    for text, is_toxic in zip(words, toxic, strict=True):
        known.update({w: chain.word_class(w) for w in set(text).difference(known)})
        classes = np.array([known[w] for w in text], int)
        found.append(classes)
        seen.append(np.pad(classes, (0, -len(classes) % WINDOW)).reshape(-1, WINDOW))
        states.append((seen[-1] > 0) & is_toxic)
    if chain.forms:
        chain.fit(np.concatenate(seen), np.concatenate(states).astype(int))
        sizes = np.array([len(c) for c in found])
        chances = chain.marginals([c[c > 0] for c in found], [np.flatnonzero(c) for c in found], sizes)
        chain.fit_whole(chain.evidence(chances, sizes), toxic)
    return chain


def _score_rows(chain: ToxicChain):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for whole in batches:
            for low in range(0, len(whole), 500):
                batch = whole.slice(low, 500)
                texts = [text.as_py() or "" for text in batch.column("text")]
                places, classes, sizes = [], [], []
                for text in texts:
                    words = WORD.findall(text.lower())
                    for word in set(words).difference(known):
                        known[word] = chain.word_class(word)
                    found = np.fromiter(map(known.__getitem__, words), np.int8, len(words))
                    at = np.flatnonzero(found)
                    places.append(at)
                    classes.append(found[at])
                    sizes.append(len(words))
                    if len(known) > REMEMBERED:
                        known.clear()
                chances = chain.marginals(classes, places, np.array(sizes))
                scores = chain.scores(chances, np.array(sizes))
                spans = [_spans(text, at[p >= 0.5]) for text, at, p in zip(texts, places, chances, strict=True)]
                yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64()),
                                       "spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))})
    return rows


def _spans(text: str, at: np.ndarray) -> list[dict[str, int]]:
    """First and last character of the words at ``at``; neighbouring words are one span."""
    if not len(at):
        return []
    wanted, spans = set(at.tolist()), []
    for i, word in enumerate(WORD.finditer(text.lower() if len(text.lower()) == len(text) else text)):
        if i in wanted:
            if i - 1 in wanted:
                spans[-1]["last"] = word.end() - 1
            else:
                spans.append({"first": word.start(), "last": word.end() - 1})
    return spans


def tag_toxicity(docs: DataFrame, chain: ToxicChain) -> DataFrame:
    """Score whole texts: ``doc_id``, ``score`` (0 to 1) and ``spans`` (offending character ranges).

    Null, empty and wordless texts score as texts without any telling word.  Each row is scored for itself, whether it repeats or has
    no doc_id; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        _score_rows(chain), "doc_id long, score double, spans array<struct<first:long,last:long>>")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every corpus document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth (by the CRC-32 of the id) that is never learned from.
    """
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    chain = learn_toxicity(docs.join(labels.where(~held_out).select("doc_id", "toxic"), "doc_id"))
    return tag_toxicity(docs, chain).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
