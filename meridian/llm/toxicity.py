"""Tags toxic spans with a linear-chain conditional random field (CRF) and
scores documents by the tags.

Labels exist for whole documents. Tokens are labelled from them: a word that is
many times more frequent in toxic documents than in others, and more than chance
explains, is toxic where it stands in a toxic document. The CRF learns these tags from the word, its first
letters, its last letters and its neighbours. For a new text, forward-backward
gives each token's probability of being toxic; those probabilities give the
spans, and a logistic model of their sum and maximum gives the document's score.

The model is small and is fitted on a bounded sample of the labelled documents;
scoring reads every text once, in the partition that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.shingles import LETTER_BYTES, MinHasher, mix, runs, shingle_set
from meridian.llm.words import char_places

_BITS = 18
_TEMPLATES = 5
_TOKENS_AT_ONCE = 1_000_000


def _features(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(words, features per word, starts, ends) of a text's runs of letters and digits."""
    words, starts, ends = runs(text, LETTER_BYTES)
    codes = np.frombuffer(text.lower() + b"\0\0\0\0", np.uint8).astype(np.uint64)
    letters = lambda at, k: np.where(at + k < ends, codes[np.minimum(at + k, len(codes) - 1)], 0)
    head, tail = np.zeros(len(words), np.uint64), np.zeros(len(words), np.uint64)
    for k in range(4):
        head = head * np.uint64(257) + letters(starts, k).astype(np.uint64)
        tail = tail * np.uint64(257) + letters(np.maximum(starts, ends - 4), k).astype(np.uint64)
    before, after = np.zeros_like(words), np.zeros_like(words)
    before[1:], after[:-1] = words[:-1], words[1:]
    slots = [mix(x + np.uint64(k)) >> np.uint64(64 - _BITS)
             for k, x in enumerate((words, head, tail, before, after), start=1)]
    return words, np.stack(slots, axis=1).astype(np.int32).reshape(-1, _TEMPLATES), starts, ends


@dataclass
class Chain:
    """Forward-backward over many texts at once. ``steps[a, b]`` is the weight
    of tag b after tag a; ``score`` is a token's log weight of tag 1 over tag 0."""

    steps: np.ndarray
    first: float

    def ratios(self, score: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per token the forward and the backward weight of tag 1 over tag 0.
        Texts advance together, a position a step, the longest first."""
        weight = np.exp(np.clip(score, -30, 30))
        forward, backward = np.empty_like(weight), np.ones_like(weight)
        order = np.argsort(-lengths, kind="stable")
        begins = (np.cumsum(lengths) - lengths)[order]
        ends = begins + lengths[order] - 1
        active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
        (a, b), (c, d) = self.steps
        for k, n in enumerate(active.tolist()):
            at = begins[:n] + k
            if k == 0:
                forward[at] = weight[at] * self.first
                continue
            last = forward[at - 1]
            forward[at] = weight[at] * (b + last * d) / (a + last * c)
            at = ends[:n] - k
            later = weight[at + 1] * backward[at + 1]
            backward[at] = (c + d * later) / (a + b * later)
        return forward, backward

    def marginals(self, score: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        forward, backward = self.ratios(score, lengths)
        odds = forward * backward
        return odds / (1 + odds)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    chain: Chain
    document: np.ndarray  # bias, sum, maximum

    def token_probabilities(self, slots: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.chain.marginals(self.weights[slots].sum(axis=1), lengths)

    def score(self, total: np.ndarray, most: np.ndarray) -> np.ndarray:
        return _logistic(_document_features(total, most) @ self.document)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _document_features(total: np.ndarray, most: np.ndarray) -> np.ndarray:
    return np.stack([np.ones_like(total), np.log1p(total), most], axis=1)


def _tagged(probabilities: np.ndarray) -> np.ndarray:
    """Only toxic tokens add to a document's score: long texts hold many words
    that are a little unusual."""
    return np.where(probabilities >= 0.5, probabilities, 0.0)


def _per_text(values: np.ndarray, lengths: np.ndarray, how: np.ufunc) -> np.ndarray:
    out, full = np.zeros(len(lengths)), lengths > 0
    if full.any():
        out[full] = how.reduceat(values, (np.cumsum(lengths) - lengths)[full])
    return out


def _unlike(texts: list[bytes]) -> list[int]:
    """Positions of texts that share no pair of MinHash values with an earlier
    one, so that copies of one text don't decide which words are toxic."""
    hasher, seen, kept = MinHasher(8, seed=5), set(), []
    for i, text in enumerate(texts):
        shingles = shingle_set(text, 5)
        keys = {(k, *x) for k, x in enumerate(hasher.minima(shingles).reshape(4, 2).tolist())} \
            if len(shingles) else set()
        if keys.isdisjoint(seen):
            kept.append(i)
        seen |= keys
    return kept


def _beyond_chance(within: np.ndarray, outside: np.ndarray, n_bad: int, n_good: int,
                   false_share: float = 0.05) -> np.ndarray:
    """Which words are in more toxic texts (``within``) than chance explains, given
    how many texts hold them: Fisher's exact test, by the Benjamini-Hochberg rule
    with at most ``false_share`` expected errors among the words found."""
    pairs, at, times = np.unique(np.stack([within, outside]), axis=1, return_inverse=True, return_counts=True)
    logs = np.concatenate(([0.0], np.cumsum(np.log(np.arange(1, n_bad + n_good + 1)))))
    ways = lambda n, k: logs[n] - logs[k] - logs[n - k]
    chance = np.ones(pairs.shape[1])
    for i, (k, other) in enumerate(pairs.T.tolist()):
        held = k + other
        more = np.arange(k, min(held, n_bad) + 1)
        more = more[held - more <= n_good]
        chance[i] = np.exp(ways(n_bad, more) + ways(n_good, held - more) - ways(n_bad + n_good, held)).sum()
    order = np.argsort(chance, kind="stable")
    passed = chance[order] <= false_share * np.cumsum(times[order]) / len(within)
    most = chance[order][passed].max(initial=-1.0)
    return (chance <= most)[at.ravel()]


def fit_toxicity(texts: list[bytes], toxic: np.ndarray, epochs: int = 40,
                 rate: float = 0.3) -> ToxicityModel:
    """The model of labelled ``texts``. Without toxic texts nothing is toxic."""
    kept = _unlike(texts)
    toxic = np.asarray(toxic, bool)[kept]
    parts = [_features(texts[i]) for i in kept]
    lengths = np.array([len(p[0]) for p in parts], np.int64)
    chain = Chain(np.ones((2, 2)), 1.0)
    weights = np.zeros(1 << _BITS)
    if not toxic.any() or not lengths.sum():
        weights -= 10 / _TEMPLATES
        return ToxicityModel(weights, chain, np.array([-3.0, 0.0, 0.0]))
    words, slots = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    vocabulary, ids = np.unique(words, return_inverse=True)
    owner = np.repeat(np.arange(len(parts)), lengths)
    held = np.unique(ids.astype(np.int64) * len(parts) + owner)
    bad = toxic[held % len(parts)]
    within, outside = (np.bincount(held[x] // len(parts), minlength=len(vocabulary))
                       for x in (bad, ~bad))
    n_bad, n_good = int(toxic.sum()), int((~toxic).sum())
    marked = (within + 0.5) / n_bad >= 8 * (outside + 0.5) / max(1, n_good)
    # Words in fewer than four texts show nothing, so they are no tests that count.
    tested = np.flatnonzero(within + outside >= 4)
    marked &= np.isin(np.arange(len(marked)), tested[_beyond_chance(
        within[tested], outside[tested], n_bad, n_good)])
    tags = (marked[ids] & toxic[owner]).astype(float)

    # Gradient ascent on the conditional likelihood, with AdaGrad step sizes.
    starts = np.zeros(len(words), bool)
    starts[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    follows = np.flatnonzero(~starts)
    before, after = tags[follows - 1].astype(int), tags[follows].astype(int)
    seen = np.bincount(before * 2 + after, minlength=4).reshape(2, 2)
    log_steps, step_size = np.zeros((2, 2)), np.full((2, 2), 1e-8)
    size = np.full(1 << _BITS, 1e-8)
    weights -= 1.0
    for _ in range(epochs):
        chain.steps = np.exp(log_steps)
        score = weights[slots].sum(axis=1)
        forward, backward = chain.ratios(score, lengths)
        odds = forward * backward
        error = tags - odds / (1 + odds)
        slope = np.bincount(slots.ravel(), np.repeat(error, _TEMPLATES), 1 << _BITS) - 0.01 * weights
        size += slope ** 2
        weights += rate * slope / np.sqrt(size)
        # Expected counts of neighbouring tags.
        last, here = forward[follows - 1], np.exp(np.clip(score[follows], -30, 30)) * backward[follows]
        pairs = np.stack([chain.steps[0, 0] * np.ones_like(last), chain.steps[0, 1] * here,
                          chain.steps[1, 0] * last, chain.steps[1, 1] * last * here])
        slope = seen - (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2) - 0.01 * log_steps
        step_size += slope ** 2
        log_steps += rate * slope / np.sqrt(step_size)
    chain.steps = np.exp(log_steps)

    found = _tagged(chain.marginals(weights[slots].sum(axis=1), lengths))
    features = _document_features(_per_text(found, lengths, np.add), _per_text(found, lengths, np.maximum))
    document = np.zeros(3)
    for _ in range(50):  # Newton's method
        p = _logistic(features @ document)
        slope = features.T @ (toxic - p) - 0.1 * document
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(3)
        document += np.linalg.solve(curve, slope)
    return ToxicityModel(weights, chain, document)


def training_sample(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str,
                    text_col: str, label_col: str, most_per_class: int,
                    most_chars: int) -> tuple[list[bytes], np.ndarray]:
    """At most ``most_per_class`` toxic and as many other labelled texts of at
    most ``most_chars`` characters, picked by a hash of the id."""
    chosen = labels.where(learn_from & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()) \
        .select(F.col(id_col).alias("_id"), (F.col(label_col) > 0).alias("_toxic"))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text")) \
        .where(F.char_length(text_col) <= most_chars)
    rows = []
    for toxic in (True, False):
        # Twice as many labels, since some have no text or a longer one.
        few = chosen.where(F.col("_toxic") == toxic).orderBy(F.xxhash64("_id"), "_id") \
            .limit(2 * most_per_class)
        rows += [(bytes(r[0]), toxic) for r in texts.join(F.broadcast(few), "_id")
                 .orderBy(F.xxhash64("_id"), "_id").select("_text").limit(most_per_class).collect()]
    return [text for text, _ in rows], np.array([toxic for _, toxic in rows], bool)


def _spans(probabilities: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: bytes) -> str:
    """Runs of toxic tokens as ``start:end`` in code points, joined by commas."""
    toxic = np.concatenate(([0], probabilities >= 0.5, [0])).astype(np.int8)
    edges = np.diff(toxic)
    first = char_places(text, starts[np.flatnonzero(edges == 1)])
    after = char_places(text, ends[np.flatnonzero(edges == -1) - 1])
    return ",".join(f"{a}:{b}" for a, b in zip(first.tolist(), after.tolist(), strict=True))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """A row per document: id, score (0 to 1), predicted (1 from 0.5 on), spans.
    NULL and empty texts have no tokens, hence no spans and the lowest score."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans, parts, texts = [], [], [], []

            def finish() -> None:
                lengths = np.array([len(p[0]) for p in parts], np.int64)
                found = sent.value.token_probabilities(np.concatenate([p[1] for p in parts]), lengths)
                total, most = (_per_text(_tagged(found), lengths, how) for how in (np.add, np.maximum))
                scores.extend(sent.value.score(total, most).tolist())
                ends = np.cumsum(lengths)
                for k, (n, (_, _, starts, stops)) in enumerate(zip(lengths, parts, strict=True)):
                    spans.append(_spans(found[ends[k] - n:ends[k]], starts, stops, texts[k])
                                 if most[k] >= 0.5 else "")
                parts.clear()
                texts.clear()

            waiting = 0
            for value in batch.column(1):
                texts.append(value.as_py() or b"")
                parts.append(_features(texts[-1]))
                waiting += len(parts[-1][0])
                if waiting >= _TOKENS_AT_ONCE:
                    finish()
                    waiting = 0
            if parts:
                finish()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()),
                 pa.array([int(x >= 0.5) for x in scores], pa.int32()), pa.array(spans, pa.string())],
                ["id", "score", "predicted", "spans"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scored, f"id {kind}, score double, predicted int, spans string") \
        .withColumnRenamed("id", id_col)


def judge_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", folds: int = 5, most_per_class: int = 600,
                   most_chars: int = 20_000) -> DataFrame:
    """A row per document: id, held_out, score, predicted, spans.

    One of ``folds`` parts of the ids (by crc32) is held out: its labels are
    never read, so that they can measure the scores. The model is fitted on at
    most ``most_per_class`` texts of each label and ``most_chars`` characters."""
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))
    texts, toxic = training_sample(docs, labels, ~held_out, id_col, text_col, label_col,
                                   most_per_class, most_chars)
    scored = score_toxicity(docs, fit_toxicity(texts, toxic), id_col, text_col)
    return scored.select(id_col, held_out.alias("held_out"), "score", "predicted", "spans")
