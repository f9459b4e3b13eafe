"""Toxicity scores from a bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.text_arrays import small_batches, text_bytes, word_hashes

WINDOW = 64
STRIDE = 48
HIDDEN = 8
CHAR_SIZE = 4
WORD_FEATURES = 3
THRESHOLD = 0.3
MOST_TOXIC = 1500
MOST_CLEAN = 3000
EPOCH_STEPS = 60
EPOCHS = 4
BATCH = 128


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Network:
    """Word and character inputs, a gated unit in each direction, attention over steps, one logit."""

    def __init__(self, seed: int):
        draw = np.random.default_rng(seed)
        size, both = WORD_FEATURES + CHAR_SIZE, 2 * HIDDEN

        def weights(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.p = {"chars": weights(256, CHAR_SIZE), "A": weights(both, HIDDEN), "v": weights(HIDDEN), "w": weights(both)}
        self.p["b"] = np.zeros(1, np.float32)
        for way in "fb":
            self.p |= {f"W{way}": weights(size, 3 * HIDDEN), f"U{way}": weights(HIDDEN, 3 * HIDDEN)}
            self.p[f"c{way}"] = np.zeros(3 * HIDDEN, np.float32)

    def _direction(self, x: np.ndarray, mask: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """States of one direction; x is steps x windows x inputs."""
        U, n = self.p[f"U{way}"], HIDDEN
        gates = x @ self.p[f"W{way}"] + self.p[f"c{way}"]
        state = np.zeros((x.shape[1], n), np.float32)
        states = np.zeros((*x.shape[:2], n), np.float32)
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            inner = state @ U
            opened = _sigmoid(gates[t, :, : 2 * n] + inner[:, : 2 * n])
            z, r = opened[:, :n], opened[:, n:]
            new = np.tanh(gates[t, :, 2 * n :] + r * inner[:, 2 * n :])
            after = np.where(mask[t, :, None], new + z * (state - new), state)
            if keep is not None:
                keep.append((t, state, z, r, new, inner[:, 2 * n :]))
            states[t] = state = after
        return states

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logits of windows; mask tells which steps hold words."""
        traces = {"f": [], "b": []} if keep is not None else {"f": None, "b": None}
        states = np.concatenate([self._direction(x, mask, way, traces[way]) for way in "fb"], 2)
        hidden = np.tanh(states @ self.p["A"])
        level = np.where(mask, hidden @ self.p["v"], -1e9)
        share = np.exp(level - level.max(0))
        share /= share.sum(0)
        pooled = (share[:, :, None] * states).sum(0)
        if keep is not None:
            keep |= {"traces": traces, "states": states, "hidden": hidden, "share": share, "pooled": pooled}
        return pooled @ self.p["w"] + self.p["b"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, truth: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean log loss for all weights but the characters', and for x."""
        kept: dict = {}
        error = (_sigmoid(self.forward(x, mask, kept)) - truth) / len(truth)
        p, share, states, hidden = self.p, kept["share"], kept["states"], kept["hidden"]
        grad = {"w": kept["pooled"].T @ error, "b": error.sum(keepdims=True)}
        pooled = error[:, None] * p["w"]
        d_share = (states * pooled).sum(2)
        d_level = share * (d_share - (share * d_share).sum(0))
        grad["v"] = np.einsum("tbh,tb->h", hidden, d_level)
        d_hidden = d_level[:, :, None] * p["v"] * (1 - hidden**2)
        grad["A"] = np.einsum("tbs,tbh->sh", states, d_hidden)
        d_states = share[:, :, None] * pooled + d_hidden @ p["A"].T
        d_x = np.zeros_like(x)
        for way, own in (("f", d_states[:, :, :HIDDEN]), ("b", d_states[:, :, HIDDEN:])):
            W, U = p[f"W{way}"], p[f"U{way}"]
            d_gates, d_U = np.zeros((*x.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(U)
            carry = np.zeros_like(own[0])
            for t, state, z, r, new, inner in reversed(kept["traces"][way]):
                total = carry + own[t]
                inside = total * mask[t, :, None]
                d_new = inside * (1 - z) * (1 - new**2)
                d_z, d_r = inside * (state - new) * z * (1 - z), d_new * inner * r * (1 - r)
                d_gates[t] = np.concatenate([d_z, d_r, d_new], 1)
                d_inner = np.concatenate([d_z, d_r, d_new * r], 1)
                d_U += state.T @ d_inner
                carry = d_inner @ U.T + np.where(mask[t, :, None], total * z, total)
            grad |= {f"U{way}": d_U, f"c{way}": d_gates.sum((0, 1)), f"W{way}": np.einsum("tbi,tbg->ig", x, d_gates)}
            d_x += d_gates @ W.T
        return grad, d_x


@dataclass
class Words:
    """All words of a batch of texts: hashes, text offsets, and their bytes' offsets."""

    hashes: np.ndarray
    offsets: np.ndarray
    letters: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        raw, ends = text_bytes(texts)
        hashes, offsets = word_hashes(raw, ends, lower=True)
        word = ~np.isin(raw, np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
        first = word & ~np.concatenate([[False], word[:-1]])[: len(raw)]
        first[ends[:-1][ends[:-1] < len(raw)]] |= word[ends[:-1][ends[:-1] < len(raw)]]
        letters = raw[word]
        return cls(hashes, offsets, letters, (np.cumsum(word) - 1)[first])

    def means(self, vectors: np.ndarray) -> np.ndarray:
        """The mean vector of each word's bytes."""
        if not len(self.starts):
            return np.zeros((0, vectors.shape[1]), np.float32)
        lengths = np.diff(np.append(self.starts, len(self.letters)))
        sums = [np.add.reduceat(column[self.letters], self.starts) for column in vectors.T]
        return np.stack(sums, 1) / lengths[:, None].astype(np.float32)


@dataclass
class Scorer:
    """A trained network with its word statistics and calibration."""

    vocabulary: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    ratio: float
    network: Network = field(default_factory=lambda: Network(5))
    slope: float = 1.0
    shift: float = 0.0

    def word_inputs(self, hashes: np.ndarray, own: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """What labels say about each word: log odds and how often it was seen in either class.

        own holds what the word's own document added to the counts, which training takes off.
        """
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), max(len(self.vocabulary) - 1, 0))
        known = self.vocabulary[at] == hashes if len(self.vocabulary) else np.zeros(len(hashes), bool)
        toxic, clean = (np.where(known, c[at], 0).astype(np.float32) if len(c) else np.zeros(len(hashes), np.float32) for c in (self.toxic, self.clean))
        if own is not None:
            toxic, clean = np.maximum(toxic - own[0], 0), np.maximum(clean - own[1], 0)
        odds = np.log((toxic + 0.5 * self.ratio) / (clean + 0.5) / self.ratio)
        return np.stack([odds, np.log1p(toxic), np.log1p(clean)], 1).astype(np.float32) / 2

    def windows(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Overlapping windows over all words: their text, first word and number of words."""
        counts = np.diff(offsets)
        per_text = np.where(counts > 0, np.maximum(-(-(counts - (WINDOW - STRIDE)) // STRIDE), 1), 0)
        text = np.repeat(np.arange(len(counts)), per_text)
        place = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        first = offsets[text] + place * STRIDE
        return text, first, np.minimum(offsets[text + 1] - first, WINDOW)

    def logits(self, inputs: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
        out = np.zeros(len(first), np.float32)
        for part in np.array_split(np.argsort(length), max(len(first) // 4096, 1)):
            if len(part):
                x, mask = gather(inputs, first[part], length[part])
                out[part] = self.network.forward(x, mask)
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """The highest score among each text's windows; 0 for texts without words."""
        words = Words.of(texts)
        inputs = np.hstack([self.word_inputs(words.hashes), words.means(self.network.p["chars"])])
        text, first, length = self.windows(words.offsets)
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, text, self.logits(inputs, first, length).astype(float))
        return _sigmoid(np.where(np.isinf(best), -np.inf, self.slope * best + self.shift))


def gather(inputs: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    steps = np.arange(length.max())[:, None]
    mask = steps < length
    return inputs[np.where(mask, first + steps, 0)], mask


def train(texts: list[str], labels: list[int], seed: int = 5) -> Scorer:
    """Fits a scorer to labelled texts.

    A text's label holds for its highest-scoring window, so each epoch picks that window anew. Word
    statistics leave out the text itself, as for texts that the labels don't cover. The last step fits
    a logistic curve from window logits to labels. Without both classes every score is near 0.
    """
    truth = np.array(labels, np.float32)
    words = Words.of(pa.array(texts, pa.string()))
    owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    distinct = np.unique(np.stack([words.hashes, owner.astype(np.uint64)], 1), axis=0) if len(owner) else np.zeros((0, 2), np.uint64)
    vocabulary, at, seen = np.unique(distinct[:, 0], return_inverse=True, return_counts=True)
    toxic = np.bincount(at, truth[distinct[:, 1].astype(np.int64)], len(vocabulary)).astype(np.float32)
    share = max(truth.sum(), 0.5) / max(len(truth) - truth.sum(), 0.5)
    scorer = Scorer(vocabulary, toxic, (seen - toxic).astype(np.float32), float(share))
    if len({*labels}) < 2:
        scorer.slope, scorer.shift = 0.0, -5.0
        return scorer
    net, draw = scorer.network, np.random.default_rng(seed)
    lines = scorer.word_inputs(words.hashes, (truth[owner], 1 - truth[owner]))
    text, first, length = scorer.windows(words.offsets)
    # Before the network knows anything, the window with the most telling words stands for its text.
    sums = np.concatenate([[0], np.cumsum(np.maximum(lines[:, 0], 0) ** 2)])
    level = sums[first + length] - sums[first]
    moments = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in net.p.items()}
    lengths = np.diff(np.append(words.starts, len(words.letters)))
    step = 0
    for _ in range(EPOCHS):
        order = np.lexsort((level, text))
        best = order[np.append(text[order][1:] != text[order][:-1], True)]
        groups = [best[truth[text[best]] == label] for label in (0, 1)]
        for _ in range(EPOCH_STEPS):
            step += 1
            chosen = np.concatenate([draw.choice(group, BATCH // 2) for group in groups])
            inputs = np.hstack([lines, words.means(net.p["chars"])]) if step % 20 == 1 else inputs
            x, mask = gather(inputs, first[chosen], length[chosen])
            grad, d_x = net.gradients(x, mask, truth[text[chosen]])
            at = (first[chosen] + np.arange(len(x))[:, None])[mask]
            spread = d_x[mask][:, WORD_FEATURES:] / lengths[at][:, None]
            letters = np.repeat(words.starts[at], lengths[at]) + np.arange(lengths[at].sum()) - np.repeat(np.cumsum(lengths[at]) - lengths[at], lengths[at])
            grad["chars"] = np.zeros_like(net.p["chars"])
            np.add.at(grad["chars"], words.letters[letters], np.repeat(spread, lengths[at], 0))
            for name, g in grad.items():
                mean, square = moments[name]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g**2 - square)
                rate = 0.01 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                net.p[name] -= (rate * mean / (np.sqrt(square) + 1e-7)).astype(np.float32)
        inputs = np.hstack([lines, words.means(net.p["chars"])])
        level = scorer.logits(inputs, first, length)
    highest = np.full(len(texts), -np.inf)
    np.maximum.at(highest, text, level.astype(float))
    real = ~np.isinf(highest)
    scorer.slope, scorer.shift = _calibrated(highest[real], truth[real])
    return scorer


def _calibrated(logits: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a slightly regularised logistic curve through the labels, by Newton steps."""
    design, line = np.stack([logits, np.ones_like(logits)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        guess = _sigmoid(design @ line)
        slope = design.T @ (guess - truth) + 0.1 * (line - [1.0, 0.0])
        line = line - np.linalg.solve((design * (guess * (1 - guess))[:, None]).T @ design + 0.1 * np.eye(2), slope)
    return float(max(line[0], 0.0)), float(line[1])


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, most_toxic: int = MOST_TOXIC, most_clean: int = MOST_CLEAN) -> Scorer:
    """Trains on labelled documents that aren't held out, at most so many of each class.

    The sample is drawn by a hash of the id, so reruns agree; rows without label or text are left out.
    Scores are probabilities at the class ratio of all usable labels, whatever the sample's ratio is.
    """
    usable = labels.where(~held_out()).where("doc_id is not null").select("doc_id", "toxic")
    parts = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id")).limit(most) for label, most in ((1, most_toxic), (0, most_clean))]
    chosen = parts[0].union(parts[1])
    rows = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["text"]))
    scorer = train([row["text"] for row in rows], [row["toxic"] for row in rows])
    totals = {row["toxic"]: row["count"] for row in usable.groupBy("toxic").count().collect()}
    toxic, clean = (max(totals.get(label, 0) / most, 1.0) for label, most in ((1, most_toxic), (0, most_clean)))
    # A class of which only a part was drawn stands for as many times more documents.
    scorer.shift += float(np.log(toxic / clean))
    return scorer


def score_documents(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of THRESHOLD) for each whole text.

    Every overlapping window of a text is scored and the highest counts. Null and empty texts score 0;
    repeated rows score alike; only text is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = pa.array(shared.value.score(batch["text"]), pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], scores], ["doc_id", "held_out", "score"])

    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    scored = rows.mapInArrow(run, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
