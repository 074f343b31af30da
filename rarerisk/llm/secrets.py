"""Secrets in texts: fixed patterns, and spans that a linear-chain conditional random field adds to them."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
TOKEN = re.compile(r"\S+")
KEYWORD = re.compile(r"pass(word|wd|phrase)|pwd|secret|token|(api|access|private)[_-]?key|credential|bearer|auth(?!or|en)", re.I | re.A)
KEY_PART = re.compile(r"""["']?([\w.-]{1,40})["']?(?:=>|[:=])(?=\S{8})""")
OUTSIDE, BEGIN, INSIDE = range(3)
TRAINING_ROWS, TRAINING_BYTES, WINDOW = 1_500, 20_000, 32
CLASSES, FILES = 1028, 8
SPANS = "array<struct<kind:string,start:int,end:int>>"


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the three patterns, each leftmost and without overlaps within its kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


class _TokenClasses(dict):
    """Class of each token by its shape: length, kinds of characters, addresses, and words that announce a secret."""

    def __missing__(self, token: str) -> int:
        core = token.strip("\"'`,;.()[]{}<>")
        digits = sum(map(str.isdigit, core))
        share = 1 + min(2, 3 * digits // len(core)) if digits else 0
        length = min(7, (len(core) + 3) // 4)
        mixed = 4 * any(map(str.islower, core)) + 2 * any(map(str.isupper, core[1:])) + (not core.isalnum())
        shape = ((length * 8 + mixed) * 4 + share) * 2 + bool(KEYWORD.search(core))
        self[token] = found = shape + 512 * ("@" in core or "://" in core) if core.strip("=:") else CLASSES - 1 - min(3, len(token))
        return found


def file_class(text: str) -> int:
    """Class of a whole text: whether it assigns values, has braces, and has lines with bars."""
    return 4 * ("=" in text) + 2 * ("{" in text) + ("|" in text)


@dataclass
class SecretTagger:
    """Weights of the field: per label for a token's own class, its neighbours' and the file's, and between labels."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    file: np.ndarray
    steps: np.ndarray

    @classmethod
    def blank(cls) -> SecretTagger:
        return cls(*(np.zeros((n, 3)) for n in (CLASSES, CLASSES + 1, CLASSES + 1, FILES, 3)))

    def emissions(self, own: np.ndarray, before: np.ndarray, after: np.ndarray, file: np.ndarray) -> np.ndarray:
        return self.own[own] + self.before[before] + self.after[after] + self.file[file]

    def decode(self, texts: list[np.ndarray], files: list[int]) -> list[np.ndarray]:
        """Best labels of each text's token classes: Viterbi, one step for all texts that are long enough."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        own = np.concatenate([np.zeros(0, np.int64), *texts])
        before, after = np.append(CLASSES, own)[:-1], np.append(own, CLASSES)[1:]
        before[starts[:active[0]] if len(active) else []] = CLASSES
        after[(starts + sizes[order] - 1)[:active[0]] if len(active) else []] = CLASSES
        score = self.emissions(own, before, after, np.repeat(np.asarray(files, np.int64), sizes)).astype(np.float32)
        back = np.zeros((len(own), 3), np.uint8)
        steps, best = self.steps.T.astype(np.float32), None
        for t, n in enumerate(active.tolist()):
            at = starts[:n] + t
            if t:
                paths = score[at - 1][:, None, :] + steps
                back[at] = best = paths.argmax(axis=2)
                score[at] += np.take_along_axis(paths, best[:, :, None], axis=2)[:, :, 0]
        labels, last = np.zeros(len(own), np.uint8), np.zeros(len(texts), np.uint8)
        for t in range(len(active) - 1, -1, -1):
            n = int(active[t])
            more = int(active[t + 1]) if t + 1 < len(active) else 0
            at = starts[:n] + t
            last[:more] = back[at[:more] + 1, last[:more]]
            last[more:n] = score[at[more:]].argmax(axis=1)
            labels[at] = last[:n]
        return np.split(labels, np.cumsum(sizes)[:-1])

    def spans(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """Begin and end of each secret that the field tags in ``texts``."""
        classes = _TokenClasses()
        tokens = [np.fromiter(map(classes.__getitem__, words), np.int64, len(words)) for words in map(str.split, texts)]
        found = []
        for text, labels in zip(texts, self.decode(tokens, list(map(file_class, texts)))):
            spans: list[tuple[int, int]] = []
            if labels.any():
                for match, label, previous in zip(TOKEN.finditer(text), labels, np.append(0, labels[:-1])):
                    if label == INSIDE and previous != OUTSIDE:
                        spans[-1] = (spans[-1][0], match.end())
                    elif label != OUTSIDE:
                        spans.append(match.span())
            found.append([_value_part(text, *span) for span in spans])
        return found


def _value_part(text: str, start: int, end: int) -> tuple[int, int]:
    """A tagged stretch without the key word, signs and quotes around the secret itself."""
    key = KEY_PART.match(text, start, end)
    if key and KEYWORD.search(key[1]):
        start = key.end()
    inner = text[start:end]
    left, right = len(inner) - len(inner.lstrip("\"'`([{<")), len(inner.rstrip("\"'`,;.)]}>"))
    return (start + left, start + right) if left < right else (start, end)


def _made_up_secret(random: np.random.Generator) -> tuple[list[str], list[int]]:
    """Tokens of an invented secret with their labels: assigned to a key word, standing alone, or over several lines."""
    letters = random.choice(["0123456789abcdef", "abcdefghijkmnpqrstuvwxyz0123456789", "ABCDEFGHJKLMNPQRSTUVWXYZ234567",
                             "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789",
                             "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789-_+/"])
    lines = random.integers(2, 6) if random.random() < 0.15 else 1
    value = ["".join(random.choice(list(letters), random.integers(24, 65) if lines > 1 else random.integers(12, 45))) for _ in range(lines)]
    if random.random() < 0.25:
        value[0] = "".join(random.choice(list("abcdefghkmpqrst"), random.integers(2, 5))) + random.choice(["_", "-"]) + value[0].ljust(24, "7")
        return value, [BEGIN] + [INSIDE] * (lines - 1)
    key = random.choice(["password", "passwd", "pwd", "secret", "client_secret", "token", "auth", "api_key", "apikey", "credential"])
    quote = random.choice(["", '"', "'"])
    value[0] = random.choice([" = ", ": ", "=", ":", " : ", " => ", " "]) + quote + value[0]
    value[-1] += quote
    tokens = (key + "\n".join(value)).split()
    return tokens, [OUTSIDE] * (len(tokens) - lines) + [BEGIN] + [INSIDE] * (lines - 1)


def _known_labels(text: str, begins: np.ndarray) -> np.ndarray:
    """Labels of the tokens that start at ``begins``, from the values that the fixed patterns find; mere numbers don't count."""
    labels = np.zeros(len(begins), np.int64)
    values = [m.span(2) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    values += [m.span() for pattern in (ACCESS, HEX) for m in pattern.finditer(text) if len(m[0]) >= 16 and not m[0].isdigit()]
    for start, end in sorted(values):
        first, last = np.searchsorted(begins, start, "right") - 1, np.searchsorted(begins, end)
        if not labels[first]:
            labels[first:last] = INSIDE
            labels[first] = BEGIN
    return labels


def _training_windows(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Stretches of tokens with their labels: of each text the first, all with a known secret, and one with an invented secret."""
    random, classes, rows = np.random.default_rng(7), _TokenClasses(), []

    def add(own: np.ndarray, labels: np.ndarray, file: int, at: int) -> None:
        padded = np.concatenate([[CLASSES], own, np.full(WINDOW + 1, CLASSES)])
        marks = np.concatenate([labels, np.zeros(WINDOW, np.int64)])[at:at + WINDOW]
        rows.append((padded[at + 1:at + 1 + WINDOW], padded[at:at + WINDOW], padded[at + 2:at + 2 + WINDOW], np.full(WINDOW, file), marks))

    for text in texts:
        matches = list(TOKEN.finditer(text))
        own = np.array([classes[m[0]] for m in matches], np.int64)
        labels = _known_labels(text, np.array([m.start() for m in matches], np.int64))
        for at in range(0, len(own), WINDOW // 2):
            if not at or labels[at:at + WINDOW].any():
                add(own, labels, file_class(text), at)
        tokens, marks = _made_up_secret(random)
        place = int(random.integers(len(own) + 1))
        own, labels = np.insert(own, place, [classes[t] for t in tokens]), np.insert(labels, place, marks)
        file = file_class(text) | file_class(" ".join(tokens))
        add(own, labels, file, max(0, place - int(random.integers(WINDOW - len(tokens)))))
        add(own, labels, file, int(random.integers(len(own))))
    return tuple(np.array([r[k] for r in rows], np.int64).reshape(-1, WINDOW) for k in range(5))


def fit(texts: list[str], rounds: int = 100, rate: float = 0.3, decay: float = 1e-4) -> SecretTagger:
    """Fit the field by the gradient of its likelihood (forward-backward).

    It learns from the values that the fixed patterns find in ``texts``, and from one invented secret put
    into each text. So it also learns where secrets are rare, and forms that no fixed pattern knows.
    """
    own, before, after, file, labels = _training_windows(texts)
    tagger = SecretTagger.blank()
    if not labels.any():
        tagger.own[:, OUTSIDE] = 1.0
        return tagger
    inputs = (own % CLASSES, before, after, file)
    weights = (tagger.own, tagger.before, tagger.after, tagger.file)
    truth = np.eye(3)[labels]
    true_steps = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    squares = [np.full_like(w, 1e-8) for w in (*weights, tagger.steps)]
    for _ in range(rounds):
        score = np.exp(np.clip(tagger.emissions(*inputs), -30, 30))
        step = np.exp(tagger.steps)
        ahead, behind = np.empty_like(score), np.ones_like(score)
        ahead[:, 0] = score[:, 0] / score[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, WINDOW):
            ahead[:, t] = ahead[:, t - 1] @ step * score[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(WINDOW - 2, -1, -1):
            behind[:, t] = (behind[:, t + 1] * score[:, t + 1]) @ step.T
            behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
        share = ahead * behind
        share /= share.sum(axis=2, keepdims=True)
        left, right = ahead[:, :-1].reshape(-1, 3), (behind[:, 1:] * score[:, 1:]).reshape(-1, 3)
        pairs = step * (left.T @ (right / ((left @ step) * right).sum(axis=1, keepdims=True)))
        slopes = []
        for weight, index in zip(weights, inputs):
            gained = [np.bincount(index.ravel(), (truth - share)[:, :, k].ravel(), len(weight)) for k in range(3)]
            slopes.append(np.stack(gained, axis=1) - decay * len(labels) * weight)
        slopes.append(true_steps - pairs - decay * len(labels) * tagger.steps)
        for weight, slope, square in zip((*weights, tagger.steps), slopes, squares):
            square += slope * slope
            weight += rate * slope / np.sqrt(square)
    return tagger


def train(documents: DataFrame, text: str = "text", max_rows: int = TRAINING_ROWS) -> SecretTagger:
    """Fit on at most ``max_rows`` texts of up to 20,000 bytes each, those with the least hash."""
    texts = documents.select(F.col(text).alias("text"), F.xxhash64(text).alias("hash")).where(F.octet_length("text") <= TRAINING_BYTES)
    last = texts.select("hash").distinct().orderBy("hash").limit(max_rows).agg(F.max("hash")).first()[0]
    rows = texts.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.min("text").alias("text")).orderBy("hash").collect()
    return fit([r["text"] for r in rows])


def secret_spans(text: Column, tagger: SecretTagger) -> Column:
    """Column of spans (``kind``, ``start``, ``end`` in characters), by start, then kind as in ``KINDS``.

    Every span of the fixed patterns is listed; a tagged one is added where it touches none of them.
    Null and empty texts have no spans.
    """
    @F.arrow_udf(SPANS)
    def of(batch: pa.Array) -> pa.Array:
        texts = [t or "" for t in batch.to_pylist()]
        rows = []
        for text, tagged in zip(texts, tagger.spans(texts)):
            spans = fixed_spans(text)
            spans += [("tagged", a, b) for a, b in tagged if all(b <= start or a >= end for _, start, end in spans)]
            rows.append([dict(kind=k, start=a, end=b) for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))])
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return of(text)


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every stretch that ``spans`` cover replaced by ``mask``."""
    state = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def add(held: Column, span: Column) -> Column:
        new = F.concat(held.done, F.substring(text, held.at + 1, F.greatest(span.start - held.at, F.lit(0))),
                       F.when(span.start >= held.at, F.lit(mask)).otherwise(""))
        return F.struct(new.alias("done"), F.greatest(held.at, span.end).alias("at"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, state, add, lambda held: F.concat(
        held.done, F.substring(text, held.at + 1, F.length(text))))).otherwise(text)
