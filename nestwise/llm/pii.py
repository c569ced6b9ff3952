"""Finds personal data by fixed rules and by a tagger trained on what they find.

The rules give exact spans of e-mail addresses, IP addresses, card and phone
numbers.  The tagger, a character-level bidirectional LSTM with CRF transitions,
learns from labelled spans and adds look-alikes that the rules miss, such as a
phone number without its plus sign; its kinds start with ``likely_``.

Texts are decoded in overlapping windows; spans of all windows of a text are then
joined where they overlap, so that none depends on where a window ends.  A tagged
span counts only if it holds a digit or an at sign, so windows that hold neither
cannot give one and are not decoded.  Rule spans always stay; a tagged span that
touches one is dropped.

Defined results: null and empty texts have no spans; offsets are code points, ends
exclusive; repeated rows get equal spans; an empty table gives an empty result; without
any labelled span in the sample, only the rules apply.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestwise.llm.common import whole_text

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")
TELLING = re.compile(r"[0-9@]")
LOOK_ALIKE = re.compile(r"[0-9A-Za-z]*[0-9][0-9A-Za-z.-]{5,}")

Span = tuple[str, int, int]


def emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield "email", start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """All rule spans, by start and then in the order of ``KINDS``."""
    found = list(emails(text))
    if TELLING.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (p.lstrip("0") for p in m[0].split(".")))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# --- the tagger -------------------------------------------------------------------------------------------------

WINDOW = 128
STRIDE = 64
TOLD = "text rlike '@|[0-9]{3}'"
TAGS = 1 + len(KINDS)
CHARACTERS = 100


def character_codes(text: str) -> np.ndarray:
    """Printable ASCII as it is, one code for white space and one for anything else; 0 pads."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    codes = np.where((points > 32) & (points < 127), points.astype(np.int64) - 30, 97)
    return np.where((points <= 32) | (points == 0xA0), 1, codes)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Tagger:
    """Bidirectional LSTM over characters, with CRF transitions between tags.

    Gates lie in the order input, forget, output, candidate; ``in_`` holds the
    gate inputs of each character for both directions.
    """

    def __init__(self, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.hidden = hidden
        self.w = {"in_": draw(2, CHARACTERS, 4 * hidden, scale=0.3), "rec": draw(2, hidden, 4 * hidden, scale=hidden ** -0.5),
                  "out": draw(2 * hidden, TAGS, scale=0.3), "bias": np.zeros(TAGS, np.float32), "step": np.zeros((TAGS, TAGS), np.float32)}
        self.w["in_"][:, :, hidden:2 * hidden] += 1  # remember at first

    def _states(self, codes: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        n, length = codes.shape
        h = self.hidden
        states, traces = np.zeros((length, n, 2 * h), np.float32), []
        for way, order in enumerate((range(length), range(length - 1, -1, -1))):
            cell, state, trace = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32), []
            for t in order:
                gates = self.w["in_"][way][codes[:, t]] + state @ self.w["rec"][way]
                gates[:, :3 * h] = sigmoid(gates[:, :3 * h])
                gates[:, 3 * h:] = np.tanh(gates[:, 3 * h:])
                i, f, o, g = np.split(gates, 4, axis=1)
                before, last = cell, state
                cell = f * cell + i * g
                squashed = np.tanh(cell)
                state = o * squashed
                states[t, :, way * h:(way + 1) * h] = state
                if keep:
                    trace.append((t, i, f, o, g, before, last, squashed))
            traces.append(trace)
        return states, traces

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradient for every weight."""
        n, length = codes.shape
        h = self.hidden
        states, traces = self._states(codes, keep=True)
        scores = states @ self.w["out"] + self.w["bias"]
        step = self.w["step"]
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = np.logaddexp.reduce(ahead[t - 1][:, :, None] + step, axis=1) + scores[t]
        for t in range(length - 2, -1, -1):
            back[t] = np.logaddexp.reduce(step + (scores[t + 1] + back[t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        truth = np.eye(TAGS, dtype=np.float32)[tags.T]
        pairs = np.exp(ahead[:-1, :, :, None] + step + (scores[1:] + back[1:])[:, :, None, :] - total[None, :, None, None])
        loss = total.sum() - (truth * scores).sum() - step[tags[:, :-1], tags[:, 1:]].sum()
        d_scores = np.exp(ahead + back - total[None, :, None]) - truth
        d = {"step": pairs.sum(axis=(0, 1)) - np.einsum("tni,tnj->ij", truth[:-1], truth[1:]),
             "out": np.einsum("tnh,tnk->hk", states, d_scores), "bias": d_scores.sum(axis=(0, 1)),
             "in_": np.zeros_like(self.w["in_"]), "rec": np.zeros_like(self.w["rec"])}
        d_states = d_scores @ self.w["out"].T
        for way, trace in enumerate(traces):
            d_state, d_cell = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
            for t, i, f, o, g, before, last, squashed in reversed(trace):
                d_state = d_state + d_states[t, :, way * h:(way + 1) * h]
                d_cell = d_cell + d_state * o * (1 - squashed ** 2)
                d_gates = np.concatenate([d_cell * g * i * (1 - i), d_cell * before * f * (1 - f),
                                          d_state * squashed * o * (1 - o), d_cell * i * (1 - g ** 2)], axis=1)
                np.add.at(d["in_"][way], codes[:, t], d_gates)
                d["rec"][way] += last.T @ d_gates
                d_state, d_cell = d_gates @ self.w["rec"][way].T, d_cell * f
        return float(loss) / n, {k: v / n for k, v in d.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.02, seed: int = 7) -> "Tagger":
        """Adam over shuffled batches with a falling step size."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        count, steps = 0, epochs * -(-len(codes) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(codes))
            for at in range(0, len(codes), batch):
                own = order[at:at + batch]
                _, slope = self.gradients(codes[own], tags[own])
                norm = np.sqrt(sum((g ** 2).sum() for g in slope.values()))
                count += 1
                for k, g in slope.items():
                    g = g * min(1.0, 5.0 / max(norm, 1e-9))
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g ** 2
                    change = mean[k] / (1 - 0.9 ** count) / (np.sqrt(square[k] / (1 - 0.99 ** count)) + 1e-8)
                    self.w[k] = (self.w[k] - rate * (1 - count / (steps + 1)) * change).astype(np.float32)
        return self

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window."""
        scores = self._states(codes, keep=False)[0] @ self.w["out"] + self.w["bias"]
        best, came = scores[0], []
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.w["step"]
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[t]
        tags = [best.argmax(axis=1)]
        rows = np.arange(len(codes))
        for way in reversed(came):
            tags.append(way[rows, tags[-1]])
        return np.stack(tags[::-1], axis=1)


def windows(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(start, codes) of overlapping windows over a whole text, padded at its end."""
    for start in range(0, max(len(codes) - STRIDE, 1), STRIDE):
        own = codes[start:start + WINDOW]
        yield start, np.pad(own, (0, WINDOW - len(own)))


def labelled_windows(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(codes, tags) around each rule span; for phone numbers also with the plus sign taken away.

    Numbers and codes that no rule accepts give windows too, so that the tagger learns to leave them.
    """
    ruled = rule_spans(text)
    others = [("", *m.span()) for m in LOOK_ALIKE.finditer(text) if all(m.end() <= a or b <= m.start() for _, a, b in ruled)]
    for kind, start, end in ruled + others:
        a = max(0, start - (WINDOW - min(end - start, WINDOW)) // 2)
        own = text[a:a + WINDOW]
        tags = np.zeros(WINDOW, np.int64)
        for k, s, e in rule_spans(own):
            tags[s:e] = 1 + KINDS.index(k)
        yield np.pad(character_codes(own), (0, WINDOW - len(own))), tags
        if kind == "phone":
            cut = own[:start - a] + own[start - a + 1:]
            bare = np.delete(tags, start - a)
            yield np.pad(character_codes(cut), (0, WINDOW - len(cut))), np.append(bare, 0)


def fit_tagger(docs: DataFrame, sample: int = 400, spans: int = 600, context: int = 4000) -> Tagger | None:
    """A tagger from about ``sample`` different texts with telling characters and at most ``spans`` windows.

    A first pass estimates how many such texts there are, so that a limit on their hashes
    picks the sample and no task sends more than its share to the driver.  Training reads
    ``context`` characters around the first telling ones of each text; tagging reads whole texts.
    """
    text = whole_text()
    telling = docs.select(text.alias("text"), F.xxhash64(text).alias("key"))
    count = telling.where(TOLD).agg(F.approx_count_distinct("key")).first()[0]
    limit = int(min(1.0, 1.2 * sample / max(count, 1)) * (1 << 62))
    part = F.substring("text", F.greatest(F.lit(1), F.regexp_instr("text", F.lit("[0-9@]{3}|@")) - context // 2), F.lit(context))
    chosen = telling.where(F.shiftrightunsigned("key", 2) < limit).where(TOLD).groupBy("key").agg(F.min(part).alias("text"))
    rows = sorted(chosen.collect())[:sample]
    found = [w for row in rows for w in labelled_windows(row["text"])][:spans]
    if not any(tags.any() for _, tags in found):
        return None
    codes, tags = map(np.stack, zip(*found))
    return Tagger().fit(codes, tags)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """For each text the spans that its windows give, joined where they overlap."""
    places, codes = [], []
    out: list[list[Span]] = [[] for _ in texts]

    def decode() -> None:
        for (n, start), tags in zip(places, tagger.decode(np.stack(codes))):
            edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
            for a, b in zip(edges, edges[1:]):
                if tags[a]:
                    out[n].append((KINDS[tags[a] - 1], start + int(a), start + int(b)))
        places.clear()
        codes.clear()

    for n, text in enumerate(texts):
        if not TELLING.search(text):
            continue
        for start, own in windows(character_codes(text)):
            if TELLING.search(text, start, start + WINDOW):
                places.append((n, start))
                codes.append(own)
                if len(places) == 1024:
                    decode()
    if places:
        decode()
    return [joined(spans, text) for spans, text in zip(out, texts)]


def joined(spans: list[Span], text: str) -> list[Span]:
    """Overlapping spans as one, of the kind of the longest, widened to whole words; only those with a digit or an at sign."""
    groups: list[list[Span]] = []
    end = -1
    for span in sorted(spans, key=lambda s: s[1:]):
        if span[1] < end:
            groups[-1].append(span)
        else:
            groups.append([span])
        end = max(end, span[2])
    whole = []
    for group in groups:
        start, end = group[0][1], max(s[2] for s in group)
        while start and text[start - 1].isalnum() and text[start].isalnum():
            start -= 1
        while end < len(text) and text[end].isalnum() and text[end - 1].isalnum():
            end += 1
        if whole and start < whole[-1][2]:
            start = whole.pop()[1]
        whole.append((max(group, key=lambda s: s[2] - s[1])[0], start, end))
    return [s for s in whole if TELLING.search(text, s[1], s[2])]


def all_spans(texts: list[str], tagger: Tagger | None) -> list[list[Span]]:
    """Rule spans, and tagged ones of seven characters or more that touch none of them."""
    ruled = [rule_spans(t) for t in texts]
    if tagger is None:
        return ruled
    out = []
    for own, more in zip(ruled, tagged_spans(texts, tagger)):
        new = [(f"likely_{k}", a, b) for k, a, b in more if b - a >= 7 and all(b <= s or e <= a for _, s, e in own)]
        out.append(sorted(own + new, key=lambda s: (s[1], s[0].startswith("likely_"), KINDS.index(s[0].removeprefix("likely_")))))
    return out


SPANS = "array<struct<kind:string,start:long,end:long>>"


def personal_data(docs: DataFrame, tagger: Tagger | None, text: str = "text") -> Column:
    """The personal data of each text as an array of (kind, start, end)."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf(SPANS)
    def run(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end")
        rows = [[dict(zip(names, s)) for s in spans] for at in range(0, len(texts), 500)
                for spans in all_spans(texts[at:at + 500].to_pylist(), shared.value)]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return run.asNondeterministic()(whole_text(text))


def mask(docs: DataFrame, tagger: Tagger | None, text: str = "text") -> Column:
    """The text with every span replaced by its kind in angle brackets; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(texts), 500):
            own = texts[at:at + 500].to_pylist()
            for text, spans in zip(own, all_spans([t or "" for t in own], shared.value)):
                parts, free = [], 0
                for kind, a, b in spans:
                    if b > free:
                        parts += [text[free:max(a, free)], f"<{kind.removeprefix('likely_')}>"]
                        free = b
                out.append(text if not spans else "".join(parts) + text[free:])
        return pa.array(out, pa.string())

    return run.asNondeterministic()(F.col(text).cast("string"))  # so that two uses of the text share one run


def mask_documents(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with masked texts; a column ``n_chars`` is brought up to date."""
    masked = docs.withColumn("text", mask(docs, tagger))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked
