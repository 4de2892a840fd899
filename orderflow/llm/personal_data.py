"""Find personal data: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the regular forms.  A linear-chain conditional random field
adds the irregular ones ("jo(at)example.com", "434-555-0199"): it labels the
words of a text from their shapes and neighbours, is trained on a small table
of labelled sentences and decoded with the Viterbi algorithm in numpy batches.
Words that consist of letters only are never personal data here, so a text
falls into short independent runs of other words, and most need no decoding."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import add_columns

KINDS = ("email", "ip", "card", "phone")

# Possessive and anchored forms of the patterns, so that long runs of digits
# or letters take linear time; each finds the leftmost longest matches.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MAYBE = re.compile(r"[0-9@]|[(\[]at[)\]]")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_valid(kind: int, text: str) -> bool:
    """The checks that every span must pass, however it was found."""
    digits = _digits(text)
    if kind == 1:
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in re.findall("[0-9]+", text)[:4])
    if kind == 2:
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == 0 or 8 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(index in KINDS, start, end) of everything the fixed patterns find."""
    spans = []
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            done = m.end()
            spans.append((0, start, done))
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return spans


# Invented sentences for training; a marked part is {kind:text}.  '#' stands
# for a digit and '@@' for letters, filled in anew for every copy.
LABELLED = (
    "write to {email:@@(at)example.com} before noon",
    "mail {email:@@.@@(at)mail.example.org}, please",
    "contact {email:@@[at]example.net} for details",
    "contact: {email:@@@example.com} or the desk",
    "call {phone:###-555-####} after lunch",
    "phone {phone:(###) 555-####} or come by",
    "tel. {phone:+## ### ######} on weekdays",
    "fax {phone:###.555.####} is out of order",
    "my number is {phone:+# (###) 555-####} at home",
    "the server {ip:##.##.##.##} did not answer",
    "from {ip:###.##.#.##:####} came ## requests",
    "card {card:#### #### #### ####} was declined",
    "pay with {card:################} or cash",
    "visa {card:####.####.####.####} expires soon",
    "version #.#.# was released in 20## with ## fixes",
    "section ##.# of the 20## report, page ###",
    "order ######## holds ## items for #### euros",
    "the key is @@##@@##@@## and token = \"##@@##@@##@@##@@##\"",
    "password=@@##@@####@@## was changed on ##/##/20##",
    "licensed under version #.# (see #)",
    "between 19## and 20## about ###,### people moved",
    "at ##:## the train left platform #",
    "serial ####-@@-#### and part @@-####",
    "a score of #-# after ## minutes",
    "isbn ###-#-##-######-# costs ##.## euros",
    "tweet by @@@ and @@@@ with ### likes",
)
COPIES = 12

Row = tuple[str, list[tuple[int, int, int]]]


def training_rows(seed: int = 7) -> list[Row]:
    """The labelled sentences with their letters and digits filled in."""
    rng = np.random.default_rng(seed)
    letters = list("abcdefghijklmnoprstuvwz")

    def fill(pattern: str) -> str:
        pattern = re.sub("@@", lambda _: "".join(rng.choice(letters, rng.integers(2, 8))), pattern)
        return re.sub("#", lambda _: str(rng.integers(1, 10)), pattern)

    rows = []
    for sentence in LABELLED * COPIES:
        text, spans = "", []
        for part in re.split(r"(\{\w+:[^}]*\})", sentence):
            if part.startswith("{"):
                kind, value = part[1:-1].split(":", 1)
                value = fill(value)
                spans.append((KINDS.index(kind), len(text), len(text) + len(value)))
                text += value
            else:
                text += fill(part)
        rows.append((text, spans))
    return rows


# Labels: 0 is no personal data; kind k begins with 1 + 2k and goes on with 2 + 2k.
LABELS = 1 + 2 * len(KINDS)
FEATURES = 1 << 12
_WORD = re.compile(r"\S+")
# These end a run, so that the items of a list are found one by one.
_LIST_MARKS = re.compile("[,;\n]")
_EDGE = "\"'`,;:!?.<>{}"


def shape(word: str) -> str:
    """Letters as a, digits as 9, other characters as they are."""
    return re.sub("[^\\W\\d_]", "a", re.sub("[0-9]", "9", word))


@cache
def _feature(name: str) -> int:
    value = 0
    for b in name.encode("utf-8", "surrogatepass"):
        value = (value * 1000003 ^ b) & 0xFFFFFFFF
    return (value ^ value >> 15) % FEATURES


def _shape_features(word: str) -> list[str]:
    s = shape(word[:64])
    short = re.sub(r"(.)\1+", r"\1+", s)
    digits = len(_digits(word))
    return [f"s={s}" if len(s) < 24 else "s=long", f"c={short[:24]}", f"d={min(digits, 20)}", f"n={min(len(word), 24)}",
            f"at={'@' in word or '(at)' in word or '[at]' in word}", f"dots={min(word.count('.'), 4)}", "mixed" if re.search("[a-z][0-9]|[0-9][a-z]", word.lower()) else "plain"]


def _runs(text: str) -> Iterator[tuple[list[tuple[int, int]], list[list[int]]]]:
    """Runs of neighbouring words that may be personal data: their spans
    without outer punctuation, and their features."""
    run: list[tuple[int, int]] = []
    context: list[list[int]] = []
    before, before_end = "", 0
    # Only the surroundings of digits and at-signs can matter.
    for start, end in _busy_words(text):
        word = text[start:end]
        between = text[run[-1][1] : start] if run else ""
        if run and (between.strip(_EDGE + " ") or _LIST_MARKS.search(between)):
            yield run, context
            run, context = [], []
        if not run:
            head = text[max(0, start - 24) : start].split()
            before = head[-1].strip(_EDGE).lower() if head else ""
        core = word.strip(_EDGE)
        a = start + word.find(core) if core else start
        tail = text[end : end + 24].split()
        names = _shape_features(core) + [f"prev={before[:12]}", f"prevs={shape(before[:12])}", f"next={shape(tail[0][:12]) if tail else ''}", "bias"]
        run.append((a, a + len(core)))
        context.append([_feature(n) for n in names])
        before = core.lower()
    if run:
        yield run, context


def _busy_words(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for hit in _MAYBE.finditer(text):
        if hit.start() < end:
            continue
        start = hit.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        m = _WORD.match(text, start)
        end = m.end()
        yield start, end


class ChainModel:
    """A linear-chain conditional random field: one weight per feature and
    label, and one per pair of neighbouring labels."""

    def __init__(self) -> None:
        self.emission = np.zeros((FEATURES, LABELS))
        self.transition = np.zeros((LABELS + 1, LABELS))  # the last row starts a run
        # "Goes on" may only follow "begins" or "goes on" of its kind.
        self.barred = np.zeros((LABELS + 1, LABELS))
        for k in range(len(KINDS)):
            inside = 2 + 2 * k
            self.barred[:, inside] = -1e9
            self.barred[[inside - 1, inside], inside] = 0

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.emission[features].sum(axis=-2)

    def fit(self, runs: list[tuple[list[list[int]], list[int]]], steps: int = 150, rate: float = 0.5, decay: float = 1e-3) -> ChainModel:
        """Maximise the likelihood by gradient steps with per-weight rates;
        runs of equal length are computed together."""
        groups = [(np.array([r[0] for r in g]), np.array([r[1] for r in g])) for g in _by_length(runs)]
        seen = [np.full_like(w, 1e-8) for w in (self.emission, self.transition)]
        for _ in range(steps):
            gradients = [-decay * self.emission * len(runs), -decay * self.transition * len(runs)]
            for features, labels in groups:
                self._add_gradient(features, labels, *gradients)
            for weight, gradient, total in zip((self.emission, self.transition), gradients, seen):
                total += gradient**2
                weight += rate * gradient / np.sqrt(total)
        return self

    def _add_gradient(self, features: np.ndarray, labels: np.ndarray, emission: np.ndarray, transition: np.ndarray) -> None:
        scores, steps = self.scores(features), self.transition + self.barred
        n, length = labels.shape
        forward = [scores[:, 0] + steps[-1]]
        for t in range(1, length):
            forward.append(_log_sum(forward[-1][:, :, None] + steps[None, :-1], 1) + scores[:, t])
        total = _log_sum(forward[-1], 1)
        after = np.zeros((n, LABELS))
        rows = np.arange(n)
        for t in range(length - 1, -1, -1):
            error = -np.exp(forward[t] + after - total[:, None])
            error[rows, labels[:, t]] += 1
            np.add.at(emission, features[:, t], error[:, None, :])
            coming = after + scores[:, t]
            if t:
                both = np.exp(forward[t - 1][:, :, None] + steps[None, :-1] + coming[:, None, :] - total[:, None, None])
                transition[:-1] -= both.sum(axis=0)
                np.add.at(transition, (labels[:, t - 1], labels[:, t]), 1)
                after = _log_sum(steps[None, :-1] + coming[:, None, :], 2)
            else:
                transition[-1] += error.sum(axis=0)

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The likeliest labels of runs of equal length (Viterbi)."""
        scores, steps = self.scores(features), self.transition + self.barred
        best, back = scores[:, 0] + steps[-1], []
        for t in range(1, features.shape[1]):
            paths = best[:, :, None] + steps[None, :-1]
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + scores[:, t]
        labels = [best.argmax(axis=1)]
        for pointers in reversed(back):
            labels.append(pointers[np.arange(len(pointers)), labels[-1]])
        return np.stack(labels[::-1], axis=1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _by_length(runs: Iterable) -> list[list]:
    groups = defaultdict(list)
    for run in runs:
        groups[len(run[0])].append(run)
    return list(groups.values())


def train(rows: list[Row]) -> ChainModel:
    """Fit the field to labelled texts: (text, [(kind, start, end), ...])."""
    runs = []
    for text, spans in rows:
        for words, features in _runs(text):
            labels = []
            for start, end in words:
                inside = next((s for s in spans if s[1] < end and start < s[2]), None)
                labels.append(0 if inside is None else 1 + 2 * inside[0] + (start > inside[1] and bool(labels) and labels[-1] in (1 + 2 * inside[0], 2 + 2 * inside[0])))
            runs.append((features, labels))
    return ChainModel().fit(runs)


# Words decoded at a time; a longer run is decoded on its own.
BATCH_WORDS = 1 << 18


def find_spans(texts: list[str | None], model: ChainModel) -> list[list[tuple[int, int, int, bool]]]:
    """(kind, start, end, found by pattern) for each text, by kind and start.
    What the patterns found stays; the field adds what does not overlap it."""
    results, runs = [], []
    for i, text in enumerate(texts):
        if not text or not _MAYBE.search(text):
            results.append([])
            continue
        results.append([(*s, True) for s in pattern_spans(text)])
        for words, features in _runs(text):
            runs.append((features, words, i))
    for group in _by_length(runs):
        size = max(1, min(4096, BATCH_WORDS // len(group[0][0])))
        for first in range(0, len(group), size):
            part = group[first : first + size]
            for (_, words, i), labels in zip(part, model.decode(np.array([r[0] for r in part]))):
                if labels.any():
                    results[i] += _new_spans(texts[i], results[i], words, labels)
    return [sorted(r) for r in results]


def _new_spans(text: str, known: list, words: list[tuple[int, int]], labels: np.ndarray) -> list[tuple[int, int, int, bool]]:
    spans = []
    for (start, end), label in zip(words, labels.tolist()):
        if label and label % 2 == 0 and spans:
            spans[-1] = (*spans[-1][:2], end, False)
        elif label:
            spans.append(((label - 1) // 2, start, end, False))
    return [
        s for s in spans
        if s[1] < s[2] and is_valid(s[0], text[s[1] : s[2]]) and not any(k[1] < s[2] and s[1] < k[2] for k in known if k[3])
    ]


def find_personal_data(docs: DataFrame, text: str = "text", labelled: list[Row] | None = None) -> DataFrame:
    """``docs`` with ``pii``: an array of (kind, start, end, by_pattern), in
    code points with the end exclusive, ordered by kind as in KINDS and start.

    A null or empty text has an empty array.  Every row and column comes back;
    a column named ``pii`` is replaced.  ``labelled`` replaces the training
    sentences."""
    model = train(labelled if labelled is not None else training_rows())

    def spans(texts: list) -> tuple[list]:
        return ([[v for s in found for v in (s[0], s[1], s[2], int(s[3]))] for found in find_spans(texts, model)],)

    flat = add_columns(docs, text, {"pii": "array<int>"}, spans)
    names = F.array(*[F.lit(k) for k in KINDS])
    at = lambda i, k: F.get("pii", 4 * i + k)
    return flat.withColumn("pii", F.when(F.size("pii") == 0, F.array()).otherwise(F.transform(
        F.sequence(F.lit(0), F.floor(F.size("pii") / 4).cast("int") - 1),
        lambda i: F.struct(F.get(names, at(i, 0)).alias("kind"), at(i, 1).alias("start"), at(i, 2).alias("end"), (at(i, 3) == 1).alias("by_pattern")),
    )).cast("array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in
    angle brackets, such as ``<email>``.  Overlapping spans become one mark."""
    model = train(training_rows())

    def masked(texts: list) -> tuple[list]:
        out = []
        for value, spans in zip(texts, find_spans(texts, model)):
            parts, at = [], 0
            for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
                if start >= at:
                    parts += [value[at:start], f"<{KINDS[kind]}>"]
                at = max(at, end)
            out.append(value if not parts else "".join(parts) + value[at:])
        return (out,)

    return add_columns(docs, text, {text: "string"}, masked).select(*[F.col(f"`{c}`") for c in docs.columns])
