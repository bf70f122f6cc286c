"""Personal data in texts: exact patterns, and a conditional random field for what they miss.

Four patterns with checks find e-mail addresses, IP addresses, card numbers and
international phone numbers. A linear-chain conditional random field over word shapes adds phone
numbers without a country code, odd addresses and credentials. It is trained from
a small labelled table of made-up lines, and decodes many runs of
words at once with the Viterbi algorithm.

A word without a digit and without ``@`` can't be part of a span. The chain falls apart there, so
only runs of other words need decoding, with the same result as for the whole text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.blocks import bound_arrow_batches

KINDS = ("email", "ip", "card", "phone", "secret")
LABELS = ("none", "email", "ip", "phone", "secret")
SPAN_SCHEMA = "doc_id long, spans array<struct<kind:string,start:long,end:long,exact:boolean>>"

#: Lines with spans written as ``[kind text]``. In them # stands for any digit, ~ for a hexadecimal one, and ^ for a
#: capital or a digit; ``labelled_lines`` draws them, so that no real number or credential is part of the training.
PATTERNS = """
call me on [phone (0##) ###-####] after six
phone: [phone ###-####]
tel [phone 0## #### ####] or write
my number is [phone (###) ###-####] thanks
mobile [phone 0#### ######]
ring [phone ###-###-####] for details
fax [phone (0##) #### ###]
reach us under [phone 0##/#######] at noon
write to [email anna.b@localhost] today
mail: [email root@intranet]
email [email <jo@mailhost>] for help
contact [email max_m@server#] soon
questions go to [email team##@desk]
the host [ip 10.#.#.#:####] is down
connect to [ip 192.168.#.##:22] now
server at [ip 10.#.#.#/24] answers
proxy [ip 172.16.#.##:8080] refused it
token = [secret "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~"] in the file
api_key = [secret ~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~]
password = [secret "hunter#hunter##"]
secret: [secret "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~"]
key = [secret "^^^^^^^^^^^^^^^^^^^^"]
access_token = [secret "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~"]
client_secret: [secret ^^^^^^^^^^^^^^^^^^^^^^^^] for tests
in 19## we moved to ## Main Street
the price is ##.99 and 5 cents
version 2.0.# of 20##-03-04 is out
chapter # on page ### has ## lines
it grew by #.#% in 20##
see items 1, 2 and 3 below
room ### opens at 10:30 today
order ## was #,###,### units
the 1st and 2nd of 300
section #.# and table ##
about ####0 people in 24 hours
copyright 20## all rights reserved
follow @anna and @max# there
width ###x### and a4 paper
call # times within ## minutes
a key of ## letters and 1 number
phone # has 64 gb
isbn ##### in row #
from 19## to 19## and 1939-1945
"""
COPIES = 3


def labelled_lines(patterns: str = PATTERNS, copies: int = COPIES, seed: int = 1) -> list[str]:
    """The training table: each pattern some times, with invented digits and letters."""
    draw = random.Random(seed)
    signs = {"#": "0123456789", "~": "0123456789abcdef", "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"}
    return ["".join(draw.choice(signs[c]) if c in signs else c for c in line)
            for line in patterns.split("\n") if line for _ in range(copies)]


IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*")
NOT_DIGITS = str.maketrans("", "", " -().+")
DOUBLED = str.maketrans("0123456789", "0246813579")


def passes_luhn(digits: str) -> bool:
    other = digits[-2::-2].translate(DOUBLED)
    return (sum(map(int, digits[-1::-2])) + sum(map(int, other))) % 10 == 0


def emails(text: str) -> Iterable[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all pattern matches that pass their check, by kind, then start."""
    found = []
    if "@" in text:
        found += [(0, a, b) for a, b in emails(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts):
                found.append((1, *m.span()))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 13:
                digits = m[0].translate(NOT_DIGITS)
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((2, *m.span()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 9 <= len(m[0].translate(NOT_DIGITS)) <= 15:
                    found.append((3, *m.span()))
    return found


def shape(word: str) -> str:
    """Letters as a or A, digits as 9, repeats shortened: ``(017)`` becomes ``(9)``."""
    kinds = re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub(r"[^\W\d_A-Z]", "a", word[:80])))
    return re.sub(r"(.)\1+", r"\1", kinds)[:12]


def features(word: str, before: list[str]) -> list[str]:
    digits = sum(c.isdigit() for c in word)
    letters = sum(c.isalpha() for c in word)
    cue = " ".join(before[-2:]).lower()
    return ["always", "shape " + shape(word), f"digits {min(digits, 12)}", f"letters {min(letters, 12) // 3}",
            f"length {min(len(word), 40) // 8}", "at" * ("@" in word) or "no at",
            "before " + (before[-1].lower() if before else ""),
            "assigned" * bool(re.search(r"(token|key|secret|password)\s*[=:]$", cue)) or "not assigned"]


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


@dataclass
class ChainField:
    """Weights of a linear-chain conditional random field; label 0 stands on both ends."""

    index: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray

    def scores(self, run: list[list[str]]) -> np.ndarray:
        return np.array([self.emission[[self.index[f] for f in fs if f in self.index]].sum(axis=0) for fs in run])

    def decode(self, runs: list[list[list[str]]]) -> list[np.ndarray]:
        """The best labels of each run; runs of one length are decoded together."""
        out: list = [None] * len(runs)
        by_length: dict[int, list[int]] = {}
        for k, run in enumerate(runs):
            by_length.setdefault(len(run), []).append(k)
        for length, members in by_length.items():
            score = np.stack([self.scores(runs[k]) for k in members])
            best, back = self.transition[0] + score[:, 0], []
            for t in range(1, length):
                reach = best[:, :, None] + self.transition
                back.append(reach.argmax(axis=1))
                best = reach.max(axis=1) + score[:, t]
            label = (best + self.transition[:, 0]).argmax(axis=1)
            labels = [label]
            for step in reversed(back):
                label = step[np.arange(len(label)), label]
                labels.append(label)
            for k, row in zip(members, np.stack(labels[::-1], axis=1)):
                out[k] = row
        return out


def runs_of(text: str) -> list[list[tuple[int, int, list[str]]]]:
    """Runs of neighbouring words that may hold personal data: bounds and features of each."""
    runs, end = [], -1
    for m in WORD.finditer(text):
        before = text[max(0, m.start() - 40):m.start()].split()
        item = (m.start(), m.end(), features(m[0], before))
        if end >= 0 and text[end:m.start()].isspace():
            runs[-1].append(item)
        else:
            runs.append([item])
        end = m.end()
    return runs


def unmarked(line: str) -> tuple[str, list[tuple[int, int, int]]]:
    """A labelled line's text and its spans with their labels."""
    text, marks = "", []
    for part in re.split(r"(\[[a-z]+ [^\]]*\])", line):
        if m := re.fullmatch(r"\[([a-z]+) ([^\]]*)\]", part):
            marks.append((len(text), len(text) + len(m[2]), LABELS.index(m[1])))
            part = m[2]
        text += part
    return text, marks


def train_field(examples: list[str] | None = None, steps: int = 300, ridge: float = 0.05) -> ChainField:
    """Fit the field to labelled lines, spans written as ``[kind text]``, by gradient ascent on
    the conditional likelihood."""
    data = []
    for line in labelled_lines() if examples is None else examples:
        text, marks = unmarked(line)
        for run in runs_of(text):
            labels = [next((k for a, b, k in marks if a <= s < b), 0) for s, _, _ in run]
            data.append(([f for *_, f in run], labels))
    index = {f: k for k, f in enumerate(sorted({f for run, _ in data for fs in run for f in fs}))}
    n, rate = len(LABELS), 4 / max(len(data), 40)
    field = ChainField(index, np.zeros((len(index), n)), np.zeros((n, n)))
    for _ in range(steps):
        emission, transition = -ridge * field.emission, -ridge * field.transition
        for run, labels in data:
            score = field.scores(run)
            forward, backward = [field.transition[0] + score[0]], [field.transition[:, 0]]
            for s in score[1:]:
                forward.append(log_sum(forward[-1][:, None] + field.transition, 0) + s)
            for s in score[:0:-1]:
                backward.append(log_sum(field.transition + (s + backward[-1])[None, :], 1))
            backward.reverse()
            total = log_sum(forward[-1] + backward[-1], 0)
            path = [0, *labels, 0]
            for a, b in zip(path, path[1:]):
                transition[a, b] += 1
            transition[0] -= np.exp(forward[0] + backward[0] - total)
            transition[:, 0] -= np.exp(forward[-1] + backward[-1] - total)
            for t, fs in enumerate(run):
                rows = [index[f] for f in fs]
                emission[rows] -= np.exp(forward[t] + backward[t] - total)
                emission[rows, labels[t]] += 1
                if t:
                    transition -= np.exp(forward[t - 1][:, None] + field.transition
                                         + (score[t] + backward[t])[None, :] - total)
        field.emission += rate * emission
        field.transition += rate * transition
    return field


def find_personal_data(texts: list[str | None], field: ChainField) -> list[list[tuple[int, int, int, bool]]]:
    """Spans (kind, start, end, exact) of each text, by kind, then start. The field's spans
    never overlap exact ones, nor numbers that a pattern looked at and refused."""
    out, runs, places = [], [], []
    for k, text in enumerate(texts):
        text = text or ""
        exact = exact_spans(text)
        out.append([(*s, True) for s in exact])
        if not exact and not DIGIT.search(text) and "@" not in text:
            continue
        taken = sorted([(a, b) for _, a, b in exact]
                       + [m.span() for m in CARD.finditer(text) if m.end() - m.start() >= 13])
        starts = [a for a, _ in taken]
        for run in runs_of(text):
            first = np.searchsorted(starts, run[0][0], side="right") - 1
            near = taken[max(first, 0):np.searchsorted(starts, run[-1][1])]
            part: list = []
            for item in [*run, None]:
                if item is None or any(a < item[1] and item[0] < b for a, b in near):
                    if part:
                        runs.append([f for *_, f in part])
                        places.append((k, part))
                    part = []
                else:
                    part.append(item)
    for (k, part), labels in zip(places, field.decode(runs)):
        t = 0
        while t < len(part):
            end = t + 1
            while end < len(part) and labels[end] == labels[t]:
                end += 1
            if labels[t]:
                start, stop = part[t][0], part[end - 1][1]
                word = texts[k][start:stop]
                inner = word.strip("\"'<>,;:.!?|*%&$#")
                start += word.find(inner)
                out[k].append((KINDS.index(LABELS[labels[t]]), start, start + len(inner), False))
            t = end
    return [sorted(spans) for spans in out]


def personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its spans in code points, end exclusive. Missing and empty texts
    have none."""
    bound_arrow_batches(documents.sparkSession)
    field = train_field()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())])

    def spans(batches):
        for batch in batches:
            found = find_personal_data(batch.column(1).to_pylist(), field)
            rows = [[{"kind": KINDS[k], "start": a, "end": b, "exact": e} for k, a, b, e in s] for s in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))],
                                             names=["doc_id", "spans"])

    return (documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
            .mapInArrow(spans, SPAN_SCHEMA))
