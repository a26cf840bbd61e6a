"""Credentials in texts: fixed patterns, and formats inferred from what they find.

Patterns find values that follow a keyword or have a known shape. These labelled
values teach one probabilistic automaton per kind: their prefix tree is reduced
by merging states whose continuations do not differ significantly. Any other
string that an automaton finds about as likely as the values it learnt from is
reported too, so a credential is found without its keyword.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

KINDS = ["assign", "access", "hex"]
INFERRED = "inferred"
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KEYWORDS = ("passw", "secret", "token", "api")
#: A whole run of credential characters.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}")
SPANS = "array<struct<kind:string,start:int,end:int>>"
SAMPLE_VALUES = 400
LEAST_CHANCE = 1e-4


def pattern_spans(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Kind, start, end and value of all matches, leftmost and non-overlapping per kind."""
    low = text.lower()
    if any(word in low for word in KEYWORDS):
        for m in ASSIGN.finditer(text):
            if len(m[1]) >= 8:
                yield "assign", m.start(), m.end(), m[1]
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            if len(m[0]) >= 16:
                yield "access", m.start(), m.end(), m[0]
    for m in HEX.finditer(text):
        yield "hex", m.start(), m.end(), m[0]


class Automaton:
    """A probabilistic automaton learnt from example strings by merging states.

    States of the prefix tree are visited breadth first; each is merged into the
    first accepted state whose symbol and end frequencies differ from its own,
    here and in all states that follow, by no more than the Hoeffding bound.
    """

    def __init__(self, examples: list[str], confidence: float = 0.05):
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self.seen, self.ends, self.count = [0], [0], [defaultdict(int)]
        self.next: list[dict[str, int]] = [{}]
        for text in sorted(examples):
            self.insert(text)
        self.merge_states()
        self.lengths = min(map(len, examples)), max(map(len, examples))
        scores = sorted(self.score(e) for e in examples)
        self.least = scores[len(scores) // 100]

    def insert(self, text: str) -> None:
        state = 0
        self.seen[0] += 1
        for symbol in text:
            self.count[state][symbol] += 1
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.seen)
                self.seen.append(0)
                self.ends.append(0)
                self.count.append(defaultdict(int))
                self.next.append({})
            state = self.next[state][symbol]
            self.seen[state] += 1
        self.ends[state] += 1

    def alike(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.seen[a], self.seen[b]
            most = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return False
            for s in self.count[a].keys() | self.count[b].keys():
                if abs(self.count[a].get(s, 0) / n - self.count[b].get(s, 0) / m) > most:
                    return False
                if s in self.next[a] and s in self.next[b]:
                    todo.append((self.next[a][s], self.next[b][s]))
        return True

    def fold(self, a: int, b: int) -> None:
        """Add state b and the tree below it to state a."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            self.seen[a] += self.seen[b]
            self.ends[a] += self.ends[b]
            for s, n in self.count[b].items():
                self.count[a][s] += n
                if s in self.next[a]:
                    todo.append((self.next[a][s], self.next[b][s]))
                else:
                    self.next[a][s] = self.next[b][s]

    def merge_states(self) -> None:
        accepted = [0]
        known = {0}
        at = 0
        while at < len(accepted):
            state = accepted[at]
            for symbol in sorted(self.next[state]):
                child = self.next[state][symbol]
                if child in known:
                    continue
                match = next((a for a in accepted if self.alike(a, child)), None)
                if match is None:
                    accepted.append(child)
                    known.add(child)
                else:
                    self.next[state][symbol] = match
                    self.fold(match, child)
            # Folding may have hung new subtrees below states that were done.
            at = at + 1 if all(c in known for c in self.next[state].values()) else at
            if at == len(accepted):
                at = next((i for i, a in enumerate(accepted) if not known.issuperset(self.next[a].values())), at)
        renamed = {s: i for i, s in enumerate(accepted)}
        self.chance = [{s: self.count[a][s] / self.seen[a] for s in self.next[a]} for a in accepted]
        self.next = [{s: renamed[t] for s, t in self.next[a].items()} for a in accepted]
        del self.seen, self.ends, self.count

    def score(self, text: str) -> float:
        """Mean log likelihood of a character; an unknown one returns to the start at a small chance."""
        state, total = 0, 0.0
        for symbol in text:
            total += math.log(max(self.chance[state].get(symbol, 0), LEAST_CHANCE))
            state = self.next[state].get(symbol, 0)
        return total / len(text)


class CredentialModel:
    """An automaton for each kind of credential that was found often enough to learn from."""

    def __init__(self, examples: dict[str, list[str]], least_examples: int = 20):
        self.automata = {k: Automaton(v) for k, v in examples.items() if len(v) >= least_examples}

    def is_likely(self, text: str) -> bool:
        return any(a.lengths[0] <= len(text) <= a.lengths[1] and a.score(text) >= a.least
                   for a in self.automata.values())

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """Spans by start, then kind; inferred ones do not overlap those of the patterns."""
        text = text or ""
        found = [s[:3] for s in pattern_spans(text)]
        if re.search("[0-9]", text):
            taken = sorted(found, key=lambda s: s[1])
            for m in CANDIDATE.finditer(text):
                if (re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
                        and not any(a < m.end() and m.start() < b for _, a, b in taken) and self.is_likely(m[0])):
                    found.append((INFERRED, m.start(), m.end()))
        return sorted(found, key=lambda s: (s[1], [*KINDS, INFERRED].index(s[0])))


def least(values: set[str], count: int) -> list[str]:
    """The values with the least hashes: a sample that does not depend on their order."""
    return sorted(values, key=lambda v: (xxh64_intdigest(v.encode()), v))[:count]


def learn(docs: DataFrame, text_col: str = "text", sample_values: int = SAMPLE_VALUES) -> CredentialModel:
    """Learn formats from the values that the patterns find in all texts.

    Each kind is learnt from at most ``sample_values`` distinct values, those
    with the least hashes. Every task passes on no more than that, so what the
    driver chooses from grows by tasks and not by texts.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, set[str]] = {k: set() for k in KINDS}
        for batch in batches:
            for text in batch["text"].tolist():
                for kind, _, _, value in pattern_spans(text):
                    held[kind].add(value)
            held = {k: set(least(v, sample_values)) for k, v in held.items()}
        yield pd.DataFrame([(k, v, xxh64_intdigest(v.encode()) - (1 << 63)) for k, values in held.items()
                            for v in values], columns=["kind", "value", "hash"])

    found = (docs.select(F.col(text_col).alias("text")).where("text is not null")
             .mapInPandas(run, "kind string, value string, hash long").distinct())
    rank = F.row_number().over(Window.partitionBy("kind").orderBy("hash", "value"))
    rows = found.withColumn("rank", rank).where(F.col("rank") <= sample_values).collect()
    return CredentialModel({kind: [r["value"] for r in rows if r["kind"] == kind] for kind in KINDS})


def found_spans(text: Column, model: CredentialModel) -> Column:
    """Spans (kind, start, end in code points) of the credentials in a column of whole texts."""

    @F.pandas_udf(SPANS)
    def run(column: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in model.spans(t)]
                          for t in column.tolist()], dtype=object)

    return run(F.coalesce(text, F.lit("")))


def redacted(text: Column, model: CredentialModel, mark: str = "[credential]") -> Column:
    """The text with every credential replaced by a mark; NULL stays NULL."""

    @F.pandas_udf("string")
    def run(column: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else redact(t, model, mark) for t in column.tolist()], dtype=object)

    return run(text)


def redact(text: str, model: CredentialModel, mark: str) -> str:
    out, at = [], 0
    for _, start, end in model.spans(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])
