"""Toxicity of documents by a weighted grammar of clauses.

A lexicon turns words into symbols: insults, threats, targets, negations and
reporting verbs.  Small transducers pass the symbols of a clause on and mark
what they find: an insult after a negation is *denied*, after a reporting verb
*reported*, after a target *aimed*.  Their composition is one transducer, whose
output tells which kind of match a clause holds.  A document is scored by its
matched clauses.  The weights of offences and marks are learned from labelled
documents within bounds: an aimed offence always counts for more than a bare
one, and a denied or reported one for less.

The lexicon starts from fixed words and learns more, as whole words or word
beginnings, from documents labelled as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.labelled import labelled_sample, with_score
from adlens.llm.words import Words, shingles, slices

SAMPLE_ROWS = 20_000
PREFIXES = (4, 5, 6)
CANDIDATES = 2000
COVER = 2

#: Words of the fixed lexicon, in English, German, French and Spanish.
LEXICON = {
    "insult": "idiot moron stupid loser scum trash pathetic worthless disgusting dumb Dummkopf Abschaum crétin imbécile "
    "estúpido imbécil",
    "threat": "kill hurt destroy murder strangle stab töten umbringen vernichten tuer détruire matar destruir",
    "target": "you your yours he she they him her them du dich dein sie ihr tu toi vous ton votre tú usted ustedes",
    "negation": "not never no isn't aren't nicht kein keine nie ne pas jamais nunca jamás",
    "report": "said says wrote called told claims quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(65, 91), *range(97, 123), ord("'"), *range(128, 256)]] = True
_CLAUSE_END = np.zeros(256, dtype=bool)
_CLAUSE_END[list(b".,;:!?\n\r|")] = True

OFFENCES = ("insult", "threat")


class Transducer(NamedTuple):
    """Steps from a state and a symbol to the next state and an output symbol.

    What isn't listed keeps the state and passes the symbol on.  Marks follow
    a symbol after spaces and are passed on too.
    """

    start: object
    steps: dict[tuple[object, str], tuple[object, str]]

    def step(self, state: object, symbol: str) -> tuple[object, str]:
        base, _, marks = symbol.partition(" ")
        state, out = self.steps.get((state, base), (state, base))
        return state, f"{out} {marks}".strip()


def marker(trigger: str, mark: str, after: str) -> Transducer:
    """Marks offences that follow ``trigger``; ``after`` is the state that an offence leaves."""
    return Transducer(
        "plain",
        {("plain", trigger): ("marking", trigger)} | {("marking", x): (after, f"{x} {mark}") for x in OFFENCES},
    )


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that feeds the output of ``first`` to ``second``."""
    start = (first.start, second.start)
    steps, seen, open_states = {}, {start}, [start]
    while open_states:
        a, b = open_states.pop()
        for symbol in LEXICON:
            next_a, passed = first.step(a, symbol)
            next_b, out = second.step(b, passed)
            steps[(a, b), symbol] = (next_a, next_b), out
            if (next_a, next_b) not in seen:
                seen.add((next_a, next_b))
                open_states.append((next_a, next_b))
    return Transducer(start, steps)


#: A negation denies only the next offence; a report or target holds to the end of the clause.
GRAMMAR = compose(
    compose(marker("negation", "denied", after="plain"), marker("report", "reported", after="marking")),
    marker("target", "aimed", after="marking"),
)
MATCHES = sorted({out for _, out in GRAMMAR.steps.values() if out.split()[0] in OFFENCES})


class Part(NamedTuple):
    """What an offence or mark adds to a match: its weight without labels, and the bounds of a learned one."""

    weight: float
    least: float
    most: float


PARTS = {
    "insult": Part(3.0, 1.0, np.inf),
    "threat": Part(3.0, 1.0, np.inf),
    "aimed": Part(1.0, 0.5, np.inf),
    "denied": Part(-2.0, -np.inf, -0.5),
    "reported": Part(-2.0, -np.inf, -0.5),
}
CONSTANT = Part(-2.0, -np.inf, np.inf)


def match_parts(match: str) -> list[str]:
    """The parts that weigh in a match; whom a denied or reported offence is aimed at doesn't matter."""
    parts = match.split()
    return parts if not {"denied", "reported"} & set(parts) else [x for x in parts if x != "aimed"]


HAS_PART = np.array([[part in match_parts(match) for part in PARTS] for match in MATCHES], dtype=float)


class Lexicon(NamedTuple):
    """Hashes of words and word beginnings, sorted, and the symbol of each."""

    hashes: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, learned: np.ndarray) -> Lexicon:
        entries = dict.fromkeys(learned.tolist(), 0)
        for symbol, text in enumerate(LEXICON.values()):
            entries |= dict.fromkeys(_words(pa.array([text])).hashes.tolist(), symbol)
        hashes = np.array(sorted(entries), dtype=np.uint64)
        return cls(hashes, np.array([entries[x] for x in hashes.tolist()]))

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word's symbol, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.symbols[at], -1)


def _words(column: pa.Array, prefixes: tuple[int, ...] = ()) -> Words:
    return Words(column, separators=~_LETTERS, prefixes=prefixes)


def clause_matches(column: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """How many matches of each kind in ``MATCHES`` each text has."""
    words = _words(column, PREFIXES)
    out = np.zeros((len(words), len(MATCHES)))
    symbols = lexicon.look_up(words.hashes)
    for hashes in words.prefixes.values():
        symbols = np.where(symbols < 0, lexicon.look_up(hashes), symbols)
    found = np.flatnonzero(symbols >= 0)
    text = np.searchsorted(words.first, found, side="right") - 1
    clause = np.cumsum(_CLAUSE_END[words.data])[words.start[found]] if len(found) else found
    # Only clauses with an offence can match.
    place = np.concatenate([[0], np.cumsum((text[1:] != text[:-1]) | (clause[1:] != clause[:-1]))]) if len(found) else found
    offends = np.bincount(place, symbols[found] < len(OFFENCES)) if len(found) else found
    names, kinds = list(LEXICON), {name: i for i, name in enumerate(MATCHES)}
    state, last = GRAMMAR.start, -1
    for i in np.flatnonzero(offends[place] > 0) if len(found) else ():
        if place[i] != last:
            state, last = GRAMMAR.start, place[i]
        state, match = GRAMMAR.step(state, names[symbols[found[i]]])
        if match in kinds:
            out[text[i], kinds[match]] += 1
    return out


def _vocabulary(words: Words) -> Iterator[np.ndarray]:
    """The distinct words and word beginnings of each text."""
    for a, b in zip(words.first, words.first[1:], strict=False):
        yield np.unique(np.concatenate([words.hashes[a:b], *(x[a:b] for x in words.prefixes.values())]))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each word and word beginning occurs."""
    for batch in slices(batches):
        found = list(_vocabulary(_words(batch.column("text"), PREFIXES)))
        label = np.repeat(batch.column("label").to_numpy(), [len(x) for x in found])
        features, at = np.unique(np.concatenate(found), return_inverse=True)
        toxic = np.bincount(at, label, len(features)).astype(np.int64)
        others = np.bincount(at, 1 - label, len(features)).astype(np.int64)
        yield pa.record_batch([features.view(np.int64), toxic, others], names=["feature", "toxic", "others"])


def _covered(batches: Iterator[pa.RecordBatch], features: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Which of the features each toxic text has; texts that are copies mostly share their ``family``."""
    for batch in slices(batches):
        words = _words(batch.column("text"), PREFIXES)
        rows = []
        for i, (found, label) in enumerate(zip(_vocabulary(words), batch.column("label").to_pylist(), strict=True)):
            if label and len(found):
                runs = shingles(words.hashes[words.first[i] : words.first[i + 1]], 3)
                rows.append((int(runs.min().view(np.int64)), np.flatnonzero(np.isin(features, found)).tolist()))
        if rows:
            family, has = zip(*rows, strict=True)
            yield pa.record_batch([pa.array(family), pa.array(has, pa.list_(pa.int64()))], names=["family", "has"])


def learn_words(sample: DataFrame) -> np.ndarray:
    """Words and word beginnings that few other texts have and that together cover the toxic ones."""
    counts = (
        sample.mapInArrow(_counted, "feature long, toxic long, others long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others"))
        .where("toxic >= 3 and others <= 0.02 * toxic")
        .orderBy(F.desc("toxic"), "feature")
        .limit(CANDIDATES)
        .toArrow()
    )
    features = counts.column("feature").to_numpy().view(np.uint64)
    rows = sample.mapInArrow(partial(_covered, features=features), "family long, has array<long>").collect()
    families = {row.family: row.has for row in rows}
    has = np.zeros((len(families), len(features)), dtype=bool)
    for i, found in enumerate(families.values()):
        has[i, found] = True
    missing, chosen = np.full(len(has), COVER), []
    while len(features) and len(has):
        gain = has[missing > 0].sum(axis=0)
        gain[chosen] = 0
        best = int(gain.argmax())
        if gain[best] < max(3, len(has) // 200):
            break
        chosen.append(best)
        missing -= has[:, best]
    return features[chosen]


def _matched(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts = clause_matches(batch.column("text"), lexicon)
        yield pa.record_batch(
            [batch.column("label"), pa.array(list(counts), pa.list_(pa.float64()))], names=["label", "counts"]
        )


def match_features(counts: np.ndarray) -> np.ndarray:
    """For each text and part, the logarithms of the counts of matches that have the part, summed; then a one."""
    return np.concatenate([np.log1p(counts) @ HAS_PART, np.ones((len(counts), 1))], axis=1)


def fit_weights(counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression on the match features, with each weight kept within its bounds."""
    x = match_features(counts)
    weights, least, most = np.array([*PARTS.values(), CONSTANT]).T
    prior = weights
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * (weights - prior)
        # Weights that a step would push over their bound stay there; the others move.
        free = ~((weights <= least) & (slope < 0) | (weights >= most) & (slope > 0))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        step = np.zeros(len(weights))
        step[free] = np.linalg.solve(bend[np.ix_(free, free)], slope[free])
        weights = np.clip(weights + np.clip(step, -2, 2), least, most)
    return weights


def _scored(batches: Iterator[pa.RecordBatch], lexicon: Lexicon, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "_text"):
        total = match_features(clause_matches(batch.column("_text"), lexicon)) @ weights
        yield with_score(batch, 1 / (1 + np.exp(-np.clip(total, -30, 30))))


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` and ``score``: how likely each document is toxic.

    ``labels`` has ``doc_id`` and ``toxic``; ``learn_from`` is a condition on
    ``doc_id`` that picks the rows to learn from, ``SAMPLE_ROWS`` at most.
    Whole texts are scored, from their words alone.  Null and empty texts have
    no matches and a low score.  Without labels of both kinds, the fixed
    lexicon and weights serve.  Repeated rows are scored each, and other
    columns are left out.
    """
    sample = labelled_sample(docs, labels, "toxic", learn_from, SAMPLE_ROWS)
    lexicon = Lexicon.of(learn_words(sample))
    rows = sample.mapInArrow(partial(_matched, lexicon=lexicon), "label int, counts array<double>").toArrow()
    known = rows.column("label").to_numpy()
    weights = np.array([part.weight for part in (*PARTS.values(), CONSTANT)])
    if len(np.unique(known)) == 2:
        counts = rows.column("counts").combine_chunks().flatten().to_numpy().reshape(-1, len(MATCHES))
        weights = fit_weights(counts, known)
    texts = docs.select(*keep, F.col("text").cast("string").alias("_text"))
    schema = docs.select(*keep, F.lit(0.0).alias("score")).schema
    return texts.mapInArrow(partial(_scored, lexicon=lexicon, weights=weights), schema)
