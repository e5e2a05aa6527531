"""Toxicity scores from a learned lexicon that also catches misspelled terms.

1. The lexicon is learned from labelled documents: word beginnings, whole short
   words, and in scripts without spaces any run of characters, that toxic
   documents have and others don't.
2. The terms form a trie. Levenshtein automata for one edit, intersected with
   the trie and made deterministic, give one transition table; numpy drives
   every word of a chunk of texts through it at once.
3. Each hit is typed by term, by whether it is spelled exactly, and by its
   context window: inside quotation marks or beside a word of reporting, or
   not. Labelled documents show how much each type of hit tells, so quoting a
   term weighs less than using it wherever the labels say so.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mutegate.llm.logistic import fit_logistic
from mutegate.session import materialize

TOXIC_FROM = 0.7
LEXICON_ROWS = 4_000  # most labelled documents of each kind that the lexicon is learned from
TRAINING_ROWS = 20_000  # most labelled documents that the final score is fitted on
TABLE_TERMS = 150  # terms in one automaton
LEAST_DOCUMENTS = 5  # labelled documents in which a word beginning must stand to be tested
FALSE_TERMS = 0.05  # share of the terms that may be there by chance
SHORTEST, LONGEST = 4, 12  # characters of a word beginning; shorter words are terms as a whole
SHORTEST_RUN, LONGEST_RUN = 2, 6  # characters of a term in a script without spaces
EDITS_FROM = 5  # shorter terms must be spelled exactly
WINDOW = 60  # characters on either side of a hit that count as its context

END = " "  # closes the terms that must be whole words
# Thai and Lao, Burmese, Khmer, Japanese, and Chinese characters stand without spaces.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x3FFFF))
UNSPACED_CLASS = "".join(f"{chr(a)}-{chr(b)}" for a, b in UNSPACED)

OPENING, CLOSING = "\"“„«‘", "\"”“»’"
REPORTING = ("said", "says", "wrote", "called", "quote", "quoted", "word", "term", "dit", "sagte", "dijo")


# Learning the lexicon


def _by_chance(bad: int, good: int, share: float) -> float:
    """How likely at least ``bad`` of ``bad + good`` documents are toxic when
    a ``share`` of all documents is."""
    n = bad + good
    log = lambda k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(share) + (n - k) * math.log(1 - share)
    return sum(math.exp(log(k)) for k in range(bad, n + 1))


def _candidates(text: str) -> Column:
    """What may be a term in a lower-case text, repeats included."""

    def beginnings(words: Column, shortest: int, longest: int) -> Column:
        lengths = lambda w: F.sequence(F.lit(shortest), F.least(F.length(w), F.lit(longest)))
        return F.flatten(F.transform(words, lambda w: F.transform(lengths(w), lambda k: F.substring(w, F.lit(1), k))))

    words = F.array_distinct(F.split(text, rf"[^\p{{L}}\p{{N}}]+|[{UNSPACED_CLASS}]+"))
    short = F.filter(words, lambda w: F.length(w).between(2, SHORTEST - 1))
    runs = F.array_distinct(F.regexp_extract_all(text, F.lit(f"[{UNSPACED_CLASS}]{{{SHORTEST_RUN},}}"), F.lit(0)))
    places = lambda r: F.sequence(F.lit(1), F.length(r) - SHORTEST_RUN + 1)
    ends = F.flatten(F.transform(runs, lambda r: F.transform(places(r), lambda i: F.substring(r, i, F.lit(LONGEST_RUN)))))
    return F.concat(
        beginnings(F.filter(words, lambda w: F.length(w) >= SHORTEST), SHORTEST, LONGEST),
        F.transform(short, lambda w: F.concat(w, F.lit(END))),
        beginnings(F.array_distinct(ends), SHORTEST_RUN, LONGEST_RUN),
    )


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Terms from a bounded table of ``text`` and ``toxic``: beginnings of words
    or runs, extended as long as nearly all their documents still have them, and
    short words, which end with a space. All
    are kept that toxic documents have far more often than chance explains, by
    the test of Benjamini and Hochberg.

    Copies of a toxic document would make all its words look toxic, so of
    documents that share the smallest hash of their long words one is read."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    long_words = F.filter(words, lambda w: F.length(w) >= 8)
    sketch = F.coalesce(F.array_min(F.transform(long_words, lambda w: F.xxhash64(w))), F.xxhash64("text"))
    labelled = labelled.withColumn("sketch", sketch).dropDuplicates(["sketch"]).drop("sketch")
    rows = labelled.select("toxic", F.lower("text").alias("text"))
    rows = rows.select("toxic", F.explode(F.array_distinct(_candidates("text"))).alias("term"))
    counts = rows.groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    bad, good = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not bad or not good:
        return []
    ratio = ((F.col("bad") + 0.5) / (bad + 1)) / ((F.col("good") + 0.5) / (good + 1))
    tested = counts.where(F.col("bad") + F.col("good") >= LEAST_DOCUMENTS)
    n_tested = tested.count()
    pure = sorted((_by_chance(r["bad"], r["good"], bad / (bad + good)), -r["bad"], r["term"]) for r in tested.where(ratio >= 15).collect())
    passed = max((i for i, (p, _, _) in enumerate(pure, 1) if p <= FALSE_TERMS * i / n_tested), default=0)
    found = {term: -n for _, n, term in pure[:passed]}
    longer = defaultdict(list)
    for term in found:
        longer[term[:-1]].append(term)
    terms: set[str] = set()
    for start in sorted(found, key=lambda t: (len(t), t)):
        if any(start[:k] in terms for k in range(1, len(start) + 1)):
            continue
        while next_ones := [t for t in longer[start] if found[t] >= 0.95 * found[start]]:
            start = next_ones[0]
        terms.add(start)
    return sorted(terms)


# The automaton


def compile_automaton(terms: list[str], edits_from: int = EDITS_FROM) -> tuple[np.ndarray, np.ndarray, str]:
    """``(next, found, letters)``: the trie of ``terms`` intersected with the
    automaton that accepts up to one edit, as a deterministic table.

    ``next[state, letter]`` has one column for each of ``letters``, one for
    any other character of a word and one for the word's end. Short terms and those
    in scripts without spaces must be spelled exactly. ``found[state]``
    is 0 or codes the best term that ends there: ``1 + term`` with an edit,
    ``1 + len(terms) + term`` without. State 0 is dead, 1 is the start."""
    letters = "".join(sorted(set("".join(terms)) - {END}))
    can_differ = [len(term) >= edits_from and not _is_unspaced(term[0]) for term in terms]
    children: list[dict[str, int]] = [{}]
    ends: dict[int, int] = {}
    editable = [False]  # whether a term long enough for an edit goes through the node
    for i, term in enumerate(terms):
        node = 0
        for c in term:
            editable[node] |= can_differ[i]
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                editable.append(False)
            node = children[node][c]
        editable[node] |= can_differ[i]
        ends[node] = i

    def with_missing_letters(state: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Skipping one letter of the term costs the edit."""
        skipped = {(child, 1) for node, edits in state if not edits for child in children[node].values() if editable[child]}
        return frozenset(state | skipped)

    def step(state: frozenset[tuple[int, int]], c: str) -> frozenset[tuple[int, int]]:
        out = set()
        for node, edits in state:
            if c in children[node]:
                out.add((children[node][c], edits))
            if not edits and editable[node]:
                out.add((node, 1))  # a letter too many
                out.update((child, 1) for child in children[node].values() if editable[child])  # a wrong letter
        return with_missing_letters(out)

    def best(state: frozenset[tuple[int, int]]) -> int:
        codes = (
            1 + ends[node] + (0 if edits else len(terms))
            for node, edits in state
            if node in ends and not (edits and not can_differ[ends[node]])
        )
        return max(codes, default=0)

    def at_end(state: frozenset[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        return frozenset((children[node][END], 0) for node, edits in state if not edits and END in children[node])

    start = with_missing_letters({(0, 0)})
    number, rows, found = {frozenset(): 0, start: 1}, [[0] * (len(letters) + 2)], [0, best(start)]
    states = [frozenset(), start]
    at = 1
    while at < len(states):
        row = []
        for c in (*letters, "\0", END):
            after = at_end(states[at]) if c == END else step(states[at], c)
            if after not in number:
                number[after] = len(states)
                states.append(after)
                found.append(best(after))
            row.append(number[after])
        rows.append(row)
        at += 1
    return np.array(rows, np.int32), np.array(found, np.int32), letters


@cache
def _symbols() -> np.ndarray:
    return np.fromiter((not (chr(i).isalnum() or chr(i).isspace()) for i in range(0x110000)), bool, 0x110000)


def _is_unspaced(c: str) -> bool:
    return any(a <= ord(c) <= b for a, b in UNSPACED)


@cache
def _unspaced_characters() -> np.ndarray:
    return np.fromiter((_is_unspaced(chr(i)) for i in range(0x110000)), bool, 0x110000)


@cache
def _word_characters() -> np.ndarray:
    return np.fromiter((chr(i).isalnum() for i in range(0x110000)), bool, 0x110000) | _unspaced_characters()


def find_terms(chars: np.ndarray, table: np.ndarray, found: np.ndarray, letters: str) -> tuple[np.ndarray, np.ndarray]:
    """``(positions, codes)`` of the words in ``chars`` (code points) that
    begin with a term: all words go through the automaton side by side. In scripts
    without spaces a word may begin at every character.

    A single symbol inside a word, as in ``st*pid``, counts as a wrong letter.
    What follows it is a word of its own, too; of hits that overlap in this way
    the better one stays."""
    chars = np.append(chars, np.uint32(ord("\n")))  # the last word ends, too
    solid, unspaced = _word_characters()[chars], _unspaced_characters()[chars]
    inside_word = solid.copy()
    inside_word[1:-1] |= _symbols()[chars[1:-1]] & solid[:-2] & solid[2:]
    kind = np.where(inside_word, _classes(letters)[chars], len(letters) + 1)
    opens = solid.copy()
    opens[1:] &= ~solid[:-1] | unspaced[1:] | unspaced[:-1]
    start = np.flatnonzero(opens)
    code, reach = np.zeros(len(start), np.int32), start.copy()
    alive, state = np.arange(len(start)), np.ones(len(start), np.int32)
    step = 0
    while len(alive):
        at = start[alive] + step
        inside = at < len(chars)
        alive, state, at = alive[inside], state[inside], at[inside]
        ended = np.where(solid[at] & ~unspaced[at], 0, found[table[state, -1]])  # a symbol or another script ends it as well
        better = ended > code[alive]
        code[alive[better]], reach[alive[better]] = ended[better], at[better] - 1
        state = table[state, kind[at]]
        running = state > 0
        alive, state, at = alive[running], state[running], at[running]
        better = found[state] > code[alive]
        code[alive[better]], reach[alive[better]] = found[state[better]], at[better]
        step += 1
    hit = np.flatnonzero(code)
    twice = start[hit][1:] <= reach[hit][:-1]
    later = code[hit][1:] > code[hit][:-1]
    hit = hit[~(np.append(False, twice & ~later) | np.append(twice & later, False))] if len(hit) else hit
    return start[hit], code[hit]


@cache
def _classes(letters: str) -> np.ndarray:
    classes = np.full(0x110000, len(letters), np.int16)
    classes[[ord(c) for c in letters]] = np.arange(len(letters))
    return classes


def is_quoted(text: str, at: int) -> bool:
    """Whether the context window of a hit marks it as somebody's words."""
    before, after = text[max(0, at - WINDOW) : at], text[at : at + WINDOW]
    opened = max(before.rfind(q) for q in OPENING)
    if opened >= 0 and any(q in after for q in CLOSING) and (before.count('"') % 2 or before[opened] != '"'):
        return True
    return bool(set(before.replace(":", " ").replace(",", " ").split()[-4:]) & set(REPORTING))


def compile_automata(terms: list[str], size: int = TABLE_TERMS) -> list[tuple[np.ndarray, np.ndarray, str]]:
    """As :func:`compile_automaton`, in tables of at most ``size`` terms, whose
    codes count all terms."""
    tables = []
    for first in range(0, len(terms), size):
        own = terms[first : first + size]
        table, found, letters = compile_automaton(own)
        exact = found > len(own)
        found = np.where(found == 0, 0, found + first + np.where(exact, len(terms) - len(own), 0)).astype(np.int32)
        tables.append((table, found, letters))
    return tables


def find_all_terms(chars: np.ndarray, tables: list[tuple[np.ndarray, np.ndarray, str]]) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`find_terms`, with the best code of each word in all tables."""
    hits = [find_terms(chars, *t) for t in tables]
    at, code = (np.concatenate([np.zeros(0, np.int64), *(h[i] for h in hits)]) for i in (0, 1))
    order = np.lexsort((code, at))
    at, code = at[order], code[order]
    last = np.append(at[1:] != at[:-1], True)[: len(at)]
    return at[last], code[last]


def _hit_finder(terms: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    tables = compile_automata(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            hits: list[list[int]] = []
            chunk: list[str] = []
            held = 0
            for i, text in enumerate(texts):
                chunk.append((text.as_py() or "").lower())
                held += len(chunk[-1]) + 1
                if held >= 1 << 20 or i == len(texts) - 1:
                    hits += _hits_of(chunk, tables)
                    chunk, held = [], 0
            yield pa.record_batch([ids, pa.array(hits, pa.list_(pa.int32()))], ["doc_id", "hits"])

    return run


def _hits_of(texts: list[str], tables: list[tuple[np.ndarray, np.ndarray, str]]) -> list[list[int]]:
    """For each text the codes of its hits, doubled, plus 1 where quoted."""
    joined = "\n".join(texts)
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts])
    at, codes = find_all_terms(chars, tables)
    hits: list[list[int]] = [[] for _ in texts]
    for place, code, row in zip(at.tolist(), codes.tolist(), np.searchsorted(ends, at, side="right").tolist()):
        begin = int(ends[row]) - len(texts[row]) - 1
        hits[row].append(2 * code + is_quoted(texts[row], place - begin))
    return hits


# The score


def score_toxicity(
    docs: DataFrame, labels: DataFrame, lexicon_rows: int = LEXICON_ROWS, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_hits`` and ``score`` from 0 to 1.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) are the only rows learned from.
    The lexicon comes from at most ``lexicon_rows`` documents of each kind,
    the final score from at most ``training_rows``, both picked by a hash of
    the id. A document scores by the total weight of its distinct kinds of
    hits and by the strongest. Null and empty texts have no hits and get the score
    of such texts; so does every text when the labels hold only one kind.
    Repeated rows score alike. An empty table gives an empty result. Other
    columns are not read."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long"), "toxic").distinct()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    few = [known.where(F.col("toxic") == kind).orderBy(*order).limit(lexicon_rows) for kind in (0, 1)]
    sample = docs.join(F.broadcast(few[0].unionByName(few[1])), "doc_id").select("toxic", "text")
    terms = learn_lexicon(materialize(sample, "toxicity_sample"))

    found = materialize(docs.mapInArrow(_hit_finder(terms), "doc_id long, hits array<int>"), "toxicity_hits")
    train = found.join(known, "doc_id").orderBy(*order).limit(training_rows).select("toxic", "hits").toPandas()
    y = train["toxic"].to_numpy(float)
    weights = _hit_weights(train["hits"], y, 4 * len(terms) + 2)
    of_hits = [weights[np.unique(np.asarray(h, int))] for h in train["hits"]]
    x = np.array([(w.sum(), w.max(initial=0.0)) for w in of_hits]).reshape(-1, 2)
    (by_sum, by_most), bias = fit_logistic(x, y)

    table = F.split(F.lit(" ".join(repr(float(w)) for w in weights)), " ").cast("array<double>")  # a constant of any length
    each = F.transform(F.array_distinct("hits"), lambda h: F.get(table, h))
    total = F.aggregate(each, F.lit(0.0), lambda a, w: a + w)
    strongest = F.greatest(F.coalesce(F.array_max(each), F.lit(0.0)), F.lit(0.0))
    raw = F.lit(bias) + total * float(by_sum) + strongest * float(by_most)
    score = 1 / (1 + F.exp(-F.least(F.greatest(raw, F.lit(-30.0)), F.lit(30.0))))
    return found.select("doc_id", F.size("hits").alias("n_hits"), score.alias("score"))


def _hit_weights(hits, toxic: np.ndarray, size: int) -> np.ndarray:
    """Smoothed log-likelihood ratio of each kind of hit."""
    seen = np.zeros((2, size))
    for codes, y in zip(hits, toxic.astype(int)):
        seen[y, np.unique(np.asarray(codes, int))] += 1
    bad, good = max((toxic == 1).sum(), 1), max((toxic == 0).sum(), 1)
    return np.log((seen[1] + 0.5 * bad / (bad + good)) / bad) - np.log((seen[0] + 0.5 * good / (bad + good)) / good)


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document. A third of the ids is held out, so
    that the score can be judged on labels it was not learned from."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = score_toxicity(docs, labels.where(~held_out))
    predicted = F.when(F.col("score") >= TOXIC_FROM, 1).otherwise(0)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "n_hits")
