"""SentencePiece segmentations of whole texts, sampled without replacement.

Every way to spell a text with pieces of the vocabulary is a path through a
lattice. Sampling follows the Gumbel top-k trick: each path has a perturbed
score, and the ``k`` best are ``k`` distinct samples. They are found by A*
search from the top down. The exact mass of each part of the lattice, known
from a backward pass, is its heuristic, so a part is entered only when its
best path is the next sample.

The vocabulary orders its pieces by rank instead of giving probabilities; the
piece with id ``r`` gets a probability in proportion to ``1 / (r + 2)``, much as
word frequencies fall with their rank.
Random numbers come from a hash of the row key and the place in the text, so
every run, and every retried task, samples the same.

Pieces don't cross from one word to the next. The lattice is therefore built
once for each distinct word of a chunk of texts, with numpy on all of them
side by side.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mutegate.llm.textkit import mix, powers

SAMPLES = 2
CHUNK_CHARS = 1 << 18
SPACE = "▁"  # stands for a space in pieces
NO_CHAR = np.uint32(0x1FFFFF)  # beyond Unicode
MODEL_FILE = "piece_bpe_32k.model"

SCHEMA = "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double"


@dataclass
class Vocabulary:
    """Pieces as a trie whose edges are in a hash table."""

    keys: np.ndarray
    values: np.ndarray
    piece: np.ndarray  # of each trie node, or -1
    weight: np.ndarray  # log probability of each piece
    byte_ids: np.ndarray
    shift: int

    def follow(self, node: np.ndarray, char: np.ndarray) -> np.ndarray:
        """The node after each ``node`` on ``char``, 0 where there is none."""
        key = (node.astype(np.uint64) << np.uint64(21)) | char.astype(np.uint64)
        slot = ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(self.shift)).astype(np.int64)
        seen = self.keys[slot]
        match = seen == key
        out = self.values[slot] * match
        todo = np.flatnonzero(~match & (seen != 0))
        while len(todo):
            slot[todo] = (slot[todo] + 1) % len(self.keys)
            seen = self.keys[slot[todo]]
            match = seen == key[todo]
            out[todo[match]] = self.values[slot[todo[match]]]
            todo = todo[~match & (seen != 0)]
        return out


@cache
def load_vocabulary(model: bytes) -> Vocabulary:
    import sentencepiece  # only needed where texts are cut, as all other operators run without it

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    edges: dict[tuple[int, int], int] = {}
    piece_of = [-1, -1]  # node 0 is none, node 1 the root
    byte_ids = np.zeros(256, np.int32)
    weight = np.full(processor.vocab_size(), -np.inf)
    for i in range(processor.vocab_size()):
        if processor.is_byte(i):
            byte_ids[int(processor.id_to_piece(i)[3:5], 16)] = i
        elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
            node = 1
            for c in processor.id_to_piece(i):
                node = edges.setdefault((node, ord(c)), len(piece_of))
                if node == len(piece_of):
                    piece_of.append(-1)
            piece_of[node] = i
            weight[i] = -np.log(2 + i)
    bits = int(4 * len(edges)).bit_length()
    keys, values = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32)
    for (node, char), after in edges.items():
        key = (node << 21) | char
        slot = (key * 0x9E3779B97F4A7C15 % (1 << 64)) >> (64 - bits)
        while keys[slot]:
            slot = (slot + 1) % (1 << bits)
        keys[slot], values[slot] = key, after
    return Vocabulary(keys, values, np.array(piece_of, np.int32), weight, byte_ids, 64 - bits)


@dataclass
class Lattice:
    """Arcs of distinct words; those that leave place ``i`` of the joined
    words are ``first[i]`` to ``last[i]``, shortest first."""

    first: np.ndarray
    last: np.ndarray
    length: np.ndarray
    piece: np.ndarray  # -1: no piece, spelled in several bytes
    share: np.ndarray  # probability of the arc, given its place


def build_lattice(chars: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> Lattice:
    """``chars`` holds the words, ``ends`` each one's end: a place with a character
    that no piece has, so that none goes on into the next word."""
    n = len(chars)
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(n)  # characters to the word's end
    # Places at the same distance from the end, and so their arcs, lie side by side.
    order = np.argsort(left.astype(np.uint16) if left.max() < 1 << 16 else left, kind="stable")[len(ends) :]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at, reached, node = np.arange(len(order)), order, np.ones(len(order), np.int32)
    count = np.zeros(len(order), np.int64)
    while len(at):
        node = vocabulary.follow(node, chars[reached])
        on = np.flatnonzero(node)
        at, reached, node = at[on], reached[on] + 1, node[on]
        piece = vocabulary.piece[node]
        hit = np.flatnonzero(piece >= 0)
        if found:
            found.append((at[hit], reached[hit], piece[hit]))
        else:
            alone = np.full(len(order), -1, np.int32)
            alone[at[hit]] = piece[hit]
            found.append((np.arange(len(order)), order + 1, alone))
        count[found[-1][0]] += 1
    begin = np.concatenate([[0], np.cumsum(count)])
    after, pieces = np.zeros(begin[-1], np.int64), np.zeros(begin[-1], np.int32)
    length = np.zeros(begin[-1], np.int32)
    free = begin[:-1].copy()
    for step, (place, reached, piece) in enumerate(found):
        arc = free[place]
        after[arc], pieces[arc], length[arc] = reached, piece, step + 1
        free[place] = arc + 1
    rarest = vocabulary.weight[np.isfinite(vocabulary.weight)].min()
    total = np.append(vocabulary.weight, 2 * rarest)[pieces]
    plain = np.flatnonzero((found[0][2] < 0) & (chars[order] < 128))
    pieces[begin[plain]] = vocabulary.byte_ids[chars[order[plain]]]

    # Backward pass: the mass of all paths from each place to its word's end,
    # for all places at the same distance from the end at once.
    mass = np.zeros(n)
    cuts = np.cumsum(np.bincount(left)[1:]).tolist()
    for a, b in zip([0, *cuts], cuts):
        x, y = begin[a], begin[b]
        total[x:y] += mass[after[x:y]]
        mass[order[a:b]] = np.logaddexp.reduceat(total[x:y], begin[a:b] - x)
    share = np.exp(total - np.repeat(mass[order], count))
    first, last = np.zeros(n, np.int64), np.zeros(n, np.int64)
    first[order], last[order] = begin[:-1], begin[1:] - 1
    return Lattice(first, last, length, pieces, share)


def _stream(key: np.ndarray, sample: int) -> np.ndarray:
    """What :func:`_draw` needs to know of a row's key."""
    return mix(key + np.uint64(2 * sample + 1))


def _draw(stream: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Random numbers within (0, 1), fixed by their arguments."""
    h = mix(stream + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return ((h >> np.uint64(12)).astype(float) + 0.5) / 2.0**52


def _uniform(key: np.ndarray, place: np.ndarray, sample: int) -> np.ndarray:
    return _draw(_stream(key, sample), place)


def _choose(lattice: Lattice, at: np.ndarray, u: np.ndarray) -> np.ndarray:
    """One arc for each place, drawn by its share."""
    chosen, last = lattice.first[at], lattice.last[at]
    arc, todo = chosen, np.arange(len(at))
    while len(todo):
        share = lattice.share[arc]
        on = np.flatnonzero((u >= share) & (arc < last))
        u, arc, last, todo = u[on] - share[on], arc[on] + 1, last[on], todo[on]
        chosen[todo] = arc
    return chosen


def _highest(values: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest values, highest first, equal ones in order."""
    if k >= len(values):
        return np.argsort(-values, kind="stable")
    among = np.flatnonzero(values >= np.partition(values, -k)[-k])
    return among[np.argsort(-values[among], kind="stable")[:k]]


def _below(location: np.ndarray, bound: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Gumbel variables at ``location``, given that they stay below ``bound``."""
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        value = location - np.log(np.exp(np.minimum(location - bound, 0)) - np.log(u))
    return np.where(np.isfinite(location), value, -np.inf)


def sample_segmentations(
    texts: list[str], keys: np.ndarray, k: int, vocabulary: Vocabulary
) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to ``k`` distinct segmentations of each text, best perturbed score
    first: ``(ids, log probability, log inclusion score)``."""
    spelled = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
    chars = np.frombuffer("".join(spelled).encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in spelled])]).astype(np.int64)
    n = len(chars)
    out: list[list[tuple[np.ndarray, float, float]]] = [[] for _ in texts]
    for i in np.flatnonzero(np.diff(bounds) == 0):
        out[i].append((np.zeros(0, np.int32), 0.0, 0.0))
    if n == 0:
        return out
    space, feed = chars == ord(SPACE), chars == 10
    opens = feed.copy()
    opens[1:] |= feed[:-1] | (space[1:] & ~space[:-1])
    opens[bounds[:-1][np.diff(bounds) > 0]] = True
    start = np.flatnonzero(opens)
    end = np.append(start[1:], n)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(chars.astype(np.uint64) + np.uint64(1)) * powers(n))])
    word = mix((sums[end] - sums[start]) * powers(n + 1, inverse=True)[start])
    _, one, kind = np.unique(word, return_index=True, return_inverse=True)
    sizes = (end - start)[one]
    ends = np.cumsum(sizes + 1) - 1
    source = np.repeat(start[one] - (ends - sizes), sizes + 1) + np.arange(ends[-1] + 1)
    joined = np.append(chars, NO_CHAR)[source]
    joined[ends] = NO_CHAR
    lattice = build_lattice(joined, ends, vocabulary)
    # What turns a place in the texts into the same place of its distinct word.
    to_word = (ends - sizes)[kind] - start
    word_row = np.searchsorted(bounds, start, "right") - 1
    keys = keys.astype(np.uint64)

    def complete(path: np.ndarray, at: np.ndarray, words: np.ndarray, sample: int) -> None:
        """Draw the rest of ``words`` from the places ``at``, side by side."""
        stream = _stream(keys, 3 * sample)[word_row[words]]
        origin, shift, stop = bounds[word_row[words]], to_word[words], end[words]
        while len(at):
            arc = _choose(lattice, at + shift, _draw(stream, at - origin))
            path[at] = arc
            at = at + lattice.length[arc]
            on = np.flatnonzero(at < stop)
            at, stream, origin, shift, stop = at[on], stream[on], origin[on], shift[on], stop[on]

    some = np.flatnonzero(np.diff(bounds))
    paths = [np.full(n, -1, np.int64)]
    complete(paths[0], start, np.arange(len(start)), 0)
    value = np.zeros(len(texts))
    value[some] = -np.log(-np.log(_uniform(keys[some], np.zeros(len(some)), 1)))
    # Per text: the parts of the lattice that are still closed, best first, as
    # (-score of its best path, path it leaves, place, arcs that are taken).
    closed: list[list[tuple[float, int, int, tuple[int, ...]]]] = [[] for _ in texts]
    scores: list[dict[int, tuple[np.ndarray, float, float]]] = []
    current = some
    begins = bounds[:-1].copy()
    for sample in range(k):
        path = paths[sample]
        on = np.flatnonzero(path >= 0)
        arc = path[on]
        share = lattice.share[arc]
        run = np.cumsum(np.log(share))
        cut = np.searchsorted(on, bounds)
        row = np.repeat(np.arange(len(texts)), np.diff(cut))
        before = np.concatenate([[0.0], run])
        so_far = before[:-1] - before[cut[row]]
        with np.errstate(divide="ignore"):
            location = so_far + np.log(np.maximum(1 - share, 0.0) * (share < 1 - 1e-12))
        parts = _below(location, value[row], _draw(_stream(keys, 3 * sample + 2)[row], on - bounds[row]))
        ids, spelled_by = lattice.piece[arc], chars[on]
        fresh = np.searchsorted(on, begins)
        scores.append({})
        for i in current.tolist():
            a, b = cut[i], cut[i + 1]
            spelled_out = _with_bytes(ids[a:b], spelled_by[a:b], vocabulary)
            scores[sample][i] = (spelled_out, float(before[b] - before[a]), float(value[i]))
            for t in (_highest(parts[fresh[i] : b], k - sample) + fresh[i]).tolist():
                if np.isfinite(parts[t]):
                    heapq.heappush(closed[i], (-float(parts[t]), sample, int(on[t]), (int(arc[t]),)))
        if sample + 1 == k:
            break
        path = np.full(n, -1, np.int64)
        going, resume, unfinished = [], [], []
        opened = [(i, *heapq.heappop(closed[i])) for i in current.tolist() if closed[i]]
        rows, places = np.array([(i, place) for i, _, _, place, _ in opened], np.int64).reshape(-1, 2).T
        picks, again = (_uniform(keys[rows], places - bounds[rows], 3 * sample + c) for c in (1001, 2002))
        within = np.searchsorted(start, places, "right") - 1
        arcs, stops = (x[places + to_word[within]].tolist() for x in (lattice.first, lattice.last + 1))
        for nth, (i, score, parent, place, taken) in enumerate(opened):
            value[i] = -score
            inside, a, b = int(within[nth]), arcs[nth], stops[nth]
            share = lattice.share[a:b].copy()
            share[np.array(taken) - a] = 0
            u = picks[nth] * share.sum()
            pick = min(int(np.searchsorted(np.cumsum(share), u, side="right")), int(np.flatnonzero(share)[-1]))
            path[bounds[i] : place] = paths[parent][bounds[i] : place]
            path[place] = a + pick
            share[pick] = 0
            if share.sum() > 1e-12:
                prefix = path[bounds[i] : place]
                here = np.log(lattice.share[prefix[prefix >= 0]]).sum() + np.log(share.sum())
                rest = _below(np.array([here]), value[i : i + 1], again[nth : nth + 1])[0]
                heapq.heappush(closed[i], (-float(rest), sample + 1, place, (*taken, int(a + pick))))
            begins[i] = place + 1
            after = place + lattice.length[a + pick]
            if after < end[inside]:
                resume.append(np.array([after]))
                unfinished.append(np.array([inside]))
            rest_of_text = np.arange(inside + 1, np.searchsorted(start, bounds[i + 1]))
            resume.append(start[rest_of_text])
            unfinished.append(rest_of_text)
            going.append(i)
        current = np.array(going, np.int64)
        paths.append(path)
        if resume:
            complete(path, np.concatenate(resume), np.concatenate(unfinished), sample + 1)
    for i in some.tolist():
        threshold = -closed[i][0][0] if closed[i] else -np.inf
        for found in scores:
            if i in found:
                ids, log_prob, _ = found[i]
                # log(1 - exp(-exp(x))): the chance to score above the threshold
                x = log_prob - threshold
                inclusion = 0.0 if x > 3.6 else x if x < -30 else float(np.log(-np.expm1(-np.exp(x))))
                out[i].append((ids, log_prob, inclusion))
    return out


def _with_bytes(ids: np.ndarray, chars: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Spell characters of several bytes that have no piece."""
    unknown = np.flatnonzero(ids < 0)
    if not len(unknown):
        return ids
    spelled = [vocabulary.byte_ids[list(chr(c).encode("utf-8", "surrogatepass"))] for c in chars[unknown].tolist()]
    parts, at = [], 0
    for i, one in zip(unknown.tolist(), spelled):
        parts += [ids[at:i], one]
        at = i + 1
    return np.concatenate([*parts, ids[at:]])


def _sampler(model: bytes, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model)
        for batch in batches:
            ids, keys, texts = batch.columns
            keys = keys.to_numpy(zero_copy_only=False).view(np.uint64)
            begin = held = 0
            chunk: list[str] = []
            for i in range(len(texts)):
                chunk.append(texts[i].as_py() or "")
                held += len(chunk[-1])
                if held >= CHUNK_CHARS or i == len(texts) - 1:
                    found = sample_segmentations(chunk, keys[begin : i + 1], k, vocabulary)
                    yield _rows(ids.slice(begin, i + 1 - begin), found)
                    begin, held, chunk = i + 1, 0, []

    return run


def _rows(doc_id: pa.Array, found: list[list[tuple[np.ndarray, float, float]]]) -> pa.RecordBatch:
    flat = [one for samples in found for one in samples]
    offsets = np.concatenate([[0], np.cumsum([len(ids) for ids, _, _ in flat])])
    values = np.concatenate([ids for ids, _, _ in flat]).astype(np.int32)
    return pa.record_batch(
        [
            doc_id.take(pa.array(np.repeat(np.arange(len(found)), [len(s) for s in found]))),
            pa.array([j for samples in found for j in range(len(samples))], pa.int32()),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)),
            pa.array([p for _, p, _ in flat], pa.float64()),
            pa.array([q for _, _, q in flat], pa.float64()),
        ],
        ["doc_id", "sample", "ids", "log_prob", "log_inclusion"],
    )


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, or the one in the folder that the
    environment variable TOKENIZER_DIR names. Tasks get its content."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_samples(docs: DataFrame, samples: int = SAMPLES, seed: int | Column = 0, model: str | None = None) -> DataFrame:
    """``samples`` segmentations of each row of ``docs`` (``doc_id``,
    ``text``): ``doc_id, sample, ids, log_prob, log_inclusion``.

    The ids of each sample decode to the whole text; only a literal U+2581
    comes back as a space, as always in SentencePiece. A text with fewer
    segmentations has fewer rows; a null or empty one has one row without ids.
    Rows that share their id and text sample alike, unless ``seed`` is a column
    that tells them apart. An empty table gives an
    empty result. Other columns are not read."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.lit(seed), "doc_id").alias("key"), text.alias("text"))
    return rows.mapInArrow(_sampler(read_model(model), samples), SCHEMA)


def decode_samples(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``text``, the decoded ``ids``."""
    content = read_model(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        for batch in batches:
            texts = processor.decode([ids or [] for ids in batch.column("ids").to_pylist()])
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    columns = [f for f in encoded.schema.fields if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in columns), "text string"])
    return encoded.select(*(f"`{f.name}`" for f in columns)).mapInArrow(run, schema)


def segmentations_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled subword segmentations of every document, for training that is
    robust to how a text is cut into pieces."""
    return encode_samples(spark.read.parquet(f"{tables_dir}/documents.parquet"))
