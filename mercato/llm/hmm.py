"""A hidden Markov language model over words, trained by Baum-Welch.

Latent states emit word classes: the frequent words (twice the square root of the
vocabulary's size) are classes of their own, other words are grouped by their ending, which tells much about language and grammar.  A class emits its
words by their smoothed counts.  The likelihood of a text is the forward recursion over its
classes, scaled at each step, times the shares of its words within their classes.

Words are counted over the whole training corpus.  Documents are kept in blocks with their
words as numbers, so only the words of a block, not all tokens, are shuffled to meet their
counts, and only words of several blocks travel back with them.  Blocks are large rows, so
few of them share a file, and each meets its counts in a group of its own; from then on each
text is a row.  Each round of training sums the expected counts of all training texts per task, then
across tasks in two levels; the model itself has a fixed size.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .staging import Scratch
from .text import words
from .workers import give_back_memory

STATES = 8
#: Classes of single words, at most; classes are stored in two bytes.
MOST_FREQUENT_WORDS = 60_000
ENDINGS = 512
#: Training ends after so many rounds, or when a word gains less than this in log likelihood.
ROUNDS, LEAST_GAIN = 7, 1e-3
#: Long texts are trained in segments that run side by side.  Each also reads the words around
#: it, so that its recursions arrive at its borders with the states the text leads to.
SEGMENT, AROUND = 256, 16
BLOCK_ROWS = 2600
#: Spark reads and writes all rows of a small file at once; a block takes some megabytes.
BLOCKS_PER_FILE = 8
END = b"\n"  # the end of a document, counted as a word; no word holds a line break
CORPUS = "block long, doc_ids array<long>, held_out array<boolean>, sizes array<int>, codes binary, words array<long>, endings array<int>, counts array<int>"


def encode_corpus(docs: DataFrame) -> DataFrame:
    """Blocks of documents (doc_id, text, held_out) with their words as numbers, and the words' training counts."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                place: dict[bytes, int] = {}
                found = array("I")
                ends = []
                for text in part["text"]:
                    found.extend(place.setdefault(w, len(place)) for w in (*words(text.as_py()), END))
                    ends.append(len(found))
                codes = np.array(found, np.uint32)
                sizes, held = np.diff(ends, prepend=0).astype("i4"), np.array(part["held_out"].to_pylist(), bool)
                counts = np.bincount(codes[np.repeat(~held, sizes)], minlength=len(place))
                hashes = np.fromiter(map(xxh3_64_intdigest, place), np.uint64, len(place)).view("i8")
                endings = [ENDINGS if w == END else zlib.crc32(w.rstrip(b".,;:!?")[-3:]) % ENDINGS for w in place]
                ids = part["doc_id"].to_pylist()
                # Unique for each block: it covers the ids, sizes and words.
                block = int(np.uint64(xxh3_64_intdigest(repr(ids).encode() + sizes.tobytes() + hashes.tobytes())).view("i8"))
                row = [block, ids, held.tolist(), sizes, codes.tobytes(), hashes, endings, counts.astype("i4")]
                kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds, strict=True)], [c.split()[0] for c in CORPUS.split(", ")])
                del place, found, codes, counts, hashes, endings, row
                give_back_memory()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), "held_out").mapInArrow(encode, CORPUS)


def _recursion(classes: np.ndarray, sizes: np.ndarray, model: dict, first: np.ndarray, gather: dict | None = None, inner: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Log likelihood (natural) of each sequence, given where it begins in ``classes``; with ``gather``, also adds expected counts to it.

    Counts are taken from the ``inner`` part of each sequence, including the step into it; a
    part that begins at 0 begins its text.  Sequences run side by side, the longest first, so
    those still going are a prefix.
    """
    order = np.argsort(-sizes, kind="stable")
    first, sizes = first[order], sizes[order]
    going = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    # States are rows, so each step works along the sequences.
    move, emit = model["move"], model["emit"]
    total, kept, scales, seen = np.zeros(len(sizes)), [], [], []
    now = np.broadcast_to(model["start"][:, None], (len(move), len(sizes)))
    if inner is not None:
        low, high = inner[0][order], inner[1][order]
        now = np.where(low == 0, now, model["usual"][:, None])  # within a text, any state may come first
    for t, n in enumerate(going):
        at = classes[first[:n] + t].astype(np.intp)
        now = (now if t == 0 else move.T @ now[:, :n]) * np.ascontiguousarray(emit.take(at, axis=0).T)
        scale = now.sum(axis=0)
        now /= scale
        total[:n] += np.log(scale)
        if gather is not None:
            kept.append(now)
            scales.append(scale)
            seen.append(at)
    if gather is not None and kept:
        after, shares = np.ones((len(move), 0), emit.dtype), []
        for t in range(len(going) - 1, -1, -1):
            n, done = going[t], after.shape[1]
            if n > done:
                after = np.concatenate([after, np.ones((len(move), n - done), emit.dtype)], axis=1)
            inside = (low[:n] <= t) & (t < high[:n])
            shares.append(kept[t] * after * inside)
            gather["likelihood"] += np.log(scales[t]) @ inside
            if t:
                ahead = np.ascontiguousarray(emit.take(seen[t], axis=0).T) * after / scales[t]
                gather["move"] += move * (kept[t - 1][:, :n] @ (ahead * inside).T)
                after = move @ ahead
        gather["start"] += shares[-1][:, low == 0].sum(axis=1)
        at, share = np.concatenate(seen[::-1]), np.concatenate(shares, axis=1)
        gather["emit"] += np.stack([np.bincount(at, x, minlength=len(emit)) for x in share], axis=1)
    out = np.empty(len(total))
    out[order] = total
    return out


def _pieces(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Segments of all texts with the words around them: where they begin, their sizes, and their inner parts."""
    parts = -(-sizes // SEGMENT)
    text = np.repeat(np.arange(len(sizes)), parts)
    at = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * SEGMENT
    end = np.minimum(at + SEGMENT, sizes[text])
    low, high = np.maximum(at - AROUND, 0), np.minimum(end + AROUND, sizes[text])
    return (np.cumsum(sizes) - sizes)[text] + low, high - low, (at - low, end - low)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of ``batches`` in parts, each with the classes of its texts in one array and their sizes."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            texts = part["classes"].to_pylist()
            yield part, np.frombuffer(b"".join(texts), np.uint16), np.array([len(t) // 2 for t in texts], "i8")


def _summed(counts: DataFrame, size: int, groups: int) -> np.ndarray:
    """Sum of the tasks' count vectors, in groups first, so neither a task nor the driver gets all of them."""

    def add(table: pa.Table) -> pa.Table:
        return pa.table([[sum(np.frombuffer(v) for v in table["v"].to_pylist()).tobytes()]], ["v"])

    partial = counts.groupBy(F.pmod("task", F.lit(groups)).alias("g")).applyInArrow(add, "v binary").collect()
    return sum((np.frombuffer(r.v) for r in partial), np.zeros(size))


def _normalised(x: np.ndarray, axis: int) -> np.ndarray:
    return x / x.sum(axis=axis, keepdims=True)


def train(corpus: DataFrame, class_counts: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> dict:
    """Baum-Welch over the training documents of ``corpus`` (held_out, classes)."""
    rng, c = np.random.default_rng(0), len(class_counts)
    usual = (class_counts + 0.5) / (class_counts + 0.5).sum()
    model = {
        "start": np.full(states, 1 / states), "usual": np.full(states, 1 / states), "move": _normalised(np.full((states, states), 0.2 / states) + 0.8 * np.eye(states), 1),
        "emit": _normalised(usual[:, None] * rng.gamma(1.0, size=(c, states)), 0),
    }
    cuts, best = np.cumsum([1, states, states * states]), -math.inf
    groups = max(1, math.isqrt(corpus.rdd.getNumPartitions()))
    for _ in range(rounds):
        given = {k: x.astype(np.float32) for k, x in model.items()}

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            gather = {"likelihood": np.zeros(1), "start": np.zeros(states), "move": np.zeros((states, states)), "emit": np.zeros((c, states))}
            for _, classes, sizes in _texts(batches):
                first, lengths, (low, high) = _pieces(sizes)
                for at in range(0, len(lengths), 2000):
                    part = slice(at, at + 2000)
                    _recursion(classes, lengths[part], given, first[part], gather, (low[part], high[part]))
            give_back_memory()
            flat = np.concatenate([gather[k].ravel() for k in ("likelihood", "start", "move", "emit")])
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([flat.tobytes()], pa.binary())], ["task", "v"])

        total = _summed(corpus.where("NOT held_out").select("classes").mapInArrow(expect, "task long, v binary"), cuts[2] + c * states, groups)
        likelihood, start, move, emit = np.split(total, cuts)
        emit = emit.reshape(c, states)
        model = {
            "start": _normalised(start + 0.1, 0), "usual": _normalised(emit.sum(axis=0) + 0.1, 0),
            "move": _normalised(move.reshape(states, states) + 0.1, 1), "emit": _normalised(emit + usual[:, None] * 10, 0),
        }
        if likelihood[0] < best + LEAST_GAIN * class_counts.sum():
            break
        best = likelihood[0]
    return model


def score_corpus(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of each text under a model learned from those that are not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (of them in the training
    texts), train_tokens, base_score (single words with add-one smoothing) and score (the
    hidden Markov model).  Null texts are empty: they consist of the end.  Repeated rows
    count as often as they come.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "hmm")
    raw = scratch.write(encode_corpus(docs.select("doc_id", "text", held_out.alias("held_out"))), "corpus", maxRecordsPerFile=BLOCKS_PER_FILE)
    entries = raw.select("block", F.posexplode(F.arrays_zip("words", "endings", "counts")).alias("place", "w")).select("block", "place", "w.*")
    same = Window.partitionBy("words")
    counted = entries.select("block", "place", "words", "endings", F.sum("counts").over(same).alias("c"), F.count("*").over(same).alias("blocks"), F.row_number().over(same.orderBy("block")).alias("k"))
    # Words seen once never get a class of their own, and words of one block have nowhere to return to.
    kept = {"words": "c > 1", "block": "blocks > 1", "place": "blocks > 1"}
    counted = scratch.write(counted.withColumns({c: F.when(F.expr(test), F.col(c)) for c, test in kept.items()}), "counted")
    vocabulary = counted.where("k = 1 AND c > 0").select("words", "c", F.col("endings").alias("ending"))
    top = vocabulary.where("words IS NOT NULL").orderBy(F.desc("c"), "words").limit(min(MOST_FREQUENT_WORDS, 2 * math.isqrt(vocabulary.count()))).collect()
    n_classes = ENDINGS + 1 + len(top)
    tokens, distinct = np.zeros(n_classes), np.zeros(n_classes)
    for r in vocabulary.groupBy("ending").agg(F.sum("c").alias("n"), F.count("*").alias("v")).collect():  # one row per ending
        tokens[r.ending], distinct[r.ending] = r.n, r.v
    train_tokens, train_words = int(tokens.sum()), int(distinct.sum())
    for k, r in enumerate(top):
        tokens[ENDINGS + 1 + k], distinct[ENDINGS + 1 + k] = r.c, 1
        tokens[r.ending] -= r.c
        distinct[r.ending] -= 1
    # Unseen words have one place in each class of endings; a frequent word is all of its class.
    room = np.where(np.arange(n_classes) > ENDINGS, tokens + 1, tokens + distinct + 1)
    base_room = math.log10(train_tokens + train_words + 1)

    frequent = np.array([r.words for r in top], "i8")
    by_word = np.argsort(frequent)

    def classify(blocks: pa.Table, shared: pa.Table) -> pa.Table:
        places, found = (shared[x].to_numpy() for x in ("place", "c"))
        texts = []
        for block in blocks.to_batches(max_chunksize=1):  # several if the same documents came twice
            sizes, words, kind, c = (np.asarray(block[x][0].values, "i8") for x in ("sizes", "words", "endings", "counts"))
            codes = np.frombuffer(block["codes"][0].as_buffer(), np.uint32)
            c, kind = c.astype(float), kind.astype(np.uint16)  # counts are final for words that no other block has
            c[places] = found
            if len(frequent):
                at = by_word[np.minimum(np.searchsorted(frequent, words, sorter=by_word), len(frequent) - 1)]
                kind = np.where(frequent[at] == words, ENDINGS + 1 + at, kind).astype(np.uint16)
            ends = np.cumsum(sizes)
            log_c = np.log10(c + 1)
            per_doc = [np.add.reduceat(x[codes], ends - sizes) for x in ((c > 0).astype("i8"), log_c - base_room, log_c - np.log10(room[kind]))]
            raw = kind[codes].tobytes()
            classes = pa.array([raw[2 * (end - n) : 2 * end] for end, n in zip(ends.tolist(), sizes.tolist(), strict=True)], pa.binary())
            texts.append(pa.table([block["doc_ids"][0].values, block["held_out"][0].values, classes, *per_doc], [c.split()[0] for c in READY.split(", ")]))
        give_back_memory()
        return pa.concat_tables(texts) if texts else pa.table([[]] * 6, [c.split()[0] for c in READY.split(", ")])

    shared = counted.where("blocks > 1").select("block", "place", "c")
    ready = scratch.write(raw.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(classify, READY), "ready")
    scratch.drop("corpus", "counted")
    model = train(ready, tokens)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, classes, sizes in _texts(batches):
            likelihood = _recursion(classes, sizes, model, np.cumsum(sizes) - sizes) / math.log(10)
            trained = np.full(len(sizes), train_tokens)
            columns = [part["doc_id"], part["held_out"], sizes, part["known"], trained, part["base"], likelihood + part["within"].to_numpy()]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [c.split()[0] for c in SCORES.split(", ")])

    return ready.mapInArrow(score, SCORES)


READY = "doc_id long, held_out boolean, classes binary, known long, base double, within double"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
