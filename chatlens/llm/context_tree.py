"""Language-model scores by context-tree weighting over bytes, beside a smoothed word baseline.

A byte is eight binary choices, from its highest bit on.  A choice's contexts are
the bits of the byte so far and the bytes before it: none, the last one, and so on
to the last ``DEPTH``.  Every context met in training estimates the next bit from
its own counts as Krichevsky and Trofimov do, and the estimates of all depths are
mixed by how well they coded the training texts.  ASCII letters count without case.

The tree grows with the corpus and never leaves the cluster: texts are kept in
groups of some megabytes, each group sends its distinct contexts with their
counts to the subtrees they belong to, and the probabilities return to the
group.  Subtrees are dealt out by the last ``TOP`` bytes; only the few levels
above them are mixed on the driver.

The baseline adds one to the training count of each word.  Word counts stay in
the cluster, too: each block of documents asks for the counts of its distinct
words once, and the answers return to the block.

NULL texts count as empty.  Rows without a doc_id are scored, never learnt
from.  Repeated rows are learnt from and scored as often as they occur.  With no
training text at all, both models are uniform.  Extra columns are not carried.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.storage import stored
from chatlens.llm.textbatch import Texts, mix, text_slices

DEPTH = 6
TOP = 3
REACH = 7  # context bytes that fill one 64-bit number with the byte that follows
BLOCK_BYTES = 8 << 20
GROUP_BYTES = 16 << 20
SUBTREE_BYTES = 8 << 20
WORD_BYTES = 32 << 20  # of text for each range of word hashes
END = 0xFF  # no byte of UTF-8 text; it ends each text and stands before its first byte
NEXT = np.uint64(0xFF)


def kept(depth: int) -> np.uint64:
    """The part of a number that holds the last ``depth`` context bytes."""
    return np.uint64((1 << 64) - (1 << 8 * (8 - depth)) & (1 << 64) - 1)


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of lower-cased texts, ends included: context and byte as one number; the first of each text.

    The latest context byte is the highest, so that sorted numbers follow the tree; the lowest is the byte itself.
    """
    mark = bytes([END]) * (REACH + 1)
    data = np.frombuffer(mark + mark.join(t.lower() for t in texts) + mark, np.uint8)
    keys = np.ndarray((len(data) - len(mark),), "<u8", data, strides=(1,)) & kept(DEPTH) | data[len(mark):]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + len(mark)
    scored = np.ones(len(keys), bool)
    for extra in range(1, len(mark)):
        scored[np.cumsum(sizes) - extra] = False
    return keys[scored], np.cumsum(sizes - REACH) - (sizes - REACH)


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0, by Stirling's series after a shift of 8."""
    shift = np.ones_like(x)
    for k in range(8):
        shift *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(shift)


# Logarithms of gamma(n + 1/2) / gamma(1/2) and of gamma(n + 1), for the small counts that most contexts have.
HALF = _log_gamma(np.arange(4096) + 0.5) - _log_gamma(np.array([0.5]))
WHOLE = _log_gamma(np.arange(4096) + 1.0)


def _log_counts(table: np.ndarray, shift: float, counts: np.ndarray) -> np.ndarray:
    out, large = table[np.minimum(counts, len(table) - 1)], np.flatnonzero(counts >= len(table))
    out[large] = _log_gamma(counts[large] + shift) - (_log_gamma(np.array([0.5])) if shift == 0.5 else 0)
    return out


def _changes(ordered: np.ndarray) -> np.ndarray:
    """Where a sorted array has a value for the first time."""
    return np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]


def mix_levels(keys: np.ndarray, counts: np.ndarray, depths: range, below: list[np.ndarray] | None = None) -> tuple:
    """Mix the estimates of the given depths, deepest first, for every bit of the next byte.

    ``keys`` are sorted and distinct, ``counts`` their occurrences in training;
    ``below`` has, for each bit, the log weights of the contexts in ``keys`` if
    deeper levels are mixed already.  The chance of a key's bit is its entry in the
    first array returned plus that in the second times the bit's chance in the
    deeper levels.  Then come the keys, counts and log weights of the last level.
    """
    add, factor, at = np.zeros((8, len(keys)), np.float32), np.ones((8, len(keys)), np.float32), np.arange(len(keys))
    for depth in depths:
        inner = keys
        keys, up = np.unique(keys & (kept(depth) | NEXT), return_inverse=True)
        counts, at, weights = np.bincount(up, counts, len(keys)).astype(np.int64), up[at], []
        for bit in range(8):
            # Keys are sorted, so those that agree up to and with this bit stand together.
            with_bit = _changes(keys >> np.uint64(7 - bit))
            first = np.flatnonzero(with_bit)
            context = _changes(keys[first] >> np.uint64(8 - bit))
            start, of_bit, number = np.flatnonzero(context), np.cumsum(with_bit) - 1, np.cumsum(context) - 1
            seen = np.add.reduceat(counts, first) if len(first) else counts
            total = np.add.reduceat(seen, start) if len(start) else seen
            weight = np.bincount(number, _log_counts(HALF, 0.5, seen), len(start)) - _log_counts(WHOLE, 1.0, total)
            stop = np.ones(len(start))
            if below is not None:
                longer = np.flatnonzero(_changes(inner >> np.uint64(8 - bit)))
                deeper = np.bincount(number[of_bit[up[longer]]], below[bit], len(start))
                own, weight = weight, np.logaddexp(weight, deeper) - np.log(2)
                stop = np.exp(own - np.log(2) - weight)
            chance, place = stop[number] * (seen + 0.5) / (total[number] + 1), of_bit[at]
            rest = (1 - stop)[number].astype(np.float32)[place]
            add[bit], factor[bit] = chance[place] + rest * add[bit], factor[bit] * rest
            weights.append(weight)
        below = weights
    return add, factor, keys, counts, below


def _pack(values: np.ndarray) -> bytes:
    """An array's bytes, compressed place by place."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(blob: bytes, kind: type) -> np.ndarray:
    number, size = int.from_bytes(blob[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(blob[8:], number * size, "zstd"), np.uint8).reshape(size, number)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _by_subtree(keys: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings the keys of each subtree task together, and where each task's keys begin."""
    task = (mix(keys >> np.uint64(64 - 8 * TOP)) % np.uint64(number)).astype(np.int32)
    return np.argsort(task, kind="stable"), np.searchsorted(np.sort(task), np.arange(number + 1))


GROUP_SCHEMA = "doc_ids array<bigint>, held_out array<boolean>, sizes array<bigint>, texts binary"


def text_groups(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, held_out) in groups of up to ``GROUP_BYTES``, or of one longer text."""

    def group(parts: list[tuple]) -> pa.RecordBatch:
        texts = [t for part in parts for t in part[2]]
        lists = [pa.concat_arrays([part[0] for part in parts]), pa.concat_arrays([part[1] for part in parts]),
                 pa.array(list(map(len, texts)), pa.int64())]
        blob = pa.Codec("zstd", compression_level=6).compress(b"".join(texts) or b" ", asbytes=True)
        return pa.RecordBatch.from_arrays(
            [*(pa.ListArray.from_arrays([0, len(x)], x) for x in lists), pa.array([blob])], ["doc_ids", "held_out", "sizes", "texts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for row, texts in text_slices(batch.column(1), BLOCK_BYTES):
                more = sum(map(len, texts))
                if parts and size + more > GROUP_BYTES:
                    yield group(parts)
                    parts, size = [], 0
                parts.append((batch.column(0).slice(row, len(texts)), batch.column(2).slice(row, len(texts)), texts))
                size += more
        if parts:
            yield group(parts)

    return docs.select("doc_id", "text", "held_out").mapInArrow(run, GROUP_SCHEMA)


def _pieces(sizes: np.ndarray, blob: bytes, limit: int = BLOCK_BYTES // 4) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a group, some megabytes at a time, with the number of texts before them."""
    data = pa.decompress(blob, max(1, int(sizes.sum())), "zstd", asbytes=True)
    ends = np.cumsum(sizes)
    for rows in np.split(np.arange(len(sizes)), _starts(ends // limit)[1:]):
        yield int(rows[0]), [data[ends[i] - sizes[i]:ends[i]] for i in rows]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs."""
    keys = np.sort(keys)
    first = _starts(keys)
    return keys[first], np.diff(np.append(first, len(keys)))


def _merged(parts: list[np.ndarray], ranges: int = 16) -> np.ndarray:
    """The sorted distinct keys of several sorted lists, one range of keys at a time to save memory."""
    longest = max(parts, key=len, default=np.zeros(0, np.uint64))
    if not len(longest):
        return longest
    bounds = longest[len(longest) * np.arange(1, ranges) // ranges]
    cuts = [np.concatenate([[0], np.searchsorted(part, bounds), [len(part)]]) for part in parts]
    return np.concatenate([_distinct(np.concatenate([part[cut[i]:cut[i + 1]] for part, cut in zip(parts, cuts)]))[0] for i in range(ranges)])


def ask_subtrees(groups: DataFrame, number: int) -> DataFrame:
    """Every group's distinct contexts and their training counts, one row per group and subtree task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, held, sizes, blob = (batch.column(name)[row] for name in ("part", "held_out", "sizes", "texts"))
                held, found = held.values.to_numpy(zero_copy_only=False), []
                for before, texts in _pieces(sizes.values.to_numpy(), blob.as_py()):
                    keys, first = contexts(texts)
                    known = np.repeat(~held[before:before + len(texts)].astype(bool), np.diff(np.append(first, len(keys))))
                    learnt, times = _distinct(keys[known])
                    keys = _distinct(keys)[0]
                    counts = np.zeros(len(keys), np.uint32)
                    counts[np.searchsorted(keys, learnt)] = times
                    found.append((keys, counts))
                keys = _merged([some for some, _ in found])
                counts = np.zeros(len(keys), np.uint32)
                for some, times in found:
                    counts[np.searchsorted(keys, some)] += times
                order, cuts = _by_subtree(keys, number)
                for task in np.flatnonzero(np.diff(cuts)):
                    own = order[cuts[task]:cuts[task + 1]]
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([part.as_py()], pa.int64()), "task": pa.array([task], pa.int32()),
                        "keys": [_pack(np.diff(keys[own], prepend=np.uint64(0)))], "counts": [_pack(counts[own])]})

    return groups.select("part", "held_out", "sizes", "texts").mapInArrow(run, "part bigint, task int, keys binary, counts binary")


def _counted(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The keys that each row asks for; all keys and their training counts."""
    parts = [np.cumsum(_unpack(x.as_py(), np.uint64), dtype=np.uint64) for x in table["keys"]]
    keys = _merged(parts)
    counts = np.zeros(len(keys), np.int64)
    for some, times in zip(parts, table["counts"]):
        counts[np.searchsorted(keys, some)] += _unpack(times.as_py(), np.uint32)
    return parts, keys, counts


def subtree_roots(asked: DataFrame) -> DataFrame:
    """The roots of all subtrees: their keys, counts and log weights."""

    def solve(table: pa.Table) -> pa.Table:
        _, keys, counts = _counted(table)
        *_, keys, counts, weights = mix_levels(keys, counts, range(DEPTH, TOP - 1, -1))
        return pa.table({name: pa.array([_pack(x)], pa.binary()) for name, x in (
            ("keys", keys), ("counts", counts), ("weights", np.concatenate(weights)))})

    return asked.groupBy("task").applyInArrow(solve, "keys binary, counts binary, weights binary")


def context_costs(asked: DataFrame, top: Broadcast) -> DataFrame:
    """The log10 probability of every key that a group asked for, all depths mixed, one row per group and subtree task."""

    def solve(table: pa.Table) -> pa.Table:
        parts, keys, counts = _counted(table)
        chance = mix_levels(keys, counts, range(DEPTH, TOP - 1, -1))[0]
        top_keys, add, factor = top.value
        at = np.searchsorted(top_keys, keys & (kept(TOP) | NEXT))
        costs = np.log10(add[:, at] + factor[:, at] * chance).sum(axis=0, dtype=np.float32)
        # Rounded to 16 significant bits, which is finer than one in 50,000 and packs better.
        costs = ((costs.view(np.uint32) + np.uint32(0x80)) & np.uint32(0xFFFFFF00)).view(np.float32)
        return pa.table({"part": table["part"], "task": table["task"],
                         "costs": pa.array([_pack(costs[np.searchsorted(keys, some)]) for some in parts], pa.binary())})

    return asked.groupBy("task").applyInArrow(solve, "part bigint, task int, costs binary")


def mix_top(roots: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of ``TOP`` context bytes, and what the levels above add to and leave of their subtree's probability."""
    keys, counts, weights = ([_unpack(x.as_py(), kind) for x in roots[name]] for name, kind in (
        ("keys", np.uint64), ("counts", np.int64), ("weights", float)))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros((8, 0)), np.zeros((8, 0))
    below = []
    for bit in range(8):
        inner = [k[_changes(k >> np.uint64(8 - bit))] for k in keys]
        own, weights = zip(*(np.split(w, [len(k)]) for w, k in zip(weights, inner)))
        below.append(np.concatenate(own)[np.argsort(np.concatenate(inner))])
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    add, factor, *_ = mix_levels(keys[order], counts[order], range(TOP - 1, -1, -1), below)
    return keys[order], add, factor


BLOCK_SCHEMA = ("doc_ids array<bigint>, held_out array<boolean>, n_tokens array<bigint>, n_bytes array<bigint>, scores array<double>, "
                "words array<binary>, learnt array<binary>, doc_words array<int>, word_at binary, times binary")


def word_block(doc_ids: pa.Array, held_out: pa.Array, texts: list[bytes], scores: np.ndarray, ranges: int) -> list:
    """One row of ``BLOCK_SCHEMA``: documents, their distinct words, and the words of each document.

    ``words`` are sorted 64-bit hashes, ``learnt`` their occurrences in training
    texts, both packed, with one entry for each of ``ranges`` equal ranges of
    hashes.  ``doc_words`` is the number of different words of each document;
    ``word_at`` (packed steps from one place among the words to the next) and
    ``times`` (packed) name them.
    """
    low = Texts([t.lower() for t in texts])
    starts, ends, first = low.words()
    words, at = np.unique(low.word_hashes(starts, ends), return_inverse=True)
    held = held_out.to_numpy(zero_copy_only=False).astype(bool)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), counts)
    pair, times = np.unique(owner << 32 | at, return_counts=True)
    learnt = np.bincount(at[~held[owner]], minlength=len(words)).astype(np.uint32)
    cuts = np.searchsorted(words, np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64))
    return [doc_ids, held_out, counts + 1, low.ends - low.starts, scores,
            [_pack(np.diff(some, prepend=np.uint64(0))) for some in np.split(words, cuts)], [_pack(some) for some in np.split(learnt, cuts)],
            np.bincount(pair >> 32, minlength=len(texts)).astype(np.int32),
            _pack(np.diff((pair & 0xFFFFFFFF).astype(np.uint32), prepend=np.uint32(0))), _pack(times.astype(np.uint32))]


def score_by_contexts(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, held_out) in blocks of a few megabytes, with their log10 probabilities by the context tree."""
    groups = stored(text_groups(docs).withColumn("part", F.monotonically_increasing_id()), "text-groups")
    size = groups.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, x: a + x))).first()[0] or 0
    number, ranges = 1 + size // SUBTREE_BYTES, 1 + size // WORD_BYTES
    asked = stored(ask_subtrees(groups, number), "contexts")
    # The levels above the subtrees are mixed first, so that one number per context returns.
    answers = context_costs(asked, docs.sparkSession.sparkContext.broadcast(mix_top(subtree_roots(asked).toArrow())))

    def finish(group: pa.Table, answers: pa.Table) -> pa.Table:
        doc_ids, held_out, sizes = (group[name].combine_chunks().flatten() for name in ("doc_ids", "held_out", "sizes"))
        sizes, blob = sizes.to_numpy(), group["texts"][0].as_py()
        keys = _merged([_distinct(contexts(texts)[0])[0] for _, texts in _pieces(sizes, blob)])
        order, _ = _by_subtree(keys, number)
        costs = np.empty(len(keys), np.float32)
        costs[order] = np.concatenate([_unpack(x.as_py(), np.float32) for x in answers.sort_by("task")["costs"]])
        scores = np.empty(len(sizes))
        for before, texts in _pieces(sizes, blob, 1 << 19):
            own, first = contexts(texts)
            order = np.argsort(own)
            value = np.empty(len(own), np.float32)
            value[order] = costs[np.searchsorted(keys, own[order])]
            scores[before:before + len(texts)] = np.add.reduceat(value, first, dtype=float)
        del keys, costs, own, order, value
        rows = []
        for before, texts in _pieces(sizes, blob, BLOCK_BYTES):
            some = slice(before, before + len(texts))
            values = word_block(doc_ids[some], held_out[some], texts, scores[some], ranges)
            rows.append(pa.RecordBatch.from_arrays(
                [pa.array([v]) if isinstance(v, bytes) else pa.ListArray.from_arrays([0, len(v)], v if isinstance(v, pa.Array) else pa.array(v))
                 for v in values],
                [part.split()[0] for part in BLOCK_SCHEMA.split(", ")]))
        return pa.Table.from_batches(rows)

    return groups.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        finish, BLOCK_SCHEMA)


def count_words(asked: DataFrame) -> DataFrame:
    """Training counts of the words that each block asks a range for, and how many words of the range were learnt, told once."""

    def solve(table: pa.Table) -> pa.Table:
        parts, words, counts = _counted(table)
        known = np.zeros(len(parts), np.int64)
        known[0] = np.count_nonzero(counts)
        return pa.table({"block": table["block"], "range": table["range"], "known": known,
                         "counts": pa.array([_pack(counts[np.searchsorted(words, some)]) for some in parts], pa.binary())})

    return asked.groupBy("range").applyInArrow(solve, "block bigint, range int, known bigint, counts binary")


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text by models learnt from the rows that are not ``held_out``.

    Columns: doc_id, held_out, n_tokens (words and the end), n_known (those met
    in training), train_tokens, base_score and score (log10 probabilities by
    words and by the context tree) and bits_per_byte (the tree's code length).
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    handled = stored(score_by_contexts(docs).withColumn("block", F.monotonically_increasing_id()), "scoring-blocks")

    asked = handled.select("block", F.posexplode(F.arrays_zip("words", "learnt")).alias("range", "entry")).select(
        "block", "range", F.col("entry.words").alias("keys"), F.col("entry.learnt").alias("counts"))
    answers = stored(count_words(asked), "word-counts")

    vocabulary = answers.agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]
    texts, tokens = handled.select(F.explode(F.arrays_zip("held_out", "n_tokens")).alias("d")).filter("not d.held_out").agg(
        F.count("*"), F.coalesce(F.sum("d.n_tokens"), F.lit(0))).first()
    unit = np.log10(tokens + vocabulary + bool(texts) + 1)

    def finish(block: pa.Table, counts: pa.Table) -> pa.Table:
        get = lambda name: block[name].combine_chunks().flatten()
        found = np.concatenate([_unpack(x.as_py(), np.int64) for x in counts.sort_by("range")["counts"]])
        found = found[np.cumsum(_unpack(block["word_at"][0].as_py(), np.uint32), dtype=np.uint32)]
        times, sizes = _unpack(block["times"][0].as_py(), np.uint32), get("doc_words").to_numpy()
        owner = np.repeat(np.arange(len(sizes)), sizes)
        n_tokens = get("n_tokens").to_numpy()
        known = np.bincount(owner, times * (found > 0), len(sizes)).astype(np.int64) + bool(texts)
        base = np.bincount(owner, times * np.log10(found + 1), len(sizes)) + np.log10(texts + 1) - n_tokens * unit
        return pa.table({"doc_id": get("doc_ids"), "held_out": get("held_out"), "n_tokens": n_tokens, "n_known": known,
                         "train_tokens": np.full(len(sizes), tokens), "base_score": base, "score": get("scores"),
                         "bits_per_byte": -get("scores").to_numpy() / np.log10(2) / (get("n_bytes").to_numpy() + 1)})

    # The words themselves have been asked for and stay behind: they hardly compress.
    return handled.drop("words", "learnt").groupBy("block").cogroup(answers.drop("known").groupBy("block")).applyInArrow(
        finish, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                "base_score double, score double, bits_per_byte double")
