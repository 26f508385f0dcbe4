"""A model of running text that predicts every bit from what precedes it.

Texts are read as words, A-Z lower-cased, with one blank between them and an end. A prefix code turns each byte into
one to three digits of four bits, one for the most common letters. Four predictors look up which digits followed the
last two and four bytes, the word so far, and the word so far after the previous word. Their votes for the next bit are mixed by logistic weights. Each predictor's weight is gated by how well it
knows the context and by the bit's place. A last table refines the mix.

The contexts of all training texts are counted in one hashed table of fixed size. Weights and refinement are
learnt online from the same texts: these are halved, and each half is predicted by the counts of the other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.counters import BLOCK, blocks
from feedpulse.llm.frames import text_slices
from feedpulse.llm.wordhash import scramble

#: Closes each text and stands before its first byte; no UTF-8 text holds this byte.
END = 255
#: Groups of 16 counters that each predictor has, in bits.
GROUP_BITS = (16, 18, 19, 19)
PREDICTORS = len(GROUP_BITS)
_OFFSETS = np.cumsum([0, *(1 << b for b in GROUP_BITS)])
COUNTERS = 16 * int(_OFFSETS[-1])
#: A context's level is the number of these that its count reaches.
LEVELS = (1, 2, 3, 5, 9, 17, 65)
GATES, CELLS = 64, 24
#: Bytes with a digit of their own, and those that take two: the digit after the last of these, then another.
#: All others take three, the next digit and the byte's halves.
ONE_DIGIT, TWO_DIGITS = b" etaoinsrhdlu", b"cmfpgwybvk.,-jqx"
#: States within a byte: its first digit, the second of two, the second of three, the third.
_STATES = 4
#: Mixes are priced in steps of a sixteenth, up to this many either way.
_STEPS = 192
#: The largest sum of the predictors' votes, and where the costs for a sum of 0 stand, by state, place of the bit, and digit.
_MOST = 127 * PREDICTORS
_COSTS = np.array([[[((16 + d >> 3 - i) + 32 * s) * (2 * _MOST + 1) + _MOST for d in range(16)] for i in range(4)] for s in range(_STATES)])
#: Training bytes that a task counts at least, if there are more tasks than cores.
TASK_BYTES = 64_000_000
#: Long texts are worked off in pieces, each read from ``_LEAD`` bytes before its start.
_PIECE, _LEAD, _PAD = 500_000, 256, bytes([END] * 4)
#: The 16 bytes of a group of votes as one item, which is faster to fetch.
_ROW = np.complex128
#: Bytes that are priced together, few enough for all that is known of them to stay in a core's cache.
_PRICED = 16_384
_BYTES = scramble(np.arange(1, 257, dtype=np.uint64))
_PLACES = scramble(np.arange(1000, 2024, dtype=np.uint64)) | np.uint64(1)
_SPREAD, _HALF, _PREVIOUS = (int(x) | 1 for x in scramble(np.arange(5000, 5003, dtype=np.uint64)))


def _code() -> np.ndarray:
    """The three digits of every byte; 0 where it has fewer."""
    digits = np.array([(14, b >> 4, b & 15) for b in range(256)])
    digits[list(TWO_DIGITS)] = [(13, i, 0) for i in range(len(TWO_DIGITS))]
    digits[list(ONE_DIGIT)] = [(i, 0, 0) for i in range(len(ONE_DIGIT))]
    return np.ascontiguousarray(digits.T)


_DIGITS = _code()


def plain(text: str | None) -> bytes:
    """The text as the model reads it, without its end."""
    return b" ".join((text or "").encode().lower().split())


def _runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Joined texts as ``(bytes, places of those to predict, numbers of their texts)``."""
    own, heads, numbers, size = [], [], [], 0
    for number, text in enumerate(texts):
        text += bytes([END])
        for at in range(0, len(text), _PIECE):
            lead = min(at, _LEAD)
            own.append(_PAD + text[at - lead : at + _PIECE])
            heads.append(len(_PAD) + lead)
            numbers.append(number)
            size += len(own[-1])
            if size >= _PIECE:
                yield _joined(own, heads, numbers)
                own, heads, numbers, size = [], [], [], 0
    if own:
        yield _joined(own, heads, numbers)


def _joined(own: list[bytes], heads: list[int], numbers: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths, heads = np.array([len(d) for d in own]), np.array(heads)
    fresh = lengths - heads
    places = np.arange(fresh.sum()) + np.repeat(np.cumsum(heads), fresh)
    return np.frombuffer(b"".join(own), np.uint8), places, np.repeat(numbers, fresh)


def _contexts(data: np.ndarray) -> list[np.ndarray]:
    """A number for what precedes each byte, for every predictor."""
    n = len(data)
    last = np.zeros(n, np.uint32)
    for k in range(1, 5):
        last[k:] |= data[:-k].astype(np.uint32) << np.uint32(8 * k - 8)
    at = np.arange(n)
    after_gap = np.ones(n, bool)
    after_gap[1:] = (data[:-1] == 32) | (data[:-1] == END)
    word = np.maximum.accumulate(np.where(after_gap, at, 0))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTES[data] * _PLACES[at - word & 1023], out=sums[1:])
    so_far = sums[:-1] - sums[word]
    return [(last & np.uint32(0xFFFF)).astype(np.uint64), last.astype(np.uint64), so_far, so_far + (so_far[word - 1] + np.uint64(1)) * np.uint64(_PREVIOUS)]


def _group(k: int, context: np.ndarray, known: np.ndarray | int) -> np.ndarray:
    """First counter of a context's group, for the first digit of a byte (``known`` 0) or after what is known of it."""
    mixed = context + np.asarray(known, np.uint64) * np.uint64(_HALF)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(_SPREAD)
    half = 1 << GROUP_BITS[k] - 1
    return ((mixed >> np.uint64(65 - GROUP_BITS[k])).astype(np.int64) + (int(_OFFSETS[k]) + half * (np.asarray(known) > 0))) << 4


def _digits(data: np.ndarray, contexts: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray | slice, np.ndarray, list[np.ndarray]]]:
    """``(state, the bytes that have such a digit, digit, groups)`` for all digits of all bytes."""
    first = _DIGITS[0][data]
    yield 0, slice(None), first, [_group(k, c, 0) for k, c in enumerate(contexts)]
    for state, at in ((1, np.flatnonzero(first == 13)), (2, np.flatnonzero(first == 14))):
        if len(at):
            own, second = [c[at] for c in contexts], _DIGITS[1][data[at]]
            yield state, at, second, [_group(k, c, state) for k, c in enumerate(own)]
            if state == 2:
                yield 3, at, _DIGITS[2][data[at]], [_group(k, c, second + 3) for k, c in enumerate(own)]


def count(table: np.ndarray, texts: list[bytes]) -> None:
    """Add the digits of ``texts`` to the counters of their contexts."""
    one = table.dtype.type(1)
    for data, places, _ in _runs(texts):
        for _, _, digit, groups in _digits(data[places], [c[places] for c in _contexts(data)]):
            for group in groups:
                np.add.at(table, group + digit, one)


def votes(counts: np.ndarray) -> np.ndarray:
    """For each group of 16 counters its level, then the votes of its 15 bits, in sixteenths."""
    level, out = counts.reshape(-1, 16), np.zeros((len(counts) // 16, 16), np.int8)
    out[:, 0] = np.digitize(level.sum(axis=1), LEVELS)
    for first in (8, 4, 2, 1):
        out[:, first : 2 * first] = np.clip(np.rint(16 * np.log((level[:, 1::2] + 0.4) / (level[:, 0::2] + 0.4))), -127, 127)
        level = level[:, 0::2] + level[:, 1::2]
    return out.ravel()


def _rows(table: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """The 16 entries of each group, a row for each."""
    return table.view(_ROW).take(groups >> 4).view(table.dtype).reshape(-1, 16)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


def _cell(mixed: np.ndarray) -> np.ndarray:
    return np.clip(mixed + np.float32(CELLS / 2), 0, CELLS - 1).astype(np.int64)


def first_weights() -> np.ndarray:
    """Untrained weights of the predictors and a constant, for every gate."""
    weights = np.full((PREDICTORS + 1, GATES), 0.3 / 16, np.float32)
    weights[-1] = 0
    return weights


class Learner:
    """Weights that follow the texts read, and how often a bit was 1 at each mix.

    Every bit of every text teaches; the weights take one step of gradient descent for each ``run`` bytes.
    """

    def __init__(self, rate: float = 0.03, run: int = 16_384) -> None:
        self.rate, self.run = rate, run
        self.weights, self.steps, self.seen = first_weights(), np.full((PREDICTORS + 1, GATES), 1e-3), np.zeros((PREDICTORS + 1, GATES))
        self.hits = np.zeros(16 * _STATES * CELLS * 2)

    def read(self, table: np.ndarray, texts: list[bytes]) -> None:
        """Learn from texts that ``table`` (votes) doesn't hold."""
        for data, places, _ in _runs(texts):
            contexts = _contexts(data)
            for a in range(0, len(places), self.run):
                part = places[a : a + self.run]
                found = list(_digits(data[part], [c[part] for c in contexts]))
                state = np.repeat([state for state, *_ in found], [len(digit) for _, _, digit, _ in found])
                self._learn(state, np.concatenate([digit for _, _, digit, _ in found]), [_rows(table, np.concatenate(own)) for own in zip(*(groups for *_, groups in found))])

    def _learn(self, state: np.ndarray, digit: np.ndarray, rows: list[np.ndarray]) -> None:
        """One step for all bits of some digits, the first ones of their bytes leading, whose groups have these levels and votes."""
        late, firsts = 32 * (state > 0), np.count_nonzero(state == 0)
        gates = [late + r[:, 0] for r in rows]
        used = np.stack([np.bincount(g, minlength=GATES) for g in [*gates, late]])
        read, start, cells = digit | 16, np.arange(0, 16 * len(digit), 16), 2 * CELLS * 16 * state
        step = np.zeros((PREDICTORS + 1, GATES))
        for i in range(4):
            node, here = read >> 4 - i, slice(8 * i, GATES)  # a gate's number grows by 8 with every bit
            bit, place = read >> 3 - i & 1, start + node
            heard = [r.take(place).astype(np.float32) for r in rows]
            mixed = np.repeat(16 * self.weights[-1, [8 * i, 8 * i + 32]], [firsts, len(digit) - firsts])
            for weights, gate, vote in zip(self.weights, gates, heard):
                mixed += weights[here].take(gate) * vote
            error = bit.astype(np.float32) - _squash(mixed)
            for k, (gate, vote) in enumerate(zip(gates, heard)):
                step[k, here] += np.bincount(gate, error * vote, GATES - 8 * i)
            step[-1, [8 * i, 8 * i + 32]] += 16 * error[:firsts].sum(), 16 * error[firsts:].sum()
            self.seen[:, here] += used[:, : GATES - 8 * i]
            self.hits += np.bincount(cells + 2 * (CELLS * node + _cell(mixed)) + bit, minlength=len(self.hits))
        step /= 16
        self.steps += step**2
        self.weights += (self.rate / 16 * step / np.sqrt(self.steps)).astype(np.float32)


class TextModel:
    """Frozen predictors. Weights and refinement are worked into their tables once, so that pricing only adds and looks up."""

    def __init__(self, table: np.ndarray, weights: np.ndarray, refined: np.ndarray) -> None:
        """Of votes, weights by gate, and the chance of a 1 by state, bits read of the digit, and mix."""
        depth = np.array([0, 0, 1, 1, 2, 2, 2, 2, *[3] * 8])
        self.table = np.empty_like(table)
        for k in range(PREDICTORS):
            middle = int(_OFFSETS[k] + _OFFSETS[k + 1]) // 2
            for late, first, end in ((0, _OFFSETS[k], middle), (4, middle, _OFFSETS[k + 1])):
                for a in range(int(first), int(end), 1 << 15):
                    groups = table[16 * a : 16 * min(a + (1 << 15), int(end))].reshape(-1, 16)
                    weight = 16 * weights[k][8 * (late + depth) + groups[:, :1]]
                    self.table[16 * a : 16 * a + groups.size] = np.clip(np.rint(weight * groups), -127, 127).ravel()
        constants = np.rint(256 * weights[-1][::8]).astype(np.int64)
        mixed = np.arange(-_STEPS, _STEPS + 1, dtype=np.float32) / 16
        one = np.clip((_squash(mixed) + refined[:, _cell(mixed)]) / 2, 1e-5, 1 - 1e-5)
        bits = -np.log2(np.stack([1 - one, one], axis=1)).astype(np.float32).reshape(_STATES, 16, 2, -1)
        sums = np.arange(-_MOST, _MOST + 1)
        steps = np.clip(sums + constants.reshape(2, 4)[np.minimum(np.arange(_STATES), 1)][:, depth, None], -_STEPS, _STEPS) + _STEPS
        #: Bits that a 0 or 1 takes, by state, bits read with it, and sum of votes.
        self.costs = np.take_along_axis(bits, steps[:, :, None], axis=3).ravel()

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text takes, its end included."""
        out = np.zeros(len(texts))
        for data, places, numbers in _runs(texts):
            contexts = _contexts(data)
            for a in range(0, len(places), _PRICED):
                part = places[a : a + _PRICED]
                out += np.bincount(numbers[a : a + _PRICED], self._prices(data[part], [c[part] for c in contexts]), len(out))
        return out

    def _prices(self, data: np.ndarray, contexts: list[np.ndarray]) -> np.ndarray:
        total = np.zeros(len(data), np.float32)
        for state, at, digit, groups in _digits(data, contexts):
            read, start = digit | 16, np.arange(0, 16 * len(digit), 16)
            sums = _rows(self.table, groups[0]).astype(np.int16)
            for group in groups[1:]:
                sums += _rows(self.table, group)
            for i in range(4):
                total[at] += self.costs.take(_COSTS[state, i].take(digit) + sums.take(start + (read >> 4 - i)))
        return total


def _halves(texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
    """Copies of a text fall into the same half."""
    out: tuple[list[bytes], list[bytes]] = ([], [])
    for text in map(plain, texts):
        out[zlib.crc32(text) & 1].append(text)
    return out


def _tables(texts: DataFrame) -> list[np.ndarray]:
    """Votes by the texts of either half, and by all."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((2, COUNTERS), np.int32)
        for batch in text_slices(batches):
            for table, own in zip(tables, _halves(batch.column(0).to_pylist())):
                count(table, own)
        for half, table in enumerate(tables):
            for block, counts in blocks(table):
                yield pa.RecordBatch.from_arrays([pa.array([half], pa.int32()), pa.array([block], pa.int32()), pa.array([counts], pa.binary())], ["half", "block", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for half, block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                data = np.frombuffer(counts.as_py(), np.uint8)
                above_zero = np.unpackbits(data[: BLOCK // 8]).view(bool)
                own = sums.setdefault(block, np.zeros((2, BLOCK), np.int64))
                own[half, above_zero] += np.ascontiguousarray(data[BLOCK // 8 :].reshape(4, -1).T).view("<u4").ravel()
        for block, (a, b) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), *(pa.array([votes(x).tobytes()], pa.binary()) for x in (a, b, a + b))], ["block", "first", "second", "both"])

    tables = [np.zeros(COUNTERS, np.int8) for _ in range(3)]
    summed = texts.mapInArrow(add, "half int, block int, counts binary").repartition(32, "block").mapInArrow(total, "block int, first binary, second binary, both binary")
    for row in summed.collect():  # a fixed number of bytes, whatever the corpus
        for table, part in zip(tables, row[1:]):
            table[row["block"] * BLOCK : (row["block"] + 1) * BLOCK] = np.frombuffer(part, np.int8)
    return tables


def learn_text(texts: DataFrame) -> TextModel:
    """The model of all ``texts`` (text); null texts are empty ones.

    Every task learns weights from its own texts; they are averaged by how often each gate was used.
    """
    spark = texts.sparkSession
    texts = texts.select("text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    texts = texts.coalesce(max(spark.sparkContext.defaultParallelism, size // TASK_BYTES))
    first, second, both = _tables(texts)
    other = spark.sparkContext.broadcast((second, first))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner()
        for batch in text_slices(batches):
            for table, own in zip(other.value, _halves(batch.column(0).to_pylist())):
                learner.read(table, own)
        found = np.concatenate([(learner.weights * learner.seen).ravel(), learner.seen.ravel(), learner.hits])
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(found[used])], ["place", "amount"])

    found = np.zeros(2 * (PREDICTORS + 1) * GATES + 16 * _STATES * CELLS * 2)
    for row in texts.mapInArrow(learn, "place int, amount double").groupBy("place").agg(F.sum("amount").alias("amount")).collect():
        found[row["place"]] = row["amount"]
    other.unpersist()
    weights, seen, hits = np.split(found, [(PREDICTORS + 1) * GATES, 2 * (PREDICTORS + 1) * GATES])
    return TextModel(both, *finished(weights.reshape(-1, GATES), seen.reshape(-1, GATES), hits))


def finished(weights: np.ndarray, seen: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and refining table from sums of weights, uses of each gate, and bits at each mix."""
    middle = _squash(np.arange(CELLS) - CELLS / 2 + 0.5)
    hits = hits.reshape(-1, CELLS, 2) + 4 * np.stack([1 - middle, middle], axis=1)
    return np.where(seen > 0, weights / np.maximum(seen, 1), first_weights()).astype(np.float32), (hits[:, :, 1] / hits.sum(axis=2)).astype(np.float32)
