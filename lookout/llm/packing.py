"""Packing documents into training sequences in their stored order, with as little padding and cutting as possible."""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookout.llm.tables import prepare_workers
from lookout.llm.tokens import encoder

SEQUENCE = 2048
# Costs in padding tokens: of ending a sequence within a document at a sentence end, and within a sentence.
SENTENCE_CUT = 1
WORD_CUT = 64
# A span holds at most so many sequences.
SPAN = 2
SEGMENT_IDS = 1 << 19
PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def choose_cuts(
    places: np.ndarray, costs: np.ndarray, size: int = SEQUENCE, word_cut: int = WORD_CUT, last: bool = False
) -> list[int]:
    """Indexes into ``places`` where a span of sequences ends, minimising padding plus cutting costs.

    ``places`` are sorted token positions, the first the start and the last the
    end; ``costs`` is what ending a sequence there costs.  A span of ``k``
    sequences is cut every ``size`` tokens, wherever that falls, for
    ``word_cut`` each, and only its last sequence is padded.  So reaching
    position ``p`` from ``q`` with ``k`` sequences costs ``k * size - (p - q)``
    padding, and the best ``q`` has the smallest ``best[q] + q`` in a window
    that only moves forward: one monotone queue per ``k`` holds it ready.  With
    ``last``, the final span is closed as ``closing_lengths`` does it.
    """
    at, cost = places.tolist(), costs.tolist()
    best, back = [0.0] * len(at), [0] * len(at)
    key = [0.0] * len(at)
    queues = [[deque(), 0, k * size, (k - 1) * size, (k - 1) * word_cut + k * size] for k in range(1, SPAN + 1)]
    for j in range(1, len(at)):
        p, low, origin = at[j], float("inf"), j - 1
        for q in queues:
            line, new, far, near, fixed = q
            edge = p - near
            while new < j and at[new] < edge:
                value = key[new]
                while line and key[line[-1]] >= value:
                    line.pop()
                line.append(new)
                new += 1
            q[1] = new
            edge = p - far
            while line and at[line[0]] < edge:
                line.popleft()
            if line:
                total = key[line[0]] + fixed
                if total < low:
                    low, origin = total, line[0]
        best[j] = low - p + cost[j]
        key[j] = best[j] + p
        back[j] = origin
    if last and len(at) > 1:
        near = range(int(np.searchsorted(places, at[-1] - SPAN * size)), len(at) - 1)
        back[-1] = min(near, key=lambda i: best[i] + _closing_cost(at[-1] - at[i], size, word_cut))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(j)
        j = back[j]
    return cuts[::-1]


def closing_lengths(length: int, size: int, word_cut: int) -> list[int]:
    """The last sequences, where no more text follows: full ones and a short rest.

    The rest is split into powers of two, which need no padding, if that costs less than padding it.
    """
    full, rest = divmod(length, size)
    parts = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return [size] * full + (parts if (len(parts) - 1) * word_cut < size - rest else [rest])


def _closing_cost(length: int, size: int, word_cut: int) -> int:
    lengths = closing_lengths(length, size, word_cut)
    return (len(lengths) - 1) * word_cut + (size - lengths[-1] if lengths[-1].bit_count() > 1 else 0)


def windows(ends: np.ndarray, sentences: np.ndarray, size: int, word_cut: int, last: bool) -> np.ndarray:
    """End positions of the sequences over one run of documents; ``last`` if no more follow.

    Otherwise the final, perhaps short, span is left out for the next run.
    Every end of a document or sentence may close a sequence.  Only a sentence
    longer than a sequence is also offered places within it, 32 to a sequence.
    """
    total = int(ends[-1])
    places = np.unique(np.r_[0, sentences, ends])
    costs = np.where(np.isin(places, ends), 0.0, SENTENCE_CUT)
    if len(long := np.flatnonzero(np.diff(places) > size)):
        within = np.concatenate([np.arange(places[i], places[i + 1], max(1, size // 32))[1:] for i in long])
        at = np.searchsorted(places, within)
        places, costs = np.insert(places, at, within), np.insert(costs, at, word_cut)
    chosen = [0, *places[choose_cuts(places, costs, size, word_cut, last)].tolist()]
    stops = []
    for a, b in zip(chosen, chosen[1:]):
        stops += [*range(a + size, b, size), b]
    if last:
        begin = chosen[-2]
        stops = [x for x in stops if x <= begin] + (
            begin + np.cumsum(closing_lengths(total - begin, size, word_cut))
        ).tolist()
    else:
        stops = [s for s in stops if s <= chosen[-2]] or stops[:-1] or stops
    return np.array(stops, np.int64)


def sentence_ends(tokenizer) -> np.ndarray:
    """Which ids end a sentence or a line, by their spelling in a byte-level vocabulary."""
    vocabulary = tokenizer.get_vocab()
    table = np.zeros(max(vocabulary.values()) + 2, bool)
    table[[i for t, i in vocabulary.items() if t[-1] in ".!?" or "Ċ" in t]] = True
    return table


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int = 1, size: int = SEQUENCE, word_cut: int = WORD_CUT
) -> DataFrame:
    """Pack all ``documents`` into sequences of at most ``size`` token ids; one row per piece of a document.

    A document's ids are those of its whole text (null: empty) and ``end_id``.
    Each piece says where it starts in its document (``start``), its
    ``length``, the checksum of its ids, the document's ``doc_tokens``, and its
    ``sequence_id`` and ``offset`` there.  Documents keep their stored order
    within a partition, and every partition packs its own rows, so nothing is
    shuffled; the last sequences of a partition have power-of-two lengths,
    which need no padding.  Rows that share an id are packed each on its own.
    """
    prepare_workers(documents.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        closing = sentence_ends(coder.tokenizer)
        sequence = TaskContext.get().partitionId() << 36
        # The run in hand: per document its id, tokens in all, tokens already packed and what is left of its ids.
        doc_ids, totals, packed, parts, held = [], [], [], [], 0

        def flush(last: bool):
            nonlocal sequence, doc_ids, totals, packed, parts, held
            ids = np.concatenate(parts)
            ends = np.cumsum([t - p for t, p in zip(totals, packed)])
            stops = windows(ends, np.flatnonzero(closing[ids]) + 1, size, word_cut, last)
            done = int(stops[-1])
            cuts = np.unique(np.r_[0, stops, ends[ends < done]])
            a, length = cuts[:-1], np.diff(cuts)
            doc = np.searchsorted(ends, a, "right")
            place = np.searchsorted(stops, a, "right")
            begins = np.r_[0, ends[:-1]]
            start = a - begins[doc] + np.array(packed)[doc]
            raw = memoryview(ids.tobytes())
            crc = [zlib.crc32(raw[4 * x : 4 * y]) for x, y in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
            names = pa.array(doc_ids, pa.int64()).take(pa.array(doc))
            columns = [start, length, crc, np.array(totals)[doc], sequence + place, a - np.r_[0, stops][place]]
            out = [names, *[pa.array(c, pa.int64()) for c in columns]]
            sequence += len(stops)
            rest = int(np.searchsorted(ends, done, "right"))
            if rest < len(ends):
                packed = [packed[rest] + max(0, done - int(begins[rest])), *packed[rest + 1 :]]
            doc_ids, totals, parts, held = doc_ids[rest:], totals[rest:], [ids[done:]], len(ids) - done
            return pa.RecordBatch.from_arrays(out, [c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, ids, ends in coder.encode(batch.column(1), end_id):
                doc_ids += keys[first : first + len(ends)]
                totals += np.diff(ends, prepend=0).tolist()
                packed += [0] * len(ends)
                parts.append(ids)
                held += len(ids)
                if held >= SEGMENT_IDS:
                    yield flush(False)
        if held:
            yield flush(True)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)
