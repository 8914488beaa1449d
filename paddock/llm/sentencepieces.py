"""SentencePiece encoding with distinct sampled segmentations, and decoding."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heappop, heappush
from math import exp, expm1, inf, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Characters segmented together in memory.
TOGETHER = 1_000_000
SAMPLES = "rank int, ids array<int>, log_probability double, log_inclusion double"


def uniforms(seed: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) that depend only on a row's seed and a place in it."""
    z = seed + at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def _roll(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of texts that are one character longer."""
    return (hashes ^ codes) * np.uint64(0x9E3779B97F4A7C15) ^ (hashes >> np.uint64(29))


class Lattice:
    """Every segmentation of the units of a text, each with its probability.

    A unit is a stretch of text that no piece reaches beyond, mostly a word. Its
    nodes are character positions; an edge is a piece, and its key is the node's
    number plus the summed probability of the node's edges so far. One sorted
    search over all keys thus draws the next piece for any number of nodes.
    Units are kept for later texts, up to ``most`` of them.

    BPE models store ranks, not probabilities; their pieces follow Zipf's law.
    Characters that the model lacks become their UTF-8 bytes.
    """

    def __init__(self, model: str, most: int = 150_000):
        self.processor = sp = SentencePieceProcessor(model_file=model)
        plain = [i for i in range(len(sp)) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        score = np.array([sp.get_score(i) for i in plain])
        if (score == np.round(score)).all():
            score = -np.log((2 - score) * (1 / (2 - score)).sum())
        texts = [sp.id_to_piece(i) for i in plain]
        self.bytes = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.rare = score.min() - 10
        # Pieces by length, sorted by hash.
        self.pieces = []
        for n in range(1, max(map(len, texts)) + 1):
            own = [at for at, t in enumerate(texts) if len(t) == n]
            codes = np.array([[ord(c) for c in texts[at]] for at in own], dtype=np.uint64).reshape(-1, n)
            hashes = np.zeros(len(own), dtype=np.uint64)
            for column in codes.T:
                hashes = _roll(hashes, column)
            order = np.argsort(hashes)
            self.pieces.append((hashes[order], np.array([plain[at] for at in own], dtype=np.int64)[order], score[own][order]))
        inner = {c for t in texts if len(t) > 1 for c in t} - {SPACE}
        joined = "".join(map(re.escape, sorted(inner)))
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", t) for t in texts)
        self.units = re.compile(r"(?s).+" if crossing else f"(?s){SPACE}+[{joined}]*|[{joined}]+|.")
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.first: dict[str, int] = {}
        self.nodes = 0
        self.keys = self.log_q = np.empty(0)
        self.source = self.next = self.length = self.piece = np.empty(0, dtype=np.int64)

    def starts(self, units: list[str]) -> np.ndarray:
        """First nodes of the units; new units join the lattice."""
        new = [u for u in set(units) if u not in self.first]
        if new:
            ends = np.cumsum([len(u) for u in new])
            self.first.update(zip(new, (self.nodes + ends - [len(u) for u in new]).tolist()))
            for name, values in self._edges("".join(new), ends).items():
                setattr(self, name, np.concatenate([getattr(self, name), values]))
            self.nodes += int(ends[-1])
        return np.fromiter(map(self.first.__getitem__, units), dtype=np.int64, count=len(units))

    def _edges(self, text: str, ends: np.ndarray) -> dict[str, np.ndarray]:
        """The pieces at every position, and the probability of each given its position.

        The weight of all that can follow a position is summed from the units'
        ends, for all units at once.
        """
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
        room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(codes))
        at, hashes = np.arange(len(codes)), np.zeros(len(codes), dtype=np.uint64)
        found = []
        for n, (known, ids, score) in enumerate(self.pieces, 1):
            fits = room[at] >= n
            at, hashes = at[fits], _roll(hashes[fits], codes[at[fits] + n - 1])
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1) if len(known) else None
            hit = known[place] == hashes if len(known) else np.zeros(len(at), dtype=bool)
            if hit.any():
                found.append((at[hit], np.full(hit.sum(), n), ids[place[hit]], score[place[hit]]))
            if n == 1:
                lack = at[~hit]
                spelled = np.where(codes[lack] < 128, self.bytes[codes[lack] % 256], -codes[lack].astype(np.int64))
                found.append((lack, np.ones(len(lack), dtype=np.int64), spelled, np.full(len(lack), self.rare)))
        node, length, piece, weight = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort([length, node, room[node]])
        node, length, piece, weight = node[order], length[order], piece[order], weight[order]
        heads = np.flatnonzero(np.diff(node, prepend=-1))
        levels = np.flatnonzero(np.diff(room[node[heads]], prepend=0, append=-1))
        counts = np.diff(heads, append=len(node))
        beyond = np.zeros(len(codes) + 1)
        last = room[node] == length
        for a, b in zip(levels, levels[1:]):
            low, high = heads[a], heads[b] if b < len(heads) else len(node)
            total = weight[low:high] + np.where(last[low:high], 0.0, beyond[node[low:high] + length[low:high]])
            here = heads[a:b] - low
            top = np.maximum.reduceat(total, here)
            summed = top + np.log(np.add.reduceat(np.exp(total - np.repeat(top, counts[a:b])), here))
            beyond[node[heads[a:b]]] = summed
            weight[low:high] = total - np.repeat(summed, counts[a:b])
        order = np.lexsort([length, node])
        node, length, piece, log_q, last = node[order], length[order], piece[order], weight[order], last[order]
        heads = np.flatnonzero(np.diff(node, prepend=-1))
        counts = np.diff(heads, append=len(node))
        log_q[heads[counts == 1]] = 0.0
        running = np.cumsum(np.exp(log_q))
        share = np.minimum(running - np.repeat(running[heads] - np.exp(log_q[heads]), counts), 1.0)
        share[np.append(heads[1:], len(node)) - 1] = 1.0
        return {
            "keys": self.nodes + node + share,
            "source": self.nodes + node,
            "next": np.where(last, -1, self.nodes + node + length),
            "length": length,
            "piece": piece,
            "log_q": log_q,
        }

    def ids(self, edges: np.ndarray) -> np.ndarray:
        """Piece ids; a character spelled in several bytes gives several."""
        ids = self.piece[edges]
        if (ids >= 0).all():
            return ids
        parts = ([i] if i >= 0 else self.bytes[list(chr(-i).encode("utf-8"))].tolist() for i in ids.tolist())
        return np.array([i for part in parts for i in part])

    def walk(self, node: np.ndarray, at: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw pieces from each node to the end of its unit: owners and edges, in text order."""
        owner = np.argsort(node, kind="stable")  # neighbours in the lattice are found faster together
        node, at, seed = node[owner], at[owner], seed[owner]
        owners, edges = [], []
        while len(node):
            edge = np.searchsorted(self.keys, node + uniforms(seed, at) * (1 - 2.0**-28), side="right")
            owners.append(owner)
            edges.append(edge)
            node, at = self.next[edge], at + self.length[edge]
            on = node >= 0
            owner, node, at, seed = owner[on], node[on], at[on], seed[on]
        if not owners:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        owner, edge = np.concatenate(owners), np.concatenate(edges)
        order = np.argsort(owner, kind="stable")
        return owner[order], edge[order]


class _Search:
    """Best-first search over one text's segmentations under Gumbel noise.

    A region holds all segmentations that follow a found one up to some piece and
    then leave it. Its noisy maximum is drawn before anything in it is looked at,
    so regions come off the heap in the order of their best segmentations.
    """

    def __init__(self, starts: np.ndarray, places: np.ndarray, seed: int):
        self.starts, self.places, self.seed = starts, places, seed
        noise = float(uniforms(np.array([seed], dtype=np.uint64), np.array([2**40]))[0])
        self.heap: list[tuple] = [(log(-log(max(noise, 1e-300))), 0, 0, None, ())]
        self.found: list[tuple[np.ndarray, np.ndarray, float]] = []

    def open(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray, np.uint64]:
        """Take the best region and name the nodes and places from which to draw freely."""
        below, _, at, path, left_out = self.region = heappop(self.heap)
        seed = np.uint64((self.seed + (len(self.found) + 1) * 0xD1342543DE82EF95) % 2**64)
        if path is None:
            self.prefix = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
            return self.starts, self.places, seed
        edges, owners = path
        node = lattice.source[edges[at]]
        low, high = np.searchsorted(lattice.source, [node, node + 1])
        choice = np.setdiff1d(np.arange(low, high), left_out)
        odds = np.cumsum(np.exp(lattice.log_q[choice]))
        draw = uniforms(np.array([seed]), np.array([2**41 + at]))[0] * odds[-1]
        edge = choice[min(int(np.searchsorted(odds, draw, side="right")), len(choice) - 1)]
        unit = owners[at]
        self.prefix = np.append(edges[:at], edge), owners[: at + 1]
        inside = self.places[unit] + lattice.length[edges[:at][owners[:at] == unit]].sum() + lattice.length[edge]
        rest = lattice.next[edge] >= 0
        nodes = np.concatenate([lattice.next[edge : edge + 1][: int(rest)], self.starts[unit + 1 :]])
        self.skipped = unit + 1 - int(rest)
        return nodes, np.concatenate([np.array([inside])[: int(rest)], self.places[unit + 1 :]]), seed

    def close(self, lattice: Lattice, owners: np.ndarray, edges: np.ndarray, keep: int) -> None:
        """Note the segmentation drawn and split what is left of its region, keeping the best ``keep`` parts."""
        below, _, at, path, left_out = self.region
        if path is not None:
            owners = np.concatenate([self.prefix[1], owners + self.skipped])
            edges = np.concatenate([self.prefix[0], edges])
        log_q = lattice.log_q[edges]
        self.found.append((edges, owners, float(log_q.sum())))
        if not len(edges):
            return
        rest = -np.expm1(log_q)
        rest[:at] = 0
        left_out = (*left_out, int(edges[at]))
        rest[at] = 1 - np.exp(lattice.log_q[list(left_out)]).sum()
        rest[rest < 1e-14] = 0
        mass = np.exp(np.concatenate([[0.0], np.cumsum(log_q[:-1])])) * rest
        some = np.flatnonzero(mass > 1e-290)
        seed = np.full(len(some), self.seed ^ (len(self.found) << 50), dtype=np.uint64)
        waits = exp(below) - np.log(np.maximum(uniforms(seed, some + 2**42), 1e-300)) / mass[some]
        for i in np.argsort(waits, kind="stable")[:keep].tolist():
            where = int(some[i])
            heappush(self.heap, (log(waits[i]), len(self.found), where, (edges, owners), left_out if where == at else (int(edges[where]),)))


def sample_segmentations(lattice: Lattice, texts: list[str], seeds: list[int], k: int) -> list[list[tuple]]:
    """For each text up to ``k`` distinct segmentations, as ``(ids, log probability, log inclusion)``.

    They are drawn without replacement in the order of their noisy scores. The
    inclusion score is the log of the chance that a segmentation is among those
    above the next noisy score; it is 0 when no other segmentation exists.
    """
    units = [lattice.units.findall(lattice.processor.normalize(t)) if t else [] for t in texts]
    if len(lattice.first) > lattice.most:
        lattice.clear()
    starts = lattice.starts([u for us in units for u in us])
    sizes = np.fromiter((len(u) for us in units for u in us), dtype=np.int64, count=len(starts))
    places = np.cumsum(sizes) - sizes
    cuts = np.cumsum([0, *map(len, units)])
    searches = [
        _Search(starts[a:b], places[a:b] - (places[a] if a < b else 0), s) for a, b, s in zip(cuts, cuts[1:], seeds)
    ]
    for done in range(k):
        going = [s for s in searches if s.heap]
        opened = [s.open(lattice) for s in going]
        ends = np.cumsum([0, *(len(o[0]) for o in opened)])
        if going:
            seed = np.repeat(np.array([o[2] for o in opened], dtype=np.uint64), np.diff(ends))
            owners, edges = lattice.walk(np.concatenate([o[0] for o in opened]), np.concatenate([o[1] for o in opened]), seed)
            bounds = np.searchsorted(owners, ends)
            for s, first, a, b in zip(going, ends, bounds, bounds[1:]):
                s.close(lattice, owners[a:b] - first, edges[a:b], k - done)
    results = []
    for s in searches:
        next_score = -s.heap[0][0] if s.heap else -inf
        results.append([(lattice.ids(e), p, _log_inclusion(p - next_score)) for e, _, p in s.found])
    return results


def _log_inclusion(x: float) -> float:
    """log(1 - exp(-exp(x))), exact where exp(x) is very small or large."""
    return x if x < -30 else 0.0 if x > 5 else log(-expm1(-exp(x)))


class Decoder:
    """Texts of id lists, equal to the library's, but joined from a table of the pieces' texts.

    Lists with bytes, control or unknown pieces go through the library itself.
    """

    def __init__(self, processor: SentencePieceProcessor):
        self.processor = processor
        special = (processor.is_control, processor.is_unknown, processor.is_byte, processor.is_unused)
        self.texts = [None if any(f(i) for f in special) else processor.id_to_piece(i).replace(SPACE, " ")
                      for i in range(len(processor))]

    def __call__(self, ids: list[int]) -> str:
        try:
            return "".join(map(self.texts.__getitem__, ids)).removeprefix(" ")
        except TypeError:
            return self.processor.decode(ids)


def encode_samples(docs: DataFrame, model: str, k: int = 2, decode: bool = False) -> DataFrame:
    """``doc_id, rank, ids, log_probability, log_inclusion``: up to ``k`` distinct segmentations of every row.

    Draws are seeded by ``doc_id``, so reruns agree whatever the partitioning. Rows
    that follow each other with the same id, such as a document taken twice, are
    numbered and get draws of their own. A null or empty text has one segmentation
    without pieces. Texts with fewer than ``k`` segmentations return all they have.
    ``model`` is the path of a SentencePiece model, handed to the tasks by Spark.
    With ``decode``, a column ``text`` holds what each segmentation decodes to.
    """
    docs.sparkSession.sparkContext.addFile(model)
    name = os.path.basename(model)
    schema = StructType().add("doc_id", docs.schema["doc_id"].dataType)
    for field in _parse_datatype_string(SAMPLES + ", text string" * decode):
        schema.add(field)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(SparkFiles.get(name))
        to_text = Decoder(lattice.processor) if decode else None
        last, copy = None, 0
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            block = np.cumsum([len(t) for t in texts]) // TOGETHER
            for b in np.unique(block):
                low, high = np.searchsorted(block, [b, b + 1])
                seeds = []
                for key in keys[low:high]:
                    copy = copy + 1 if key is not None and key == last else 0
                    last = key
                    seeds.append(xxhash.xxh64_intdigest(f"{key} {copy}" if copy else str(key)))
                found = sample_segmentations(lattice, texts[low:high], seeds, k)
                rows = [(key, i + 1, *s) for key, f in zip(keys[low:high], found) for i, s in enumerate(f)]
                key, rank, ids, p, inclusion = zip(*rows)
                flat = pa.array(np.concatenate(ids).astype(np.int32))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), flat)
                columns = [pa.array(key, arrow.field(0).type), pa.array(rank, pa.int32()), lists.cast(arrow.field(2).type)]
                columns += [pa.array(p), pa.array(inclusion)]
                if decode:
                    columns.append(pa.array([to_text(i.tolist()) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """The rows with ``text`` decoded from ``ids``; null ids give null."""
    encoded.sparkSession.sparkContext.addFile(model)
    name = os.path.basename(model)
    schema = StructType([*encoded.schema.fields, *_parse_datatype_string("text string")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_text = Decoder(SentencePieceProcessor(model_file=SparkFiles.get(name)))
        for batch in batches:
            texts = [None if ids is None else to_text(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema=arrow)

    return encoded.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations of every document and the text that each decodes to.

    The model comes from ``TOKENIZER_DIR``.
    """
    return encode_samples(spark.read.parquet(f"{folder}/documents.parquet"), default_model(), decode=True)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
