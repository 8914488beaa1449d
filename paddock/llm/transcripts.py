"""Chat transcripts: roles recovered by a hidden Markov model, turns rendered alike."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from paddock.session import materialize

ROLES = ("system", "user", "assistant")
#: Names that transcripts give to speakers.
NAMES = {
    "system": 0, "instructions": 0,
    "user": 1, "human": 1, "question": 1, "q": 1, "customer": 1,
    "assistant": 2, "ai": 2, "bot": 2, "model": 2, "answer": 2, "a": 2, "agent": 2,
}
#: Names that hardly ever begin a line of ordinary text.
SPEAKERS = ("user", "human", "assistant", "ai", "bot")
MARKER = re.compile(rf"(?im)^([ \t>*#\[<|]*)({'|'.join(sorted(NAMES, key=len, reverse=True))})([\]>|*]*)[ \t]*([:\n|])[ \t]*")
#: Log odds that a line of each form begins a speaker: ``[User]``, ``User:``, a lone ``User`` and ``User |``.
TAG, COLON, LONE, BAR = 4.0, 1.5, 0.0, -1.0
#: Added for a name of ``SPEAKERS``, for other names in a list such as ``Colour: red``, and once for a turn with several speakers.
SPEAKER, LISTED, DIALOGUE = 1.5, -2.0, -2.2
FIELD = re.compile(r"[ \t]*([^\W\d_][\w \t]{0,30}?)[ \t]*:")
#: Chances of the first role, and of each role after another.
START = np.log([0.2, 0.75, 0.05])
NEXT = np.log([[0.02, 0.95, 0.03], [0.01, 0.04, 0.95], [0.01, 0.95, 0.04]])
#: How often a speaker's marker names the right role.
TRUSTED = 0.98
LENGTHS = (40, 80, 160, 320, 640, 1280)
KINDS = (len(LENGTHS) + 1) * 4


def line_kind(text: str) -> int:
    """Length class of a turn, whether it has several lines and whether it asks."""
    body = text.strip()
    return (sum(len(body) >= n for n in LENGTHS) * 2 + ("\n" in body)) * 2 + body.endswith("?")


def _line_kind_column(text):
    body = F.regexp_replace(text, r"^\s+|\s+$", "")
    size = sum(((F.length(body) >= n).cast("int") for n in LENGTHS), F.lit(0))
    return (size * 2 + F.contains(body, F.lit("\n")).cast("int")) * 2 + body.endswith("?").cast("int")


def fit_line_kinds(turns: DataFrame) -> np.ndarray:
    """Log chances of each line kind by role, counted over all turns with a known role."""
    known = turns.where(F.lower(F.trim("role")).isin(*ROLES) & F.col("text").isNotNull())
    counts = np.ones((len(ROLES), KINDS))
    for role, kind, n in known.groupBy(F.lower(F.trim("role")), _line_kind_column(F.col("text"))).count().collect():
        counts[ROLES.index(role), kind] += n
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def _odds(text: str, mark: re.Match) -> float:
    """Log odds that ``mark`` begins a speaker instead of a line of ordinary text."""
    before, name, after, end = mark.groups()
    if end != "|" and (set(before) & set("#*[<") or after):
        return TAG
    odds = {":": COLON, "\n": LONE, "|": BAR}[end]
    if name.lower() in SPEAKERS:
        return odds + SPEAKER
    start, stop = text.rfind("\n", 0, max(mark.start() - 1, 0)) + 1, text.find("\n", mark.start(4))
    fields = [FIELD.match(text, start, mark.start()), FIELD.match(text, stop + 1) if stop >= 0 else None]
    return odds + LISTED * any(f is not None and f[1].lower() not in NAMES for f in fields)


def speaker_marks(text: str) -> list[re.Match]:
    """The markers in a text at which a new speaker begins, on the likeliest path.

    A state is the role that speaks since the last marker taken. Each line that looks
    like a marker either begins its speaker or belongs to the text before it.
    """
    best: dict[int | None, tuple[float, tuple | None]] = {None: (0.0, None)}
    for mark in MARKER.finditer(text):
        role, odds = NAMES[mark[2].lower()], _odds(text, mark)
        score, path = max(((s + (DIALOGUE if r is None else NEXT[r, role]), p) for r, (s, p) in best.items()), key=lambda way: way[0])
        if role not in best or score + odds > best[role][0]:
            best[role] = score + odds, (mark, path)
    path, marks = max(best.values(), key=lambda way: way[0])[1], []
    while path:
        marks.append(path[0])
        path = path[1]
    return marks[::-1]


def split_speakers(role: str | None, text: str | None) -> list[tuple[int, str]]:
    """``(marked role or -1, text)`` of each speaker in a turn.

    Markers such as ``User:`` are cut off where they begin a speaker; lines that only
    look like one stay in the text. A turn with a known role stays whole.
    """
    own, text = NAMES.get((role or "").strip().lower(), -1), text or ""
    marks = [] if own >= 0 else speaker_marks(text)
    if not marks:
        return [(own, text.strip())]
    parts = [(-1, text[: marks[0].start()].strip())] if text[: marks[0].start()].strip() else []
    ends = [m.start() for m in marks[1:]] + [len(text)]
    return parts + [(NAMES[m[2].lower()], text[m.end() : end].strip()) for m, end in zip(marks, ends)]


def evidence(kinds: np.ndarray, marked: int, known: bool, kind: int) -> np.ndarray:
    """Log chances of a speaker's line kind and marker by role; a ``known`` role is certain."""
    others = np.arange(len(ROLES)) != marked
    if known:
        return np.where(others, -np.inf, kinds[:, kind])
    return kinds[:, kind] + (np.log(np.where(others, (1 - TRUSTED) / (len(ROLES) - 1), TRUSTED)) if marked >= 0 else 0)


class Decoder:
    """Viterbi over the speakers of one conversation, or of one block of it, in order.

    ``before`` and ``last`` are the roles just before the block and at its end, where
    the conversation goes on there. Speakers are released as soon as all best paths
    agree on them.
    """

    def __init__(self, before: int | None = None, last: int | None = None):
        self.first = START if before is None else NEXT[before]
        self.last = last
        self.score: np.ndarray | None = None
        self.held: list[tuple] = []
        self.back: list[np.ndarray] = []

    def add(self, seen: np.ndarray, row: tuple) -> list[tuple]:
        """Take one speaker; return those whose role is settled, as ``(role, row)``."""
        if self.score is None:
            self.score, back = self.first + seen, np.zeros(len(ROLES), dtype=int)
        else:
            ways = self.score[:, None] + NEXT
            back, self.score = ways.argmax(axis=0), ways.max(axis=0) + seen
            self.score -= self.score.max()
        self.back.append(back)
        self.held.append(row)
        if len(set(back.tolist())) == 1 and len(self.held) > 1:
            return self._settle(int(back[0]), len(self.held) - 1)
        return []

    def finish(self) -> list[tuple]:
        last = self.last if self.last is not None or not self.held else int(self.score.argmax())
        return self._settle(last, len(self.held))

    def _settle(self, role: int, count: int) -> list[tuple]:
        roles = []
        for back in reversed(self.back[:count]):
            roles.append(role)
            role = int(back[role])
        rows = list(zip(reversed(roles), self.held[:count]))
        del self.held[:count], self.back[:count]
        return rows


def block_roles(scores: list[np.ndarray]) -> list[tuple[int | None, int]]:
    """Roles before and at the end of each block of one conversation.

    ``scores[i][r, e]`` is the best score of block ``i`` from role ``r`` before it to
    role ``e`` at its end; the last row is for a block that begins the conversation.
    """
    reached = [scores[0][-1]]
    for block in scores[1:]:
        reached.append((reached[-1][:, None] + block[:-1]).max(axis=0))
    ends = [int(reached[-1].argmax())]
    for block, score in zip(scores[:0:-1], reached[-2::-1]):
        ends.append(int((score + block[:-1, ends[-1]]).argmax()))
    ends.reverse()
    return list(zip([None, *ends], ends))


_SPEAKERS = "block int, place long, conv_id long, turn long, part int, marked int, known boolean, kind int, said string, scores array<double>"
_TURNS = "conv_id long, turn long, part int, role string, recovered boolean, rendered string"


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, part, role, recovered, rendered``: every speaker's text in one form.

    A stored role of ``ROLES`` stays. One that is missing or unknown is recovered
    from speaker markers, the kind of text and the order of roles. A turn with several
    marked speakers gives several parts. ``recovered`` says that the stored role
    wasn't one of ``ROLES``. Null texts count as empty; turns without a number come
    first, rows that repeat stay, and turns without a ``conv_id`` form one conversation.

    The sorted turns are cut into blocks of like size, wherever conversations end, so
    a long one is spread over many tasks. Each block tells its best scores from role
    to role for its first and last conversation; these few numbers fix the roles at
    the cuts, and all blocks are decoded side by side.
    """
    kinds = fit_line_kinds(turns)
    order = ["conv_id", "turn", "role", "text"]
    speaker_rows, turn_rows = (to_arrow_schema(_parse_datatype_string(c)) for c in (_SPEAKERS, _TURNS))

    def speakers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, place, edges = TaskContext.get().partitionId(), 0, {}
        current = scores = None
        for batch in batches:
            rows = []
            for conv, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if scores is None or conv != current:
                    if scores is not None and not edges:
                        edges[current] = scores
                    current, scores = conv, None
                known = (role or "").strip().lower() in ROLES
                for part, (marked, said) in enumerate(split_speakers(role, text)):
                    kind = line_kind(said)
                    ways = _FROM if scores is None else (scores[:, :, None] + NEXT).max(axis=1)
                    scores = ways + evidence(kinds, marked, known, kind)
                    rows.append((block, place, conv, turn, part, marked, known, kind, said, None))
                    place += 1
            yield _batch(rows, speaker_rows)
        if scores is not None:
            edges[current] = scores
        yield _batch([(block, None, c, None, None, None, None, None, None, s.ravel().tolist()) for c, s in edges.items()], speaker_rows)

    split = turns.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(speakers, _SPEAKERS)
    split = materialize(split, "speakers")
    cut: dict[int | None, list] = {}
    for row in split.where("scores IS NOT NULL").select("conv_id", "block", "scores").orderBy("block").collect():
        cut.setdefault(row.conv_id, []).append((row.block, np.reshape(row.scores, _FROM.shape)))
    known_ends = {
        (block, conv): ends
        for conv, blocks in cut.items() if len(blocks) > 1
        for (block, _), ends in zip(blocks, block_roles([s for _, s in blocks]))
    }

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder, current = Decoder(), None
        for batch in batches:
            settled = []
            for block, conv, turn, part, marked, known, kind, said in zip(*(c.to_pylist() for c in batch.columns)):
                if (block, conv) != current:
                    settled += decoder.finish()
                    current = block, conv
                    decoder = Decoder(*known_ends.get(current, ()))
                settled += decoder.add(evidence(kinds, marked, known, kind), (conv, turn, part, not known, said))
            yield _batch(_rendered(settled), turn_rows)
        yield _batch(_rendered(decoder.finish()), turn_rows)

    blocks = split.where("scores IS NULL").repartition("block").sortWithinPartitions("block", "place")
    columns = ("block", "conv_id", "turn", "part", "marked", "known", "kind", "said")
    return blocks.select(*columns).mapInArrow(decode, _TURNS)


#: Scores of the next role after each role, and at the start of a conversation.
_FROM = np.vstack([NEXT, START])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    made = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(made, schema)], schema=schema)


def _rendered(settled: list[tuple]) -> list[tuple]:
    return [(c, t, p, ROLES[r], new, f"<|{ROLES[r]}|>\n{said}\n<|end|>\n") for r, (c, t, p, new, said) in settled]


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with canonical turns."""
    return format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
