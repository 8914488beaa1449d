"""Secrets in texts, found by one automaton for all rules."""

from __future__ import annotations

import codecs
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.automaton import Automaton, compile_rules
from paddock.llm.batches import map_texts


@dataclass(frozen=True)
class Rule:
    """``head`` introduces the secret ``value``, which counts from ``least`` characters on.

    Both match as much as they can. A shorter value is no secret, but its
    characters are used up: the next match starts after them.
    """

    kind: str
    head: str
    value: str
    least: int = 1


def _either_case(word: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)


#: Rules that the counts and the digest cover, in the order of their kinds.
BASE = (
    Rule(
        "assign",
        f"({'|'.join(map(_either_case, ('password', 'passwd', 'secret', 'token')))}"
        f"|{_either_case('api')}_?{_either_case('key')})[\"']?\\x20*[:=]\\x20*[\"']?",
        "[A-Za-z0-9+/_.=-]+",
        6,
    ),
    Rule("access", "AKIA", "[A-Z0-9]+", 16),
    Rule("hex", "", "[0-9a-f]{24,}"),
)
KEY_NAME = "((RSA|DSA|EC|OPENSSH|ENCRYPTED) )?PRIVATE KEY"
#: What lies between the first and the last line of a key file: header fields and base64, without two dashes in a row.
KEY_BODY = "(-?[A-Za-z0-9+/=:,.\\x20\\x0A\\x0D])*"
#: Published token formats of code hosts and chat services, and key files.
FORMATS = (
    Rule("forge", "gh[pousr]_", "[A-Za-z0-9]+", 36),
    Rule("chat", "xox[abprs]-", "[A-Za-z0-9-]+", 10),
    Rule("keyfile", "", f"-----BEGIN {KEY_NAME}-----({KEY_BODY}-----END {KEY_NAME}-----)?"),
)
RULES = BASE + FORMATS

# One byte for each character; rules are ASCII, so others may share a byte.
codecs.register_error("one-byte", lambda e: ("\xff" * (e.end - e.start), e.end))


@cache
def _automata(rules: tuple[Rule, ...]) -> tuple[Automaton, list[tuple[Automaton, Automaton | None]]]:
    """The automaton that sees where any rule ends, and each rule's own for exact spans."""
    whole = [r.head + r.value for r in rules]
    return compile_rules(whole, anywhere=True), [
        (compile_rules([w], anywhere=False), compile_rules([r.head], anywhere=False) if r.head else None)
        for w, r in zip(whole, rules)
    ]


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[int, int, int]]:
    """``(start, rule number, end)`` in code points, sorted; leftmost, longest and
    non-overlapping for each rule.

    One pass over the text runs all rules at once and notes where each could
    end. Only there does a rule's own automaton look for the start.
    """
    scan, exact = _automata(rules)
    data = text.encode("latin-1", "one-byte")
    table, limit, state = scan.table, scan.accepting * 256, 0
    marks: list[tuple[int, int]] = []
    for i, byte in enumerate(data):
        state = table[state + byte]
        if state >= limit:
            marks.append((i + 1, state))
    found = []
    used = [0] * len(rules)
    for end, state in marks:
        for rule in scan.rules[state // 256 - scan.accepting]:
            if end <= used[rule]:
                continue
            whole, head = exact[rule]
            for start in range(used[rule], end):
                if (stop := whole.longest(data, start)) > 0:
                    value = head.longest(data, start) if head else start
                    if stop - value >= rules[rule].least:
                        found.append((start, rule, stop))
                    break
            used[rule] = max(stop, end)
    return sorted(found)


def redact(text: str, mark: str = "[redacted]", rules: tuple[Rule, ...] = RULES) -> str:
    """The text with every secret, overlapping ones together, replaced by ``mark``."""
    parts, at = [], 0
    for start, _, end in find_secrets(text, rules):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per row its ``doc_id``, counts of the base kinds, a digest of their spans and all spans.

    A span is ``kind:start:end`` in code points, the end exclusive; spans are
    comma-joined by start, then by the order of their kinds. A null or empty
    text has no spans and the digest of the empty string.
    """

    def describe(text: str) -> tuple:
        found = find_secrets(text)
        spans = [f"{RULES[r].kind}:{start}:{end}" for start, r, end in found]
        counts = [sum(r == k for _, r, _ in found) for k in range(len(BASE))]
        base = ",".join(s for s, (_, r, _) in zip(spans, found) if r < len(BASE))
        return *counts, sha256(base.encode()).hexdigest(), ",".join(spans)

    columns = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(docs, columns, lambda: describe)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_spans(spark.read.parquet(f"{folder}/documents.parquet"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with secrets replaced in ``text`` and ``n_chars`` counted anew; null texts stay."""
    clean = F.udf(lambda t: None if t is None else redact(t), "string", useArrow=True)
    return docs.withColumn("text", clean("text")).withColumn("n_chars", F.length("text").cast("long"))
