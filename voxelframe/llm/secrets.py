"""Find credentials in texts with one automaton for all rules.

Every rule has a trigger, a pattern that each of its matches holds. The triggers are
compiled into one automaton, which reads each byte once whatever the number of rules; only
texts that set off a rule are searched for that rule's exact spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelframe.llm.automaton import compile_patterns


@dataclass(frozen=True)
class Rule:
    """``pattern`` gives the spans, of which those stay whose ``group`` has at least ``least``
    characters; ``trigger`` is what each of them holds. Short triggers keep the automaton
    small: it multiplies what overlapping rules have to count."""

    kind: str
    pattern: str
    group: int
    least: int
    trigger: str
    ignore_case: bool = False


ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: Values assigned to telling names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", ASSIGNED + "([A-Za-z0-9+/_.=-]+)", 2, 6, ASSIGNED + "[A-Za-z0-9+/_.=-]", True),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20, "AKIA[A-Z0-9]"),
    Rule("hex", "[0-9a-f]+", 0, 24, "[0-9a-f]{24}"),
)
#: Tokens of code hosts and the first line of private keys.
MORE_RULES = (
    Rule("host_token", "gh[opsu]_[A-Za-z0-9]+", 0, 40, "gh[opsu]_[A-Za-z0-9]"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1, "-----BEGIN "),
)


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES
) -> DataFrame:
    """(doc_id, spans), one row per row of ``docs``; ``spans`` is an array of (kind, start, end).

    Starts and ends count code points, end exclusive, ordered by start and then as in
    ``rules``. Spans of one rule do not overlap. Null and empty texts have none.
    """
    automaton = compile_patterns([(r.trigger, r.ignore_case) for r in rules])
    exact = [re.compile(r.pattern, re.ASCII | re.IGNORECASE if r.ignore_case else re.ASCII) for r in rules]

    def spans(text: str, hit: int) -> list[dict]:
        out = []
        for i, rule in enumerate(rules):
            if hit >> i & 1:
                out += [(m.start(), i, m.end()) for m in exact[i].finditer(text) if len(m[rule.group]) >= rule.least]
        return [{"kind": rules[i].kind, "start": start, "end": end} for start, i, end in sorted(out)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            found = [spans(t.decode(), hit) if hit else [] for t, hit in zip(texts, automaton.scan(texts).tolist())]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(search, f"doc_id {dict(rows.dtypes)['doc_id']}, spans array<struct<kind:string,start:long,end:long>>")
