"""Token counts that follow edits without encoding a document again.

Each document keeps a segment tree over runs of its pre-tokens, with the characters and
tokens below every node. An edit finds its run by going down the tree, encodes again only
the runs it touches, with the one before where that could split differently, and updates
the sums on the way up.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string

#: How byte-level vocabularies split text before they encode it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RUN = 128
TREE = "struct<chars:array<long>,tokens:array<long>>"


class Counter(dict):
    """Tokens of each pre-token under one vocabulary, kept for those that come again."""

    def __init__(self, ranks_file: str) -> None:
        super().__init__()
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        # Unicode white space, as the encoder's own expressions take it.
        self.split = regex.compile(SPLIT.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

    def __missing__(self, part: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[part] = value = len(self.encoding.encode_ordinary(part))
        return value


class TokenTree:
    """Characters and tokens of a text's runs (leaves) and of every node above them. Node 1 is
    the root, and node n has the children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, counter: Counter) -> TokenTree:
        parts = counter.split.findall(text)
        runs = [parts[i : i + RUN] for i in range(0, len(parts), RUN)]
        width = 1 << max(0, len(runs) - 1).bit_length()
        tree = cls([0] * 2 * width, [0] * 2 * width)
        for i, run in enumerate(runs, width):
            tree.chars[i], tree.tokens[i] = sum(map(len, run)), sum(map(counter.__getitem__, run))
        for i in range(width - 1, 0, -1):
            tree._add_up(i)
        return tree

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where the leaf starts."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start, node = start + self.chars[node], node + 1
        return node, start

    def edit(self, text: str, start: int, length: int, new: str, counter: Counter) -> tuple[str, int]:
        """Replace ``length`` characters of ``text`` at ``start``; returns the new text and how
        many characters were encoded again."""
        start = min(max(start, 0), len(text))
        end = min(start + max(length, 0), len(text))
        # A split looks at most two characters past its end, so earlier runs stay as they are.
        first, at = self.find(max(0, start - 2))
        last, last_start = self.find(end)
        edited = text[:start] + new + text[end:]
        shift = len(edited) - len(text)
        # Go on behind the edit until a split falls on the start of an old run.
        stop, place, tokens = last_start + self.chars[last], at, 0
        for match in counter.split.finditer(edited, at):
            tokens += counter[match[0]]
            place = match.end()
            while place - shift > stop and last + 1 < len(self.chars):
                last += 1
                stop += self.chars[last]
            if place - shift == stop:
                break
        self.chars[first], self.tokens[first] = place - at, tokens
        for node in range(first + 1, last + 1):
            self.chars[node] = self.tokens[node] = 0
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2
        return edited, place - at


def add_token_trees(docs: DataFrame, ranks_file: str, text_col: str = "text", tree_col: str = "tree") -> DataFrame:
    """``docs`` with the token tree of each text; entry 1 of ``tree.tokens`` is its token count.

    ``ranks_file`` is a byte-level vocabulary in tiktoken's format, at a path that every
    executor can read. Null and empty texts have no tokens. A column named ``tree_col`` is
    replaced.
    """
    docs = docs.drop(tree_col)
    at, schema = docs.columns.index(text_col), StructType([*docs.schema.fields]).add(tree_col, _parse_datatype_string(TREE))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(ranks_file)
        for batch in batches:
            trees = [TokenTree.of(text.as_py() or "", counter) for text in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, _column(trees)], [*batch.schema.names, tree_col])

    return docs.mapInArrow(build, schema)


def _column(trees: list[TokenTree]) -> pa.Array:
    longs = pa.list_(pa.int64())
    return pa.StructArray.from_arrays([pa.array([t.chars for t in trees], longs), pa.array([t.tokens for t in trees], longs)], ["chars", "tokens"])


def apply_edits(
    docs: DataFrame, ranks_file: str, text_col: str = "text", tree_col: str = "tree", edits_col: str = "edits",
    encoded_col: str = "encoded_chars",
) -> DataFrame:
    """``docs`` with texts and trees after their edits, and how many characters that encoded.

    ``edits`` is an array of (start, length, new): characters to replace, in order, each at its
    place after those before it. Places outside the text are moved to its ends, and null parts
    count as 0 or empty. A column named ``encoded_col`` is replaced.
    """
    docs = docs.drop(encoded_col)
    names = docs.columns
    text_at, tree_at, edits_at = map(names.index, (text_col, tree_col, edits_col))

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(ranks_file)
        for batch in batches:
            texts, trees, encoded = [], [], []
            for text, sums, edits in zip(*(batch.column(i) for i in (text_at, tree_at, edits_at))):
                text, tree, total = text.as_py(), TokenTree(**sums.as_py()), 0
                for edit in edits.as_py() or ():
                    text, n = tree.edit(text or "", edit["start"] or 0, edit["length"] or 0, edit["new"] or "", counter)
                    total += n
                texts.append(text), trees.append(tree), encoded.append(total)
            columns = [*batch.columns, pa.array(encoded, pa.int64())]
            columns[text_at], columns[tree_at] = pa.array(texts, batch.schema.field(text_at).type), _column(trees)
            yield pa.RecordBatch.from_arrays(columns, [*names, encoded_col])

    return docs.mapInArrow(update, StructType([*docs.schema.fields]).add(encoded_col, "long"))
