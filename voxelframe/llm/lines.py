"""Remove repeated lines across documents, near copies included.

Lines are normalised and fingerprinted with SimHash over their distinct words. Distinct lines
whose fingerprints agree on two of three blocks meet (at most one bit of 63 may differ, so at
least two blocks are equal). An edit of a few words moves more bits than that, so long lines also
meet at pieces: the groups of four words with the smallest hashes, most of which an edit leaves alone.

Short lines have few groups of words, and an edit spoils most of them. They meet at their rarest
groups instead: two lines that are close enough share one of these for certain, and hardly any
others do. So do the long lines of a piece that too many have to compare them all there.

Lines that meet are compared with their neighbours first, in one pass; then all lines that are still
apart are compared with each other. Pairs are verified by edit similarity (the share of words that
stay when one line is edited into the other), and one occurrence stays of every group of linked
lines. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxelframe.functions.graph import component_roots
from voxelframe.session import scratch, small, written

#: First bit and width of each fingerprint block.
BLOCKS = ((0, 21), (21, 21), (42, 21))
MAX_BITS = 1
#: Pieces of each long line, and the words in a piece.
PIECES = 8
PIECE_WORDS = 4
#: Lines of more words than this are long.
LONG = 24
#: Words in the groups of which lines share a rare one.
RARE_WORDS = 3
#: Lines that share pieces are compared up to this many differing bits: one word in five
#: edited moves 13 on average, unrelated lines differ in half of all 63.
PIECE_BITS = 22
#: Distinct words of a line, those with the smallest hashes, that make its fingerprint.
FEATURES = 24
#: Lines at one piece up to which all are compared with each other there.
FEW_LINES = 16


def normalised(text: Column) -> Column:
    """Lower case, without ASCII digits and punctuation; line ends stay."""
    return F.regexp_replace(F.lower(text), r"[!-@\[-`{-~]+", "")


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, line_no, line): the normalised lines of every text."""
    parts = F.posexplode(F.split(normalised(F.col(text_col)), "\n")).alias("line_no", "line")
    return docs.select(F.col(id_col).alias("doc_id"), parts).withColumn("line", F.trim("line"))


def with_fingerprint(rows: DataFrame, hashes: str, name: str, most: int = FEATURES) -> DataFrame:
    """``rows`` with a 63-bit SimHash: the bits that are set in over half of up to ``most`` hashes.

    All bits are counted side by side. Each column of a digit holds that binary digit of all 63
    counts; three columns add up to one of the same digit and one of the next. The sum starts so
    high that its top digit tells a majority. A null array has a null fingerprint."""
    top = most.bit_length()
    start = F.lit((1 << top) - 1) - F.floor(F.size(hashes) / 2)
    digits = {i: [F.when(F.shiftright(start, i) % 2 == 1, F.lit(-1)).otherwise(F.lit(0)).cast("long")] for i in range(top)}
    digits[0] += [F.coalesce(F.get(hashes, F.lit(i)), F.lit(0).cast("long")) for i in range(most)]
    kept, step = rows.columns, 0
    while True:
        # Each step is a projection of its own, so that no sum is written out twice.
        names = {i: [f"_{step}_{i}_{n}" for n in range(len(columns))] for i, columns in digits.items()}
        rows = rows.select(*kept, *[c.alias(n) for i in digits for c, n in zip(digits[i], names[i])])
        if max(map(len, names.values())) == 1:
            majority = F.col(names[top][0]).bitwiseAND((1 << 63) - 1)
            return rows.select(*kept, F.when(F.col(hashes).isNotNull(), majority).alias(name))
        digits, step = {}, step + 1
        for i, columns in names.items():
            size = 3 if len(columns) > 2 else 2
            while len(columns) >= size:
                (a, b, *c), columns = map(F.col, columns[:size]), columns[size:]
                either, both = a.bitwiseXOR(b), a.bitwiseAND(b)
                digits.setdefault(i, []).append(either.bitwiseXOR(c[0]) if c else either)
                if i < top:
                    digits.setdefault(i + 1, []).append(both.bitwiseOR(either.bitwiseAND(c[0])) if c else both)
            digits.setdefault(i, []).extend(map(F.col, columns))


def _groups(words: Column, size: int) -> Column:
    """The distinct hashes of groups of so many words that follow each other, as keys below zero."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0)))
    groups = F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + n) for n in range(1, size)]).bitwiseOR(F.lit(-1 << 63)))
    return F.array_distinct(groups)


def _occurrences(docs: DataFrame, id_col: str, text_col: str, min_words: int, similarity: float) -> DataFrame:
    """(doc_id, line_no, a, b, sim, pieces, signs) of each line that is not empty: its key and
    fingerprint, the pieces of a long line and the ``word_signs`` of a short one. Lines of too few
    words have a key only."""
    words = F.split("line", " ")
    hashes = F.when(F.size(words) >= min_words, F.transform(words, lambda word: F.xxhash64(word)))
    lines = _lines(docs, id_col, text_col).filter("line != ''")
    keys = ["doc_id", "line_no", "a", "b"]
    lines = lines.select("doc_id", "line_no", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"), hashes.alias("hashes"))
    hashes = F.col("hashes")
    pieces = F.when(F.size(hashes) > LONG, F.slice(F.sort_array(_groups(hashes, PIECE_WORDS)), 1, PIECES))
    # A short line may be close to one that is longer by the words an edit can add.
    signs = F.when(F.size(hashes).between(min_words, int(LONG / max(similarity, 0.01))), _signs(hashes))
    features = F.slice(F.sort_array(F.array_distinct(hashes)), 1, FEATURES)
    lines = lines.select(*keys, features.alias("features"), pieces.alias("pieces"), signs.alias("signs"))
    return with_fingerprint(lines, "features", "sim").select(*keys, "sim", "pieces", "signs")


def word_signs(line: Column) -> Column:
    """The line with one character for each word, so that edits of words can be counted as
    edits of characters. Two words share one of the 51,200 characters by chance only."""
    return _signs(F.transform(F.split(line, " "), lambda word: F.xxhash64(word)))


def _signs(hashes: Column) -> Column:
    signs = F.transform(hashes, lambda h: F.lpad(F.hex(F.pmod(h, F.lit(51200)) + 4096), 4, "0"))
    return F.decode(F.unhex(F.array_join(signs, "")), "UTF-16BE")


def _most_bits(key: str) -> Column:
    """How many bits may differ between lines that meet at ``key``."""
    return F.when(F.col(key) < 0, PIECE_BITS).otherwise(MAX_BITS)


def _shared(met: DataFrame) -> DataFrame:
    """The rows (key, id, sim) whose key others have too.

    Lines that meet one other by chance only are left out at once: two lines' combined
    fingerprints are the bits in which they differ."""
    all_of_key = Window.partitionBy("key")
    met = met.withColumn("n", F.count("*").over(all_of_key)).withColumn("differ", F.bit_xor("sim").over(all_of_key))
    return met.filter((F.col("n") > 2) | ((F.col("n") == 2) & (F.bit_count("differ") <= _most_bits("key")))).drop("n", "differ")


def _meeting(lines: DataFrame) -> DataFrame:
    """(key, id, sim) of distinct lines that share two fingerprint blocks, or a piece (keys
    below zero), with another."""
    keys = []
    for number, pair in enumerate(combinations(BLOCKS, 2)):
        key = F.lit(number)
        for start, width in pair:
            block = F.shiftrightunsigned("sim", start).bitwiseAND((1 << width) - 1)
            key = F.shiftleft(key.cast("long"), width).bitwiseOR(block)
        keys.append(key)
    return _shared(lines.select(F.explode(F.concat(F.array(*keys), "pieces")).alias("key"), "id", "sim"))


def _allowed(words: Column | int, similarity: float) -> Column:
    """How many words may differ between two lines, the longer of which has so many."""
    return F.floor(F.lit(words) * (1 - similarity) + 1e-9).cast("int")


def _group_sizes(similarity: float) -> list[tuple[int, int | None]]:
    """Sizes of word groups, and up to how many words lines need them, such that any two close lines
    share a group: an edit of one word spoils as many groups as a group has words."""
    if RARE_WORDS * (1 - similarity) > 0.8:
        return [(1, None)]
    apart = [n for n in range(1, 100) if n - RARE_WORDS + 1 <= RARE_WORDS * math.floor(n * (1 - similarity) + 1e-9)]
    return [(RARE_WORDS, None), (1, max(apart, default=0))]


def _rare_groups(lines: DataFrame, similarity: float) -> DataFrame:
    """(key, id) of lines (id, signs) at their rarest word groups, as far as others have these too.

    With all groups in one order, the first group that two lines share comes after those only that
    one of them has. Edits allow for a certain number of these, so that many groups and one more are
    enough of each line. Rare groups come first, since few lines meet there."""
    found = []
    for size, longest in _group_sizes(similarity):
        some = lines if longest is None else lines.filter(F.length("signs") <= longest)
        # The words are a column of their own, so that a line is split once and not for every group.
        some = some.select("id", F.length("signs").alias("n"), F.split("signs", "").alias("words"))
        some = some.select("id", "n", _groups(F.col("words"), size).alias("groups"))
        # The other line may be longer by some words, which spoil one group less each.
        longer = range(math.ceil(size / (1 - size * (1 - similarity))) + 1) if size * (1 - similarity) < 1 else range(1)
        enough = F.greatest(F.lit(0), *[_allowed(F.col("n") + more, similarity) * size - more for more in longer]) + 1
        rows = some.select("id", (enough - F.size("groups")).alias("spare"), F.explode("groups").alias("key"))
        rows = rows.withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("n > 1")
        rows = rows.groupBy("id").agg(F.first("spare").alias("spare"), F.sort_array(F.collect_list(F.struct("n", "key"))).alias("shared"))
        # Groups that no other line has come first of all; they are gone, but count.
        first = F.slice("shared", F.lit(1), F.greatest(F.lit(0), F.col("spare") + F.size("shared")))
        found.append(rows.select(F.explode(first["key"]).alias("key"), "id").withColumn("key", F.xxhash64(F.lit(size), "key")))
    return found[0] if len(found) == 1 else found[0].unionByName(found[1])


def _neighbours(met: DataFrame) -> DataFrame:
    """Pairs (x, y) of every line with its key's first one and the one before it in order."""
    order = Window.partitionBy("rare", "key").orderBy("sim", "id")
    line = F.struct("id", "sim")
    chained = met.withColumn("before", F.lag(line).over(order)).withColumn("first", F.first(line).over(order))
    chained = chained.select("rare", "key", "id", "sim", F.explode(F.array("before", "first")).alias("o"))
    chained = chained.filter(F.col("rare") | (F.bit_count(F.col("sim").bitwiseXOR(F.col("o.sim"))) <= _most_bits("key")))
    return chained.select(F.least("id", "o.id").alias("x"), F.greatest("id", "o.id").alias("y")).filter("x < y")


def _apart(met: DataFrame, roots: DataFrame) -> DataFrame:
    """``met`` with each line's ``root`` and the number of ``lines`` at its key, without the keys
    whose lines are all linked."""
    rooted = met.join(small(roots), "id", "left").withColumn("root", F.coalesce("root", "id"))
    key = Window.partitionBy("rare", "key")
    rooted = rooted.withColumns({"lines": F.count("*").over(key), "least": F.min("root").over(key), "most": F.max("root").over(key)})
    return rooted.filter("least < most").drop("least", "most")


def _all_pairs(apart: DataFrame) -> DataFrame:
    """Pairs (x, y) of all lines that share a key and are not linked."""
    own, other = apart.alias("own"), apart.alias("other")
    close = F.col("own.rare") | (F.bit_count(F.col("own.sim").bitwiseXOR(F.col("other.sim"))) <= _most_bits("own.key"))
    same = (F.col("own.rare") == F.col("other.rare")) & (F.col("own.key") == F.col("other.key"))
    pairs = own.join(other, same & (F.col("own.root") < F.col("other.root")) & close)
    return pairs.select(F.least("own.id", "other.id").alias("x"), F.greatest("own.id", "other.id").alias("y"))


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (x, y) of lines that differ in a small enough share of words."""
    texts = small(texts)
    both = pairs.join(texts.select(F.col("id").alias("x"), F.col("signs").alias("s")), "x")
    both = both.join(texts.select(F.col("id").alias("y"), F.col("signs").alias("t")), "y")
    longest = F.greatest(F.length("s"), F.length("t"))
    allowed = _allowed(longest, similarity)
    close = F.abs(F.length("s") - F.length("t")) <= allowed
    # With a bound the distance is searched in a band only, and -1 beyond it.
    return both.filter(close).filter(F.call_function("levenshtein", F.col("s"), F.col("t"), allowed) >= 0).select("x", "y")


def _near_lines(docs: DataFrame, lines: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    """(id, root) of distinct lines that are linked to others."""
    with scratch(docs.sparkSession):
        return written(_linked_lines(docs, lines, id_col, text_col, similarity), "line-roots", keep=True)


def _linked_lines(docs: DataFrame, lines: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    short = lines.filter("signs is not null").select("id", "signs")
    rare = written(_at_rare_groups(short, similarity), "rare-groups")
    long = written(_meeting(lines.filter("pieces is not null")).withColumn("rare", F.lit(False)), "meeting-lines")
    met = long.unionByName(rare)

    # Texts of the long lines that have met others, read from one occurrence each.
    wanted = lines.filter("signs is null").join(long.select("id").distinct(), "id", "left_semi")
    wanted = written(wanted.select("id", "doc_id", "line_no"), "wanted-lines")
    some = docs.join(small(wanted.select(F.col("doc_id").alias(id_col)).distinct()), id_col, "left_semi")
    found = _lines(some, id_col, text_col).join(small(wanted), ["doc_id", "line_no"]).select("id", word_signs(F.col("line")).alias("signs"))
    found = found.dropDuplicates(["id"]).unionByName(short.join(met.select("id").distinct(), "id", "left_semi"))
    texts = written(found, "line-texts")

    # First every line against its neighbours: one pass, which links most copies.
    links = written(_verified(_neighbours(met).distinct(), texts, similarity), "line-links")
    roots = component_roots(links, "x", "y")

    # Then all lines that are still apart; those of a crowded piece meet at their rarest groups.
    apart = written(_apart(met, roots), "lines-apart")
    crowded = ~F.col("rare") & (F.col("lines") > FEW_LINES)
    rest = texts.join(apart.filter(crowded).select("id").distinct(), "id", "left_semi")
    rest = _apart(written(_at_rare_groups(rest, similarity), "rare-groups"), roots)
    pairs = _all_pairs(apart.filter(~crowded)).unionByName(_all_pairs(written(rest, "lines-apart"))).distinct()
    more = written(_verified(pairs, texts, similarity), "line-links")
    return roots if more.isEmpty() else component_roots(links.unionByName(more), "x", "y")


def _at_rare_groups(lines: DataFrame, similarity: float) -> DataFrame:
    return _rare_groups(lines, similarity).select("key", "id", F.lit(0).cast("long").alias("sim"), F.lit(True).alias("rare"))


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """(doc_id, lines): the numbers, from 0, of the lines to drop from each document.

    Lines are compared after normalising. Equal lines form a group, and so do near copies of
    at least ``min_words`` words; ``similarity`` is the least share of words that an edit of one
    into the other leaves as they are. Of each group the occurrence with the smallest id and line
    number stays. Lines of ASCII digits and punctuation only stay. Rows with a null id keep their lines.
    """
    rows = docs.filter(F.col(id_col).isNotNull())
    seen = written(_occurrences(rows, id_col, text_col, min_words, similarity), "lines")
    place = F.struct("doc_id", "line_no")
    lines = seen.groupBy("a", "b").agg(F.min(F.struct("doc_id", "line_no", "sim", "pieces", "signs")).alias("first"))
    lines = written(lines.select(F.col("a").alias("id"), "b", "first.*"), "distinct-lines")
    roots = _near_lines(rows, lines.filter("sim is not null"), id_col, text_col, similarity)
    groups = lines.join(small(roots), "id", "left").withColumn("root", F.coalesce("root", "id"))
    first = groups.groupBy("root").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    near = groups.join(first.filter("n > 1"), "root").select(F.col("id").alias("a"), "b", F.col("first").alias("kept"))
    first = lines.select(F.col("id").alias("a"), "b", F.struct("doc_id", "line_no").alias("first"))
    first = first.join(small(written(near, "near-lines")), ["a", "b"], "left").select("a", "b", F.coalesce("kept", "first").alias("first"))
    later = seen.join(first, ["a", "b"]).filter(place != F.col("first"))
    return later.groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("lines"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with each text freed of the lines that ``repeated_lines`` lists.

    Every row stays, with an empty text where all its lines are repeats; null texts stay
    null. ``options`` go to ``repeated_lines``.
    """
    with scratch(docs.sparkSession):
        drop = written(repeated_lines(docs, id_col, text_col, **options), "repeated-lines", keep=True)
    # Columns of ``docs`` stay within one, so no name of theirs can clash.
    joined = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("doc_id")).join(small(drop), "doc_id", "left")
    text = F.col("doc")[text_col]
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[(text if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])
