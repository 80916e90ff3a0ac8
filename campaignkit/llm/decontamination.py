"""Benchmark passages inside training documents, found with a generalised suffix automaton.

All test items go into one automaton over words. A document is streamed through it once: after
every word the automaton knows the longest run of words that ends there and also stands in
some item. Runs of a full window or more mark their words; items shorter than a window count
when they occur whole. Stretches without a long enough run of known words are skipped.

Of a test set too large for one automaton, items without any window in a document are put aside
first: documents look their windows up in a bitmap of all item windows, and what they find there
is joined with the items.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignkit.llm.frames import read, saved, utf8, with_results, with_text

WINDOW = 13
# A document is contaminated when at least one word in so many stands in a test item.
COVERAGE = 20
# Words of test items held by one automaton. If more items than that occur in documents, they are
# applied part by part.
PART_WORDS = 500_000
# Bits of the bitmap of item windows (64 MB), and how many of them each window sets.
BITMAP_BITS = 2**29
BITS_EACH = 3

# Lower case for A-Z, and white space for every ASCII character that is no letter or digit.
_NORMAL = bytes(ord(chr(c).lower()) if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters, digits and any non-ASCII characters."""
    return text.translate(_NORMAL).split()


class ItemAutomaton:
    """Generalised suffix automaton of test items, given as ``(item id, words)``."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.words = {w for _, words in items for w in words}
        self.shortest = min((min(len(words), window) for _, words in items), default=0)
        # Items by the state that holds one of their full windows, or a short item whole.
        self.windows: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for name, words in items:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                if i >= window:
                    state = self._holding(state, window)
                    self.windows.setdefault(state, set()).add(name)
            if len(words) < window:
                self.short.setdefault(self._holding(state, len(words)), []).append((len(words), name))

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._add({}, 0, self.length[last] + 1)
        p = last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            known = self.next[p][word]
            self.link[new] = known if self.length[known] == self.length[p] + 1 else self._split(p, word, known)
        return new

    def _add(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, p: int, word: bytes, known: int) -> int:
        copy = self._add(dict(self.next[known]), self.link[known], self.length[p] + 1)
        self.link[known] = copy
        while p >= 0 and self.next[p].get(word) == known:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def _holding(self, state: int, length: int) -> int:
        """The state on the suffix chain that holds the suffix of ``length`` words."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges of a document that stand in items, merged and in order, and those items."""
        spans: list[tuple[int, int]] = []
        names: set[str] = set()
        if not self.shortest or len(words) < self.shortest:
            return spans, names
        known = bytes(map(self.words.__contains__, words))
        for stretch in re.finditer(rb"\x01{%d,}" % self.shortest, known):
            state = matched = 0
            for i in range(stretch.start(), stretch.end()):
                word = words[i]
                while state and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if word in self.next[state]:
                    state = self.next[state][word]
                    matched += 1
                hit = 0
                if matched >= self.window:
                    hit = matched
                    names |= self.windows[self._holding(state, self.window)]
                if self.short:
                    at = state
                    while at > 0:
                        for length, name in self.short.get(at, ()):
                            if length <= matched:
                                hit = max(hit, length)
                                names.add(name)
                        at = self.link[at]
                if hit:
                    start = i + 1 - hit
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i + 1))
        return spans, names


def window_hashes(words: list[bytes], lengths: set[int]) -> np.ndarray:
    """Distinct hashes of all runs of words with one of ``lengths``.

    Runs with equal hashes may differ, which costs a needless comparison and loses none.
    """
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    rolled = np.zeros(len(words), np.uint64)
    found = [np.zeros(0, np.uint64)]
    for n in range(1, min(max(lengths, default=0), len(words)) + 1):
        rolled = rolled[: len(words) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :]
        if n in lengths:
            mixed = (rolled ^ (rolled >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            found.append(mixed ^ (mixed >> np.uint64(32)))
    return np.unique(np.concatenate(found)).view(np.int64)


def _hashed(rows: DataFrame, keep: list[str], hashes) -> DataFrame:
    """Columns ``keep`` and one row per window hash that ``hashes`` finds in the words of a text."""

    def start():
        return lambda batch: {"windows": [hashes(words_of(text)) for text in utf8(batch, "text")]}

    return with_results(rows, "windows array<bigint>", start, keep).select(*keep, F.explode("windows").alias("h"))


def _occurring(items: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """The items, told apart by ``row``, that have a window in some document, and perhaps a few others.

    A window's n-th bit is its hash plus n times the upper half of it, within the bitmap.
    """
    windows = saved(_hashed(items.select("row", "text"), ["row"], lambda words: window_hashes(words, {min(len(words), window)})))
    h = F.col("h")
    high = F.shiftrightunsigned(h, 32)
    within = F.lit(BITMAP_BITS - 1)
    bits = F.array(*[(h.bitwiseAND(within) + n * high.bitwiseAND(within)) % BITMAP_BITS + 1 for n in range(BITS_EACH)])
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    bit = F.col("bit")
    filled = windows.select(F.explode(bits).alias("bit")).groupBy(F.bitmap_bucket_number(bit).alias("part"))
    for r in filled.agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toLocalIterator():
        bitmap[(r.part - 1) * len(r.bits) : r.part * len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    # Items without a full window are looked for whole, so documents need runs of every length.
    lengths = set(range(1, window + 1))

    def known(words: list[bytes]) -> np.ndarray:
        hashes = window_hashes(words, lengths)
        high = (hashes.view(np.uint64) >> np.uint64(32)).view(np.int64)
        for n in range(BITS_EACH):
            at = ((hashes & (BITMAP_BITS - 1)) + n * (high & (BITMAP_BITS - 1))) % BITMAP_BITS
            hit = (shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            hashes, high = hashes[hit], high[hit]
        return hashes

    found = _hashed(docs.select("text"), [], known).distinct()
    return items.join(windows.join(found, "h", "left_semi").select("row").distinct(), "row", "left_semi")


def _parts(items: DataFrame, docs: DataFrame, window: int, part_words: int) -> Iterator[list[tuple[str, bytes]]]:
    """Test items in parts of bounded size, each fetched by itself."""
    sized = saved(
        items.where("text is not null").select(
            F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
            F.col("text").cast("binary").alias("text"),
            # At most every other byte begins a word.
            ((F.octet_length("text") + 1) / 2).cast("long").alias("words"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    total = sized.agg(F.sum("words")).first()[0] or 0
    if total > part_words:
        sized = saved(_occurring(sized, docs, window))
        total = sized.agg(F.sum("words")).first()[0] or 0
    if total <= part_words:
        yield [(r.item_id, bytes(r.text)) for r in sized.collect()]
        return
    # Items are dealt to buckets of about equal size, and buckets are numbered within it.
    buckets = -(-2 * total // part_words)
    order = Window.partitionBy("bucket").orderBy("item_id", "text")
    dealt = saved(
        sized.withColumn("bucket", F.pmod(F.xxhash64("item_id", "text"), F.lit(buckets)))
        .withColumn("part", F.floor((F.sum("words").over(order) - F.col("words")) / part_words))
    )
    for r in dealt.select("bucket", "part").distinct().orderBy("bucket", "part").collect():
        found = dealt.where((F.col("bucket") == r.bucket) & (F.col("part") == r.part)).collect()
        yield [(x.item_id, bytes(x.text)) for x in found]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], b))
        else:
            out.append((a, b))
    return out


def without_words(text: bytes, spans: list[tuple[int, int]]) -> str:
    """The text without the given word ranges; what stands between other words is kept."""
    at = [m.span() for m in _WORD.finditer(text)]
    cuts = [(at[a][0], at[b - 1][1]) for a, b in spans]
    kept = zip([0, *[b for _, b in cuts]], [*[a for a, _ in cuts], len(text)], strict=True)
    return b"".join(text[a:b] for a, b in kept).decode()


RESULT = "n_words long, n_hit long, spans array<struct<start: int, end: int>>, matched_items array<string>, rest string"


def match_items(
    docs: DataFrame, items: DataFrame, keep: list[str], window: int = WINDOW, part_words: int = PART_WORDS
) -> DataFrame:
    """Columns ``keep`` with what of every text stands in a test item.

    ``items`` has columns ``item_id, text``. A window is ``window`` consecutive words of an
    item, or a shorter item whole; a word of a document inside any occurrence of one is hit.
    New columns: ``n_words``, ``n_hit``, the hit word ranges ``spans`` (end exclusive), the
    ids ``matched_items``, and ``rest``, the text without the hit words, null when there are
    none. Null texts have no words, items without words match nothing, and items sharing an
    id count as one item. ``keep`` must not hold any of the new names.
    """
    source, carried = docs, list(dict.fromkeys([*keep, "text"]))
    for n, part in enumerate(_parts(items, docs, window, part_words)):
        shared = docs.sparkSession.sparkContext.broadcast(part)

        def start(shared=shared, first=n == 0):
            automaton = ItemAutomaton([(name, words_of(text)) for name, text in shared.value], window)

            def compute(batch: pa.RecordBatch) -> dict[str, list]:
                rows = []
                for i, text in enumerate(utf8(batch, "text")):
                    words = words_of(text)
                    spans, names = automaton.matches(words)
                    if not first:  # add what earlier parts of the test set have found
                        spans = _merged(spans + [(s["start"], s["end"]) for s in batch.column("spans")[i].as_py()])
                        names |= set(batch.column("matched_items")[i].as_py())
                    rest = without_words(text, spans) if spans else None
                    ranges = [{"start": a, "end": b} for a, b in spans]
                    rows.append((len(words), sum(b - a for a, b in spans), ranges, sorted(names), rest))
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                return dict(zip(("n_words", "n_hit", "spans", "matched_items", "rest"), map(list, columns), strict=True))

            return compute

        source = with_results(source if n == 0 else saved(source), RESULT, start, carried)
    return source.select(*keep, "n_words", "n_hit", "spans", "matched_items", "rest")


def is_contaminated() -> F.Column:
    """Whether test items cover at least one word in :data:`COVERAGE` of a matched document."""
    return (F.col("n_hit") > 0) & (COVERAGE * F.col("n_hit") >= F.col("n_words"))


def without_test_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents, and without the test passages of the others.

    Documents that test items cover up to the coverage limit are dropped; in the rest, every
    passage of a full window is cut out. Documents without such a passage are unchanged, and
    all columns are kept.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text")
    found = match_items(packed, items, ["document"]).where(~is_contaminated())
    return with_text(found, "document", F.coalesce("rest", "document.text"))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which.

    ``items_sha256`` is the digest of the matched item ids, sorted as strings and joined by
    commas; ``contaminated`` applies the coverage limit.
    """
    found = match_items(read(spark, root, "documents"), read(spark, root, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("matched_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("matched_items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "spans",
    )
