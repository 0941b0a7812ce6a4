"""Benchmark decontamination: find and remove benchmark passages in documents.

Every run of 13 words of a benchmark item (or a whole shorter item) is a window.
Hashes of the windows are broadcast, each task slides over its documents' words,
and every hash hit is verified on the words themselves. The benchmark is sent in
blocks of bounded size, so a large benchmark means more passes and not more
memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sessionflow.llm.columns import free_name, quoted, text_function
from sessionflow.llm.words import byte_table, run_hashes, word_hashes

WINDOW = 13
#: UTF-8 bytes of benchmark text sent to the executors at once.
BLOCK_BYTES = 8_000_000
#: All of ASCII but digits and letters separates words; other characters belong to words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
TABLE = byte_table(SEPARATORS, fold_case=True)
_SPACES = bytes(32 if b in SEPARATORS else b for b in range(256))
SLOTS = np.uint64((1 << 20) - 1)


def _words(data: bytes) -> bytes:
    """The words of a piece of text in lower case, one space between them."""
    return b" ".join(data.translate(_SPACES).lower().split())


class Windows:
    """The windows of a block of benchmark items, ready for look-ups."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.window = window
        found: dict[int, dict[int, dict[bytes, set[str]]]] = {}
        for item, text in items:
            data = text.encode("utf-8", "surrogatepass")
            words, starts, ends = word_hashes(data, TABLE)
            size = min(window, len(words))
            for length, hashes in run_hashes(words, size):
                if length == size:
                    for i, key in enumerate(hashes.tolist()):
                        run = _words(data[starts[i]:ends[i + size - 1]])
                        found.setdefault(size, {}).setdefault(key, {}).setdefault(run, set()).add(item)
        self.found = found
        self.filters = {}
        for size, table in found.items():
            taken = np.zeros(int(SLOTS) + 1, bool)
            taken[(np.fromiter(table, np.uint64, len(table)) >> np.uint64(40)) & SLOTS] = True
            self.filters[size] = taken

    def scan(self, text: str) -> tuple[int, list[list[int]], list[str]]:
        """Words of the text, the hit stretches as [first word, end word, first byte, end byte], the items."""
        data = text.encode("utf-8", "surrogatepass")
        words, starts, ends = word_hashes(data, TABLE)
        hits, items = [], set()
        for size, hashes in run_hashes(words, max(self.found, default=0)):
            if size not in self.found:
                continue
            table = self.found[size]
            for i in np.flatnonzero(self.filters[size][(hashes >> np.uint64(40)) & SLOTS]).tolist():
                runs = table.get(int(hashes[i]))
                if runs and (named := runs.get(_words(data[starts[i]:ends[i + size - 1]]))):
                    hits.append((i, i + size))
                    items |= named
        return len(words), [[a, b, int(starts[a]), int(ends[b - 1])] for a, b in merged(hits)], sorted(items)


def merged(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching stretches joined, in ascending order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(stretches):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def _scanner(block):
    def convert(texts: list[str | None]) -> pa.Array:
        rows = [dict(zip(("words", "hits", "items"), block.value.scan(text or ""))) for text in texts]
        return pa.array(rows, pa.struct([("words", pa.int64()), ("hits", pa.list_(pa.list_(pa.int64()))),
                                         ("items", pa.list_(pa.string()))]))

    return text_function(convert, "struct<words bigint, hits array<array<bigint>>, items array<string>>")


def _merge(found: list[list[Row]]) -> pa.Array:
    """One list of hits and items from those of several benchmark blocks."""
    rows = []
    for blocks in found:
        ends = {(a, b): (x, y) for block in blocks for a, b, x, y in block["hits"]}
        bytes_of = {a: x for (a, _), (x, _) in ends.items()}, {b: y for (_, b), (_, y) in ends.items()}
        hits = [[a, b, bytes_of[0][a], bytes_of[1][b]] for a, b in merged(list(ends))]
        rows.append({"words": blocks[0]["words"], "hits": hits,
                     "items": sorted({item for block in blocks for item in block["items"]})})
    return pa.array(rows, pa.struct([("words", pa.int64()), ("hits", pa.list_(pa.list_(pa.int64()))),
                                     ("items", pa.list_(pa.string()))]))


def _blocks(benchmark: DataFrame, item: str, text: str, window: int, block_bytes: int) -> list:
    """The benchmark as broadcast windows, each of a bounded share of its items."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.coalesce(F.col(quoted(item)).cast("string"), F.lit("")).alias("item"),
                             F.col(quoted(text)).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    number = F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks))
    return [spark.sparkContext.broadcast(Windows([tuple(row) for row in items.where(number == k).toLocalIterator()],
                                                 window)) for k in range(n_blocks)]


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                   item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
                   into: str = "found") -> DataFrame:
    """Add a struct column ``into``: the words of each document, hit stretches and items.

    ``hits`` holds ``[first word, end word, first byte, end byte]`` per stretch
    of words that lie inside an occurrence of any window; ends are exclusive
    and bytes count in UTF-8. ``items`` are the sorted ids, as strings, of the
    items with an occurring window. Null and empty documents have no words and
    no hits. Null item texts are ignored, repeated items count once, an empty
    benchmark hits nothing. All other columns stay as they are; a column
    already called ``into`` is replaced.
    """
    blocks = _blocks(benchmark, item, item_text, window, block_bytes)
    scans = [_scanner(block)(F.col(quoted(text))) for block in blocks]
    if len(scans) == 1:
        return documents.withColumn(into, scans[0])
    return documents.withColumn(into, text_function(_merge, "struct<words bigint, hits array<array<bigint>>, "
                                                            "items array<string>>")(F.array(*scans)))


def hit_words(found: str = "found"):
    """How many words of a document lie inside hits."""
    return F.aggregate(F.col(found)["hits"], F.lit(0).cast("long"), lambda total, hit: total + hit[1] - hit[0])


def is_contaminated(found: str = "found", share: int = 20):
    """Whether at least one word in ``share`` lies inside a hit."""
    return (hit_words(found) > 0) & (hit_words(found) * share >= F.col(found)["words"])


def _without(texts: list[str | None], hits: list[list[list[int]]]) -> pa.Array:
    out = []
    for text, stretches in zip(texts, hits):
        if text is not None and stretches:
            data = text.encode("utf-8", "surrogatepass")
            edges = [0, *(edge for hit in stretches for edge in hit[2:]), len(data)]
            text = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode("utf-8", "surrogatepass")
        out.append(text)
    return pa.array(out, pa.string())


def decontaminate(documents: DataFrame, benchmark: DataFrame, remove: str = "documents", text: str = "text",
                  **options) -> DataFrame:
    """Remove what the benchmark contaminates, keeping the columns of ``documents``.

    ``remove="documents"`` drops documents of whose words at least one in twenty
    lies inside a benchmark window and leaves all others unchanged;
    ``remove="spans"`` keeps every document and cuts the hit stretches out of
    its text. ``options`` go to :func:`benchmark_hits`.
    """
    found = free_name(documents, "found")
    scanned = benchmark_hits(documents, benchmark, text=text, into=found, **options)
    if remove == "spans":
        cut = text_function(_without, "string")(F.col(quoted(text)), F.col(found)["hits"])
        return scanned.withColumn(text, cut).drop(found)
    if remove != "documents":
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    return scanned.where(~is_contaminated(found)).drop(found)


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, how many are hit, the items found and whether it is contaminated."""
    found = benchmark_hits(documents.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id", F.col("found.words").alias("n_words"), hit_words().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
