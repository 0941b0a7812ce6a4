"""Token counts of documents without a shuffle of pre-tokens.

A text's byte-level BPE tokens are the sum over its pre-tokens. Two tiers of
look-ups serve them inside each task: a broadcast table with the lengths of
frequent pre-tokens, and a bounded cache per worker for the others, filled by
the tokenizer itself. The tokenizer's own vocabulary lists the frequent ones:
its entries were merged because they were frequent.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.columns import quoted, struct_array, text_function
from sessionflow.llm.recent import Recent

#: Rare pre-tokens that a worker remembers.
CACHED = 150_000
LATIN_END = 0x250
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_SPACE = r"\t-\r \x85\xa0  -     　"


def _category(kind: str) -> str:
    """The Latin characters of one Unicode category, for a character class."""
    return "".join(re.escape(chr(c)) for c in range(LATIN_END) if unicodedata.category(chr(c))[0] == kind)


def _splitter(letter: str, number: str, engine):
    """The byte-level split pattern; ``letter`` and ``number`` are the insides of character classes."""
    return engine.compile(f"{_CONTRACTIONS}| ?[{letter}]+| ?[{number}]+| ?[^{_SPACE}{letter}{number}]+"
                          f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


@lru_cache(maxsize=1)
def _patterns():
    """The splitter for texts in Latin script, which is faster, that for all others, and what tells them apart."""
    import regex

    return (_splitter(_category("L"), _category("N"), re).findall,
            _splitter(r"\p{L}", r"\p{N}", regex).findall,
            re.compile(f"[^\\x00-{chr(LATIN_END - 1)}\\u2000-\\u206f]").search)


def _vocabulary_text(piece: str) -> str | None:
    """The text of a byte-level vocabulary entry, or None if it is not whole characters."""
    try:
        return bytes(map(_byte_of().__getitem__, piece)).decode("utf-8")
    except (KeyError, UnicodeDecodeError):
        return None


@lru_cache(maxsize=1)
def _byte_of() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _tokenizer(model: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def frequent_lengths(model: str) -> dict[str, int]:
    """Token counts of the vocabulary's entries that are whole pre-tokens."""
    tokenizer, split = _tokenizer(model), _patterns()[1]
    texts = [text for piece in tokenizer.get_vocab() if (text := _vocabulary_text(piece)) and split(text) == [text]]
    return dict(zip(texts, map(len, tokenizer.encode_batch(texts, add_special_tokens=False))))


class TokenLengths:
    """Counts the tokens of texts in one worker process."""

    def __init__(self, model: str, frequent: dict[str, int], cached: int = CACHED):
        self.tokenizer, self.frequent = _tokenizer(model), frequent
        self.merge, self.shown = self.tokenizer.model.tokenize, {b: c for c, b in _byte_of().items()}
        self.rare = Recent(self._length, cached)
        special = [re.escape(token["content"]) for token in json.loads(model)["added_tokens"]]
        self.special = re.compile("|".join(special)).search if special else lambda text: None

    def _length(self, piece: str) -> int:
        """Tokens of one pre-token, which the model takes with its bytes written as characters."""
        return len(self.merge(piece.encode().decode("latin-1").translate(self.shown)))

    def count(self, text: str) -> int:
        """Tokens of ``text``; texts that hold special strings go through the tokenizer whole."""
        if self.special(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        latin, other, beyond_latin = _patterns()
        pieces = (other if beyond_latin(text) else latin)(text)
        frequent, rare = self.frequent.get, self.rare
        return sum([frequent(piece) or rare[piece] for piece in pieces])


_counters: dict[int, TokenLengths] = {}


def _counter(shared) -> TokenLengths:
    """The worker's counter for a broadcast model; tasks of one worker share its cache."""
    model, frequent = shared.value
    if hash(model) not in _counters:
        _counters.clear()
        _counters[hash(model)] = TokenLengths(model, frequent)
    return _counters[hash(model)]


def token_counts(documents: DataFrame, tokenizer_path: str, limit: int = 512, text: str = "text",
                 id: str = "doc_id") -> DataFrame:
    """Per document: its id, UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    ``tokenizer_path`` names a byte-level BPE tokenizer in the JSON format of
    the ``tokenizers`` library, whose counts these equal; no begin, end or
    other special tokens are added. Null texts count as empty and have 0
    tokens. Repeated rows give repeated rows; other columns are left out.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    shared = documents.sparkSession.sparkContext.broadcast((model, frequent_lengths(model)))

    def convert(texts: list[str]) -> pa.Array:
        count = _counter(shared).count
        return struct_array(n_bytes=pa.array([len(text.encode()) for text in texts], pa.int64()),
                            n_tokens=pa.array(map(count, texts), pa.int64(), size=len(texts)))

    counted = text_function(convert, "struct<n_bytes bigint, n_tokens bigint>")
    return (documents.select(F.col(quoted(id)), counted(F.coalesce(F.col(quoted(text)), F.lit(""))).alias("n"))
            .select(F.col(quoted(id)), "n.n_bytes", "n.n_tokens", (F.col("n.n_tokens") > limit).alias("over_limit")))
