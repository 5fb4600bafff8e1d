"""Exact token counts at every prefix of a text, for byte-level BPE vocabularies.

A token never spans the border between a word and the white space after it, so a text is
the sequence of its spaced words (white space and the word that follows). For each
distinct spaced word, dynamic programming finds the token count of every prefix: the last
token of a prefix is the one vocabulary entry that the tokenizer leaves unmerged after the
prefix before it. Adding these up gives the count at every prefix of the text, which
answers how many tokens a cut text has, or where to cut for a token budget, without
encoding again.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickstar.llm.common import slices
from clickstar.llm.words import joined_per_text, spaced_words
from clickstar.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
#: Distinct spaced words, and pairs of tokens, that a worker keeps.
REMEMBERED, REMEMBERED_PAIRS = 2_000_000, 500_000

#: How byte-level BPE splits text before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class PrefixCounts(dict):
    """Maps a spaced word to its change of the token count at each code point, as int32 bytes."""

    def __init__(self, path: str) -> None:
        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self.model = tokenizer.model
        self.letters = byte_letters()
        special = {t.content: t.special for t in tokenizer.get_added_tokens_decoder().values()}
        self.vocabulary = set(tokenizer.get_vocab(with_added_tokens=False)) - set(special)
        self.longest = max(map(len, self.vocabulary))
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.neighbours: dict[tuple[str, str], bool] = {}
        #: The last piece, with the count and the last token of each of its prefixes.
        self.before: tuple[str, list[int], list[str]] = ("", [0], [""])

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the tokenizer keeps these two tokens when they follow each other."""
        if len(self.neighbours) > REMEMBERED_PAIRS:
            self.neighbours.clear()
        tokens = [t.value for t in self.model.tokenize(left + right)]
        known = self.neighbours[left, right] = tokens == ([left, right] if left else [right])
        return known

    def _of_piece(self, piece: str) -> list[int]:
        """Tokens of each prefix of ``piece``, by code point, for a piece that is merged as one.

        Prefixes shared with the piece before are known already.
        """
        letters = self.letters
        coded = "".join([letters[b] for b in piece.encode()])
        size, vocabulary, longest, known = len(coded), self.vocabulary, self.longest, self.neighbours.get
        before, counts, last = self.before
        shared = 0
        for mine, other in zip(coded, before):
            if mine != other:
                break
            shared += 1
        counts, last = counts[: shared + 1], last[: shared + 1]
        self.before = coded, counts, last
        for end in range(shared + 1, size + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = coded[start:end]
                if token in vocabulary:
                    left = last[start]
                    apart = known((left, token))
                    if apart or apart is None and self._stay_apart(left, token):
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
        if size == len(piece):
            return counts[1:]
        ends = accumulate([len(c.encode()) for c in piece])
        return [counts[end] for end in ends]

    def _of_text(self, text: str) -> list[int]:
        """Tokens of each prefix of a spaced word without special tokens, by code point."""
        if text[1:].isalpha() and text[0] in " abcdefghijklmnopqrstuvwxyz":
            return self._of_piece(text)
        counts: list[int] = []
        done = 0
        for match in PIECE.finditer(text):
            piece = match[0]
            own = self._of_piece(piece)
            if len(piece) == 3 and piece in ("'re", "'ve", "'ll"):
                own[1] = 2  # cut before its last letter, it is an apostrophe and a letter
            counts += [done + n for n in own]
            done = counts[-1]
        blank = len(text) - len(text.lstrip())
        if 1 < blank < len(text):
            counts[blank - 1] = self._of_piece(text[:blank])[-1]  # cut after the white space, it is one piece
        return counts

    def __missing__(self, word: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        counts: list[int] = []
        start = 0
        # Until its last character a special token is ordinary text.
        for match in [*self.special.finditer(word), None]:
            end = match.start() if match else len(word)
            done = counts[-1] if counts else 0
            if match:
                part = self._of_text(word[start : match.end() - 1])
                whole = self._of_text(word[start:end])[-1] if end > start else 0
                counts += [done + n for n in part] + [done + whole + 1]
                start = match.end()
            else:
                counts += [done + n for n in self._of_text(word[start:end])]
        changes = self[word] = array("i", map(sub, counts, [0, *counts])).tobytes()
        return changes

    def of(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For each text, the number of tokens of its first 1, 2, … code points up to all."""
        words, firsts = spaced_words(texts)
        distinct = words.dictionary.to_pylist()
        for word in sorted(set(distinct).difference(self)):
            self[word]  # in sorted order, so that most of each word's prefixes are known
        changes, begins = joined_per_text(words, firsts, [self[word] for word in distinct])
        changes = np.frombuffer(changes, np.int32)
        for begin, end in zip(begins[:-1] // 4, begins[1:] // 4):
            yield np.cumsum(changes[begin:end])


@lru_cache(maxsize=2)
def prefix_counts(path: str) -> PrefixCounts:
    """The counter of a tokenizer file, kept by each Python worker."""
    return PrefixCounts(path)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT, keep_prefixes: bool = False) -> DataFrame:
    """Token counts of every whole text, and how much of it fits into ``limit`` tokens.

    Returns doc_id, n_bytes, n_tokens and fitting_chars, the code points of the longest
    prefix of at most ``limit`` tokens. ``keep_prefixes`` adds ``prefix_tokens``, the count
    at every prefix. A null or empty text has no tokens. Repeated documents are counted one
    by one; other columns are ignored.
    """
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, fitting_chars bigint"
    schema += ", prefix_tokens array<int>" if keep_prefixes else ""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counts(tokenizer)
        for batch in slices(batches):
            tokens, fitting, prefixes = [], [], []
            for counts in counter.of(batch.column("text")):
                fits = np.flatnonzero(counts <= limit)
                tokens.append(int(counts[-1]) if len(counts) else 0)
                fitting.append(int(fits[-1]) + 1 if len(fits) else 0)
                if keep_prefixes:
                    prefixes.append(counts.astype(np.int32))
            columns = {"doc_id": batch.column("doc_id").cast(pa.int64())}
            columns["n_bytes"] = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            columns["n_tokens"] = pa.array(tokens, pa.int64())
            columns["fitting_chars"] = pa.array(fitting, pa.int64())
            if keep_prefixes:
                columns["prefix_tokens"] = pa.array(prefixes, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return documents.select("doc_id", "text").mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a 1,024-token context."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counted = count_tokens(read_table(spark, folder, "documents"), tokenizer)
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counted.select("doc_id", "n_bytes", "n_tokens", over_limit, "fitting_chars")
