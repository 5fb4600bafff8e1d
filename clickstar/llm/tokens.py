"""Fast exact token ids for vocabularies that never join white-space-separated words."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from clickstar.llm.common import KEPT_WITHIN_STAGE
from clickstar.llm.words import joined_per_text, word_parts

TOKENIZER_FILE = "word_bpe_49k.json"
#: Memory for parts of words and their ids that a worker keeps, and what each part takes besides its bytes.
REMEMBERED_BYTES, PART_BYTES = 128 << 20, 150

#: Parts that the tokenizer neither changes nor splits before it merges their letters.
PLAIN_PART = re.compile(rb"[a-z\xc3\x9f-\xb6\xb8-\xbf]+|[0-9]|[!-&(-/:-@\[-`{-~]+")


class WordTokenizer:
    """Encodes each distinct part of a word once with the tokenizers library and reuses its ids.

    For tokenizers that ignore case and white space, and that encode runs of letters, single
    digits and runs of punctuation apart, each ending in a token marked ``</w>``. A text that
    may hold special tokens (``<|``) is encoded as a whole.
    """

    def __init__(self, path: str) -> None:
        self.whole = Tokenizer.from_file(path)
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.CharDelimiterSplit("\n"), as_bytes])
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0
        KEPT_WITHIN_STAGE.append(self.known)
        ends = [number for token, number in self.whole.get_vocab().items() if token.endswith("</w>")]
        self.ends_word = np.zeros(max(self.whole.get_vocab().values()) + 1, bool)
        self.ends_word[ends] = True

    def _learn(self, parts: list[bytes]) -> None:
        """Encode new parts, many at a time; plain ones need neither normalising nor splitting."""
        plain: list[bytes] = []
        others: list[bytes] = []
        for part in parts:
            (plain if part.isalpha() or PLAIN_PART.fullmatch(part) else others).append(part)
        for start in range(0, len(plain), 1000):
            some = plain[start : start + 1000]
            text = b"\n".join(some).decode()
            ids = np.array(self.plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            self._keep(some, ids, np.flatnonzero(self.ends_word[ids]) + 1)
        for start in range(0, len(others), 1000):
            some = others[start : start + 1000]
            encoding = self.whole.encode([part.decode() for part in some], is_pretokenized=True, add_special_tokens=False)
            owners = np.array(encoding.word_ids, np.int64)
            self._keep(some, np.array(encoding.ids, "<u4"), np.searchsorted(owners, np.arange(len(some)), "right"))

    def _keep(self, parts: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        packed, ends = ids.tobytes(), (4 * ends).tolist()
        self.known_bytes += sum(map(len, parts)) + len(packed) + PART_BYTES * len(parts)
        self.known.update(zip(parts, map(packed.__getitem__, map(slice, [0, *ends], ends)), strict=True))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        parts, firsts = word_parts(texts)
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.known_bytes > REMEMBERED_BYTES or not self.known:
            used = {part: self.known[part] for part in distinct if part in self.known}
            self.known.clear()
            self.known.update(used)
            self.known_bytes = sum(len(part) + len(ids) + PART_BYTES for part, ids in used.items())
        self._learn([part for part in distinct if part not in self.known])
        ids, begins = joined_per_text(parts, firsts, [self.known[part] for part in distinct])
        encoded = [ids[begin:end].to_pybytes() for begin, end in zip(begins.tolist(), begins[1:].tolist())]
        for i in np.flatnonzero(pc.fill_null(pc.match_substring(texts, "<|"), False)):
            encoded[i] = np.array(self.whole.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4").tobytes()
        return encoded


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept by each Python worker."""
    return WordTokenizer(path)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
