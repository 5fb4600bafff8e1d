"""Splits many texts into words or their parts at once, so that work can be done per distinct one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Unicode white space beyond ASCII.
WIDE_SPACES = [chr(c) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
WIDE_LEADS = np.isin(np.arange(256), [c.encode()[0] for c in WIDE_SPACES])
IS_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))

#: Kinds of bytes. An apostrophe and bytes beyond ASCII may be part of anything.
ANY, LETTER, DIGIT, MARK, SPACE = range(5)
BYTE_KINDS = np.full(256, ANY, np.uint8)
BYTE_KINDS[33:127] = MARK
BYTE_KINDS[np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)] = LETTER
BYTE_KINDS[np.frombuffer(b"0123456789", np.uint8)] = DIGIT
BYTE_KINDS[ord("'")] = ANY
BYTE_KINDS[IS_SPACE] = SPACE
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _wide_white(data: np.ndarray) -> np.ndarray:
    """Where UTF-8 text has bytes of white space beyond ASCII."""
    leads = np.flatnonzero(WIDE_LEADS[data])
    places = [np.zeros(0, np.int64)]
    for size in (2, 3):
        spaces = np.array([list(c.encode()) for c in WIDE_SPACES if len(c.encode()) == size])
        at = leads[np.isin(data[leads], spaces[:, 0])]
        found = np.stack([data[at + i] for i in range(size)], 1).astype(np.int64) @ 256 ** np.arange(size)
        at = at[np.isin(found, spaces @ 256 ** np.arange(size))]
        places += [at + i for i in range(size)]
    return np.concatenate(places)


def _joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins in them, with their end as the last entry."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    limits = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[limits[0] : limits[-1]], limits - limits[0]


def spaced_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, each with the white space before it, and where each text's words begin.

    White space that ends a text is a word of its own. Joined again, the words of a text
    are the text; a null or empty text has none. The second result has one more entry
    than there are texts.
    """
    data, limits = _joined_bytes(texts)
    white = IS_SPACE[data]
    white[_wide_white(data)] = True
    begins = white.copy()
    begins[1:] &= ~white[:-1]
    begins[limits[:-1][np.diff(limits) > 0]] = True
    places = np.flatnonzero(begins)
    buffers = [None, pa.py_buffer(np.append(places, len(data))), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(places), buffers).cast(pa.large_string())
    return words.dictionary_encode(), np.searchsorted(places, limits)


def word_parts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The parts of all texts in lower case, and where each text's parts begin.

    A part is a run of letters, a digit, a run of punctuation marks or a run of white space.
    A word with an apostrophe or with characters other than ASCII and the letters À to ÿ is
    one part, in which only ASCII letters are put in lower case. The second result has one
    more entry than there are texts.
    """
    data, limits = _joined_bytes(texts)
    kinds = BYTE_KINDS[data]
    kinds[_wide_white(data)] = SPACE
    accented = np.flatnonzero(data[:-1] == 0xC3)
    accented = accented[~np.isin(data[accented + 1], [0x97, 0xB7])]  # but not × and ÷
    kinds[accented] = kinds[accented + 1] = LETTER
    capitals = accented[data[accented + 1] < 0x9F] + 1

    text_begins = limits[:-1][np.diff(limits) > 0]
    begins = kinds == DIGIT
    begins[1:] |= kinds[1:] != kinds[:-1]
    begins[text_begins] = True
    places = np.flatnonzero(begins)
    others = np.flatnonzero(kinds == ANY)
    if len(others):
        white = kinds[places] == SPACE
        opens = white.copy()
        opens[1:] |= white[:-1]
        opens[np.searchsorted(places, text_begins)] = True
        words = np.cumsum(opens) - 1
        whole = np.zeros(words[-1] + 1, bool)
        whole[words[np.searchsorted(places, others, "right") - 1]] = True
        capitals = capitals[~whole[words[np.searchsorted(places, capitals, "right") - 1]]]
        places = places[opens | ~whole[words]]
    lowered = LOWER_CASE[data]
    lowered[capitals] += 0x20
    buffers = [None, pa.py_buffer(np.append(places, len(data))), pa.py_buffer(lowered)]
    parts = pa.Array.from_buffers(pa.large_binary(), len(places), buffers)
    return parts.dictionary_encode(), np.searchsorted(places, limits)


def joined_per_text(words: pa.DictionaryArray, firsts: np.ndarray, values: list[bytes]) -> tuple[pa.Buffer, np.ndarray]:
    """``values`` of the distinct words or parts, put in place of the words: one buffer, and where each text begins in it."""
    placed = pa.array(values, pa.large_binary()).take(words.indices)
    return placed.buffers()[2] or pa.py_buffer(b""), np.frombuffer(placed.buffers()[1], np.int64)[firsts]
