"""Whole-text encoding with a ``tokenizers`` vocabulary, memoised by word."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

from feedpulse.llm.wordhash import hash_words

# A chunk is a plain word with the blank before it, or else white space followed by a word. Both vocabularies
# split text before the white space that follows a word and between a letter and a punctuation mark other
# than an apostrophe, whatever comes later, so chunks encode one by one to the ids of the whole text. A
# word followed by a rarer kind of white space than blank or newline stays in one chunk with the next.
_PLAIN = r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]++"
_CHUNK = re.compile(_PLAIN + r"(?![^ \n!-&(-/:-@\[-`{-~])|\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
#: An accent of its own can join with a small letter where it doesn't with the capital, so there case matters.
_COMBINING = re.compile("[\u0300-\u036f]").search
_IS_PLAIN = re.compile(_PLAIN).fullmatch
_MARKS = ",.;:!?)"
_MAX_WORDS = 1_000_000
_MAX_CACHED_LENGTH = 64
#: Places for words that are looked up by hash, in bits, and ids that these words take in all.
_PLACE_BITS, _MAX_IDS = 21, 8_000_000
#: How byte-level vocabularies write bytes: visible Latin-1 characters as they are, the others from U+0100 on, in order.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_CHARACTERS = "".join(chr(256 + _HIDDEN.index(b) if b in _HIDDEN else b) for b in range(256))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Memory(dict):
    """Ids by chunk; a chunk that isn't known yet is encoded when it is looked up."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self._encode = encode

    def __missing__(self, chunk: str) -> bytes:
        ids = self._encode(chunk)
        if len(chunk) <= _MAX_CACHED_LENGTH:
            self[chunk] = ids
        return ids


class WordEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit bytes.

    Words are encoded once and remembered, which is several times faster than encoding running text.
    When the memory holds ``_MAX_WORDS`` words, only those in use just then stay, so it doesn't grow
    with the corpus. A text that spells out a special token is encoded as a whole, which gives that
    token's id, as the tokenizer does by itself.

    Where neither white space nor letter case leaves a trace in the ids, all words are looked up together, by hash.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenize = self._tokenizer.model.tokenize
        self._words = _Memory(self._encode_chunk)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._lowers = self._tokenizer.encode("A").ids == self._tokenizer.encode("a").ids
        self._drops_blanks = self._tokenizer.encode(" a\n\t").ids == self._tokenizer.encode("a").ids
        self.vocabulary_size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._hashed = self._lowers and self._drops_blanks
        self._forget()
        self._id_bytes = [i.to_bytes(4, "little") for i in range(self.vocabulary_size)]

    def _forget(self) -> None:
        places = 1 << _PLACE_BITS if self._hashed else 0
        self._hashes, self._starts, self._sizes = np.zeros(places, np.uint64), np.zeros(places, np.int32), np.zeros(places, np.int32)
        self._ids, self._used = np.zeros(0, np.uint32), 0

    def _encode_hashed(self, texts: list[str]) -> list[bytes]:
        """Ids of texts by the hashes of their words. Each word has one place, which the last comer takes; words without one are encoded again."""
        words = hash_words(texts)
        place = (words.hashes >> np.uint64(64 - _PLACE_BITS)).astype(np.int64)
        starts, sizes = self._starts.take(place), self._sizes.take(place)
        new = np.flatnonzero(self._hashes.take(place) != words.hashes)
        if len(new):
            _, first, which = np.unique(words.hashes[new], return_index=True, return_inverse=True)
            first = new[first]
            found = [self._encode_run(words.data[a:b].decode()) for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            ids, size = np.frombuffer(b"".join(found), "<u4"), np.array([len(own) // 4 for own in found], np.int32)
            start = (self._used + np.cumsum(size) - size).astype(np.int32)
            if self._used + len(ids) > len(self._ids):
                self._ids = np.concatenate([self._ids[: self._used], np.zeros(len(ids) + (1 << 20), np.uint32)])
            self._ids[self._used : self._used + len(ids)] = ids
            self._used += len(ids)
            starts[new], sizes[new] = start[which], size[which]
            at = place[new]
            self._hashes[at], self._starts[at], self._sizes[at] = words.hashes[new], starts[new], sizes[new]
        ends = np.cumsum(sizes, dtype=np.int64)
        data = self._ids.take(np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)).astype("<u4").tobytes()
        edges = (4 * np.r_[0, ends][words.edges]).tolist()
        if self._used > _MAX_IDS:
            self._forget()
        return [data[a:b] for a, b in zip(edges, edges[1:])]

    def _encode_run(self, run: str) -> bytes:
        """Ids of text without white space, mostly a plain word, maybe with marks behind it."""
        stem = run.rstrip(_MARKS)
        if not _IS_PLAIN(stem):
            return b"".join([self._words[chunk] for chunk in _CHUNK.findall(run)])
        return self._words[stem] + self._words[run[len(stem) :]] if len(stem) < len(run) else self._words[stem]

    def _encode_chunk(self, chunk: str) -> bytes:
        """Plain words are one piece of text each, so they go straight to the vocabulary's merges."""
        id_bytes = self._id_bytes
        if not _IS_PLAIN(chunk):
            return b"".join([id_bytes[i] for i in self._tokenizer.encode(chunk, add_special_tokens=False).ids])
        word = chunk.lower() if self._lowers else chunk
        word = word.lstrip() if self._drops_blanks else word
        piece = word if word.isascii() and word.isalpha() else word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return b"".join([id_bytes[token.id] for token in self._tokenize(piece)])

    def _encode_whole(self, text: str) -> bytes:
        self._tokenizer.encode_special_tokens = False
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        self._tokenizer.encode_special_tokens = True
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null counts as empty."""
        out, hashed = [b""] * len(texts), []
        for i, text in enumerate(texts):
            if text and any(mark in text for mark in self._special):
                out[i] = self._encode_whole(text)
            elif text and self._hashed and (text.isascii() or not _COMBINING(text)):
                hashed.append(i)
            elif text:
                out[i] = b"".join(map(self._words.__getitem__, _CHUNK.findall(text)))
        for i, ids in zip(hashed, self._encode_hashed([texts[i] for i in hashed]) if hashed else []):
            out[i] = ids
        if len(self._words) > _MAX_WORDS:
            used = set().union(*(_CHUNK.findall(text or "") for text in texts))
            kept = {chunk: self._words[chunk] for chunk in used if chunk in self._words}
            self._words.clear()
            self._words.update(kept)
        return out


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for ``path``, kept between tasks."""
    return WordEncoder(path)
