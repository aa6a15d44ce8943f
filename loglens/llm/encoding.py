"""Token ids of whole Arrow text columns, each distinct word encoded once."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from string import ascii_lowercase, ascii_letters, punctuation

import numpy as np
import pyarrow as pa

from loglens.llm.words import NOT_SPACE, text_bytes

#: Words an encoder remembers; it starts anew when they are full.
REMEMBERED = 1_000_000
_WORDS_A_CALL = 2000
#: Classes of bytes: white space, ASCII letters, marks that end a word of letters, all others.
_SPACE, _LETTER, _MARK, _OTHER = range(4)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins what ASCII white space separates and
    gives such white space no ids of its own.

    Texts are cut at white space, and also between a letter and a punctuation mark that the
    tokenizer keeps apart, so that a word is the same with a comma and without. New words
    are encoded together, as one text with a space between them. The tokenizer reports where
    in that text each id comes from, and so to which word it belongs, even if it cuts a word
    into several pieces or finds nothing in it.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        #: Their strings are found before words are told apart.
        self._added = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._ids = {b"": b""}
        self._classes = np.where(NOT_SPACE, _OTHER, _SPACE).astype(np.uint8)
        self._classes[list(ascii_letters.encode())] = _LETTER
        self._classes[[ord(c) for c in punctuation if self._is_apart(c)]] = _MARK

    def _is_apart(self, mark: str) -> bool:
        """Whether ``mark`` between letters never changes their ids nor they its own."""
        ids = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        return all(ids(f"{a}{mark}{a}") == ids(a) + ids(mark) + ids(a) for a in ascii_lowercase)

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        found = self._tokenizer.encode(" ".join(texts), add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        # An id starts inside its word, so the words that end before it are complete.
        starts = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(ids))[::2]
        upto = (4 * np.searchsorted(starts, ends)).tolist()
        stored = ids.tobytes()
        self._ids.update(zip(words, (stored[a:b] for a, b in zip([0, *upto], upto)), strict=True))

    def _begins(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the words of all texts begin. White space before a text's first word counts as one."""
        classes = self._classes[data]
        before, here = classes[:-1], classes[1:]
        begins = np.ones(len(data), bool)
        begins[1:] = (before == _SPACE) & (here != _SPACE)
        text = data.tobytes()
        if not any(added in text for added in self._added):
            # A letter next to a mark, whichever comes first, and nothing else has this product.
            begins[1:] |= before * here == _LETTER * _MARK
        begins[at[:-1][np.diff(at) > 0]] = True
        return np.flatnonzero(begins)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where those of each text start (one
        entry more than there are texts). A null or blank text has none."""
        data, at = text_bytes(texts)
        data, at = data[at[0]:at[-1]], at - at[0]
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        begins = self._begins(data, at)
        # A word reaches to where the next one begins; white space after it is cut off once per distinct word.
        words = pa.Array.from_buffers(pa.large_binary(), len(begins), [
            None, pa.py_buffer(np.append(begins, len(data))), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        distinct = [w.strip() for w in words.dictionary.to_numpy(zero_copy_only=False).tolist()]
        if len(self._ids) > REMEMBERED:
            self._ids = {b"": b""}
        found = list(map(self._ids.get, distinct))
        if None in found:
            new = list({w for w, ids in zip(distinct, found, strict=True) if ids is None})
            for i in range(0, len(new), _WORDS_A_CALL):
                self._learn(new[i:i + _WORDS_A_CALL])
            found = list(map(self._ids.get, distinct))
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        of_words = pa.Array.from_buffers(pa.large_binary(), len(found), [
            None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(b"".join(found))]).take(words.indices)
        _, upto, ids = of_words.buffers()
        upto = np.frombuffer(upto, np.int64, len(of_words) + 1) // 4
        return np.frombuffer(ids or b"", "<u4", upto[-1]), upto[np.searchsorted(begins, at)]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this worker process; tasks that follow each other share what it remembers."""
    return WordEncoder(tokenizer_json)
