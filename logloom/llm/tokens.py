"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import threading
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logloom.llm.text import release_memory

#: Words whose ids a Python worker keeps, half of them from before the last clearing. Results don't depend on it.
KEPT_WORDS = 400_000

#: Bytes of text that are best encoded at a time: each distinct word in them is looked up once.
ENCODED_BYTES = 1 << 22

#: Seconds without work after which they are dropped, so that they don't burden what the worker does next.
IDLE_SECONDS = 5

#: White space other than spaces and line breaks, two characters of white space in a row, or one at the beginning.
_IRREGULAR = r"[\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|[ \n][ \n]|\A[ \n]"
_encoders: dict[str, "Encoder"] = {}


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> "Encoder":
    """The worker's encoder of this file, loaded once."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


class Encoder:
    """Encodes texts word by word, each distinct word once.

    A byte-level tokenizer that splits text before white space gives a word with its leading space the
    same ids wherever it stands. Texts with other white space than single spaces and line breaks
    are encoded whole. Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        kind = self.tokenizer.pre_tokenizer
        self.by_word = type(kind).__name__ == "ByteLevel" and not kind.add_prefix_space and self.tokenizer.normalizer is None
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.busy, self.idle = threading.Lock(), threading.Timer(0, self.forget)
        # byte-level models write bytes that aren't printable as characters from 256 on
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = (b for b in range(256) if b not in shown)
        self.letters = {b: b for b in shown} | {b: 256 + k for k, b in enumerate(hidden)}
        self.marks = {m: array("I", self.tokenizer.encode(m, add_special_tokens=False).ids).tobytes() for m in (".", ",")}

    @property
    def bits(self) -> int:
        """Bits that hold any id."""
        return max(1, (self.tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length())

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        """Encode words. Letters with a full stop or comma behind them are split there in any case, so they go straight to the model."""
        tokenize, marks, known = self.tokenizer.model.tokenize, self.marks, self.words
        letters = lambda w: w.isalpha() or w[:1] == "\r" and w[1:].isalpha()
        plain, rest = [w for w in new if letters(w)], [w for w in new if not letters(w)]
        marked = [w for w in rest if w[-1:] in (".", ",") and letters(w[:-1])]
        own = set(plain)
        plain += {b for w in marked if (b := w[:-1]) not in known and b not in own}  # often known without the mark
        space, first = chr(self.letters[32]), chr(self.letters[13])
        shown = "".join(f" {w}" for w in plain).encode().decode("latin-1").translate(self.letters).split(space)[1:]
        shown = (x[1:] if x[0] == first else space + x for x in shown)
        known.update((w, array("I", [t.id for t in tokenize(x)]).tobytes()) for w, x in zip(plain, shown))
        known.update((w, known[w[:-1]] + marks[w[-1]]) for w in marked)
        rest = [w for w in rest if w not in known]
        known.update(zip(rest, self._whole([w[1:] if w[:1] == "\r" else w if w == "\n" else f" {w}" for w in rest])))

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).cast(pa.large_string()).fill_null("")
        if not len(texts) or not self.by_word:
            return self._whole(texts.to_pylist())
        self.idle.cancel()
        with self.busy:
            ids = self._by_word(texts)
        self.idle = threading.Timer(IDLE_SECONDS, self.forget)
        self.idle.daemon = True
        self.idle.start()
        return ids

    def forget(self) -> None:
        """Drop the words known so far."""
        with self.busy:
            self.words, self.older = {}, {}
        release_memory()

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        odd = pc.match_substring_regex(texts, _IRREGULAR)
        # the first word of a line has no space before it: "\r" marks it, which no regular text holds
        mark, none = pa.scalar("\r", texts.type), pa.scalar("", texts.type)
        begun = pc.binary_join_element_wise(mark, pc.if_else(odd, none, texts), none)
        split = pc.split_pattern(pc.replace_substring(begun, "\n", " \n \r"), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.words) > KEPT_WORDS // 2:
            self.words, self.older = {}, self.words
        new = [w for w in words if w not in self.words]
        self.words.update((w, self.older[w]) for w in new if w in self.older)
        self._learn([w for w in new if w not in self.older])
        held = [self.words[w] for w in words]
        sizes, place = np.fromiter(map(len, held), np.int64, len(held)) // 4, coded.indices.to_numpy()
        first, n = (np.cumsum(sizes) - sizes)[place], sizes[place]
        ends = np.cumsum(n)
        at = np.arange(ends[-1], dtype=np.int32) + np.repeat((first - ends + n).astype(np.int32), n)  # a text has fewer than 2**31 bytes
        data = np.frombuffer(b"".join(held), dtype="<u4")[at].tobytes()
        cuts = [0, *(4 * ends[np.cumsum(split.value_lengths().to_numpy()) - 1]).tolist()]
        ids = [data[a:b] for a, b in zip(cuts, cuts[1:])]
        for i, whole in zip(np.flatnonzero(odd).tolist(), self._whole(texts.filter(odd).to_pylist())):
            ids[i] = whole
        return ids
