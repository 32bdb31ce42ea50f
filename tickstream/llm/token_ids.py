"""Token ids of whole texts, with a memory of the words seen."""

from __future__ import annotations

import functools
import os
import string
import unicodedata
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickstream.llm.words import text_bytes


def default_tokenizer() -> str:
    """The lower-casing word BPE in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, as 32-bit ids.

    Where a tokenizer drops white space, a text's ids are those of its words end
    to end, so each different word is encoded once and remembered.  Where it also
    lower-cases and keeps letters apart from punctuation, words of letters go
    straight to the merge step, without the punctuation after them.  Both are tried
    out when the tokenizer is loaded; any other tokenizer gets the whole texts.
    """

    def __init__(self, path: str, remember: int = 400_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self.remember = remember // 2
        self.forget()
        self.merge = self.tokenizer.model.tokenize
        # The merge step takes letters for bytes; these characters hold every byte above 127 that UTF-8 has.
        every = "".join(map(chr, [*range(0x80, 0x800), *range(0x800, 0xD800, 0x800), *range(0xE000, 0x110000, 0x1000)]))
        self.byte_letters = dict(zip(every.encode(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(every)[0][0]))
        whole = self._whole(["Straße, ÉTÉ.\n\n don't  x9 ", "Straße,", "ÉTÉ.", "don't", "x9"])
        self.by_word = whole[0] == b"".join(whole[1:])
        marks, words = self._whole(list(string.punctuation)), ["Straße", "ÉTÉ", "The"]
        apart = [ids + mark for ids in self._letters([word.lower() for word in words]) for mark in marks]
        self.plain = self.by_word and apart == self._whole([word + mark for word in words for mark in string.punctuation])

    def forget(self) -> None:
        """Forget all words."""
        # Words seen lately, and those seen before them; when the first are too many, the others go.
        self.memory: dict[str, bytes] = {"": b""}
        self.earlier: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, words: list[str]) -> list[bytes]:
        """Ids of lower-case runs of letters."""
        merge, letters = self.merge, self.byte_letters
        mapped = (word if word.isascii() else word.encode().decode("latin-1").translate(letters) for word in words)
        return [array("I", [t.id for t in merge(word)]).tobytes() for word in mapped]

    def _learn(self, words: list[str], by: Callable[[list[str]], list[bytes]]) -> None:
        """Remember the ids of these words; those that were not seen before are asked for."""
        memory, earlier, new = self.memory, self.earlier, []
        for word in set(words).difference(memory):
            ids = earlier.get(word)
            if ids is None:
                new.append(word)
            else:
                memory[word] = ids
        memory.update(zip(new, by(new)))

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of each word."""
        if len(self.memory) > self.remember:
            self.memory, self.earlier = {"": b""}, self.memory
        memory = self.memory
        found = list(map(memory.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        stems, marks = [], []
        for i in missing:
            word = words[i]
            stem = word.rstrip(string.punctuation)
            low = stem.lower()
            if self.plain and low.isalpha() and (low.isascii() or "Σ" not in stem and unicodedata.is_normalized("NFC", stem)):
                stems.append(low)
                marks.append(word[len(stem) :])
            else:
                stems.append("")
                marks.append(word)
        self._learn(stems, self._letters)
        self._learn(marks, self._whole)
        for i, stem, mark in zip(missing, stems, marks):
            found[i] = memory[stem] + memory[mark]
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where those of each text end; a null text has none."""
        texts = texts.fill_null("")
        if self.by_word:
            split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
            words = split.flatten().dictionary_encode()
            parts = pa.array(self._words(words.dictionary.to_numpy(zero_copy_only=False).tolist()), type=pa.large_binary()).take(words.indices)
            last = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        else:
            parts, last = pa.array(self._whole(texts.to_pylist()), type=pa.large_binary()), np.arange(1, len(texts) + 1)
        data, ends = text_bytes(parts)
        return data.view("<u4"), np.r_[0, ends][last] // 4


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once in each Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
