"""Encoding texts to token ids with a tokenizer file, each distinct word once."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers import pre_tokenizers as pre

WORD_FILE = "word_bpe_49k.json"

#: How a tokenizer that drops white space and lower-cases normalises and splits a text.
WORD_NORMALIZER = ["NFC", "Replace", "Lowercase"]
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words of these letters need no normalising but for their case.
LATIN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
#: Latin letters next to punctuation other than an apostrophe, where texts are split anyway.
BORDERS = [rf"({LATIN})([!-&(-/:-@\[-`{{-~])", rf"([!-&(-/:-@\[-`{{-~])({LATIN})"]


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)


class TextEncoder:
    """Encodes columns of texts; the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that drops white space gives a text the ids of its words in turn, so words are
    looked up and only unseen ones encoded. At most about ``cache_words`` words are remembered; beyond
    that the memory is emptied, which changes the speed, not the ids. Any other tokenizer encodes
    whole texts.
    """

    def __init__(self, path: str, cache_words: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = [x.get("type") for x in (spec.get("normalizer") or {}).get("normalizers", [])]
        split = ((spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0].get("pattern", {}).get("Regex")
        self.added = "|".join(re.escape(t["content"]) for t in spec.get("added_tokens") or [])
        self.by_word = steps == WORD_NORMALIZER and split == WORD_SPLIT
        # For lower-case words of letters, one space apart: no normalising, a plain split.
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre.Sequence(
            [pre.Split(" ", "removed"), pre.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.cache_words = cache_words
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.begin, self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, words: pa.Array) -> None:
        """Encode and remember words that are not known yet."""
        latin = pc.match_substring_regex(words, f"^{LATIN}+$")
        letters, odd = pc.utf8_lower(words.filter(latin)), words.filter(pc.invert(latin))
        known, ids, counts = [words.filter(latin), odd], [self.ids], [self.count]
        if len(letters):
            found = self.letters.encode(" ".join(letters.to_pylist()), add_special_tokens=False)
            ids.append(np.array(found.ids, dtype=np.uint32))
            counts.append(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(letters)))
        if len(odd):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(odd.to_pylist(), add_special_tokens=False)]
            ids.append(np.array([i for x in found for i in x], dtype=np.uint32))
            counts.append(np.array([len(x) for x in found], dtype=np.int64))
        self.words = pa.concat_arrays([self.words, *known])
        self.ids, self.count = np.concatenate(ids), np.concatenate(counts)
        self.begin = np.cumsum(self.count) - self.count

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.ascii_lower(texts)
        for border in BORDERS:
            plain = pc.replace_substring_regex(plain, border, r"\1 \2")
        if self.added:  # texts that spell a token of their own, like an end mark, stay as they are
            plain = pc.if_else(pc.match_substring_regex(texts, self.added, ignore_case=True), texts, plain)
        texts = pc.replace_substring(plain, "\n", " ")
        words = pc.split_pattern(texts, " ")
        flat = words.flatten().dictionary_encode()
        slots = pc.index_in(flat.dictionary, value_set=self.words)
        if slots.null_count:
            if len(self.words) > self.cache_words:
                self._forget()
                slots = pc.index_in(flat.dictionary, value_set=self.words)
            self._learn(flat.dictionary.filter(pc.is_null(slots)))
            slots = pc.index_in(flat.dictionary, value_set=self.words)
        slots = slots.to_numpy()[flat.indices.to_numpy()]
        counts = self.count[slots]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.begin[slots] - ends[:-1], counts)]
        at = words.offsets.to_numpy().astype(np.int64)
        return ids, np.diff(ends[at - at[0]])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in turn, ``end_id`` after each text, and the number of ids of each text; null is empty."""
        texts = pc.fill_null(texts, "")
        if self.by_word:
            ids, lengths = self._by_word(texts)
        else:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            ids = np.array([i for x in found for i in x], dtype=np.uint32)
            lengths = np.array([len(x) for x in found], dtype=np.int64)
        out = np.full(len(ids) + len(lengths), end_id, dtype=np.uint32)
        out[np.arange(len(ids)) + np.repeat(np.arange(len(lengths)), lengths)] = ids
        return out, lengths + 1


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file, kept between the tasks of a worker."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
