"""Token ids of whole texts, with a cache of words.

A byte-pair tokenizer splits texts at white space before it merges anything, so
a text's ids are those of its space-separated words in turn.  The words of real
text repeat, and looking one up costs far less than merging it again.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 600_000
#: Characters of text split into words at a time; their words take many times the texts' memory.
TEXT_CHARS = 1 << 22
WORDS_TOGETHER = 4096
#: ASCII punctuation without the apostrophe, which starts contractions.
ENDINGS = 10_000
ENDING = re.compile(r"(.+?)([!-&(-/:-@\[-`{-~]+)", re.S)
UNEVEN_SPACE = re.compile(r"  |\n\n| \n|\n ")


class WordCachedTokenizer:
    """Encodes with the ``tokenizers`` library, once for each distinct word.

    Works on byte-pair files of two kinds: those that drop white space, and
    byte-level ones that attach one space to the word after it.  Other files
    are encoded text by text, and so are texts that spell out one of the file's own
    tokens, such as an end mark, which counts as that token.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.whole = [t.content for t in self.model.get_added_tokens_decoder().values() if t.content]
        self.cached_words, self.cache, self.parts = cached_words, {}, {}
        rules = json.loads(self.model.to_str())
        steps = rules.get("pre_tokenizer") or {}
        by_words = (rules.get("model") or {}).get("type") == "BPE"
        self.drops_space = by_words and steps.get("type") == "Sequence" and not self.model.encode(" \n\t", add_special_tokens=False).ids
        self.joins_space = by_words and steps.get("type") == "ByteLevel" and steps.get("use_regex") and not steps.get("add_prefix_space") and not rules.get("normalizer")

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not (self.drops_space or self.joins_space):
            return self._encoded(texts)
        ends = np.cumsum([len(t) for t in texts]) // TEXT_CHARS
        blocks = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
        return list(chain.from_iterable(self._from_words(texts[a:b]) for a, b in pairwise(blocks)))

    def _from_words(self, texts: list[str]) -> list[bytes]:
        """Look each distinct word up once, then string its ids together wherever it stands."""
        spaced = [None if any(mark in text for mark in self.whole) else self._spaced(text) for text in texts]
        plain = pa.array([text for text in spaced if text is not None], pa.large_string())
        whole = iter(self._encoded([t for t, s in zip(texts, spaced, strict=True) if s is None]))
        if not len(plain):
            return list(whole)
        words = pc.ascii_split_whitespace(plain) if self.drops_space else pc.split_pattern(plain, " ")
        distinct = words.flatten().dictionary_encode()
        ids = pa.array(self._ids_of_words(distinct.dictionary.to_pylist()), pa.large_binary()).take(distinct.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[words.offsets.to_numpy()].tolist() if len(ids) else [0] * (len(plain) + 1)
        held, skip = memoryview(data or b""), len(self._newline()) if self.joins_space else 0
        found = (bytes(held[start + skip : end]) for start, end in pairwise(ends))
        return [next(whole) if s is None else next(found) for s in spaced]

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        found = list(map(self.cache.get, words))
        missing = [word for word, ids in zip(words, found, strict=True) if ids is None]
        learned = self._learn(missing)
        # Common words come first; later ones are not worth their place.
        self.cache.update(islice(learned.items(), max(0, self.cached_words - len(self.cache))))
        return [learned[word] if ids is None else ids for word, ids in zip(words, found, strict=True)]

    def _newline(self) -> bytes:
        if "newline" not in self.parts:
            self.parts["newline"] = self._encoded(["\n"])[0]
        return self.parts["newline"]

    def _spaced(self, text: str) -> str | None:
        """The text with a space before each word; None where white space comes in runs, whose ids depend on what follows."""
        if self.drops_space:
            return text
        if UNEVEN_SPACE.search(text) or text[:1].isspace():
            return None
        # A word after a line break has no space of its own: its key keeps the break.
        return "\n" + text.replace("\n", " \n")

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.model.encode_batch_fast(texts, add_special_tokens=False)] if texts else []

    def _encoded_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word by itself; one call for many words costs half as much as one for each."""
        found = []
        for k in range(0, len(words), WORDS_TOGETHER):
            some = words[k : k + WORDS_TOGETHER]
            encoded = self.model.encode_batch([some], is_pretokenized=True, add_special_tokens=False)[0]
            ends = 4 * np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(len(some) + 1))
            ids = np.array(encoded.ids, "<u4").tobytes()
            found += [ids[start:end] for start, end in pairwise(ends.tolist())]
        return found

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Split closing punctuation off plain words, as the tokenizer does, and encode each new part once."""
        split, new = {}, {}
        for word in words:
            text = word if self.drops_space or word[:1] == "\n" else " " + word
            m = None if text[-1:].isalnum() else ENDING.fullmatch(text)
            # In lower case, some capitals end in a mark that belongs to the punctuation after them.
            parts = (m[1], m[2]) if m and m[1].lstrip(" \n").isalpha() and m[1].lower()[-1].isalpha() else (text,)
            if self.drops_space and parts[0].isascii():
                parts = (parts[0].lower(), *parts[1:])
            split[word] = parts
            for part in parts:
                new[part] = None
        for part in new:
            new[part] = self.parts.get(part) or self.cache.get(self._key(part))
        unknown = [part for part, ids in new.items() if ids is None]
        for part, ids in zip(unknown, self._encoded_words(unknown), strict=True):
            new[part] = ids
            if not part[-1:].isalnum() and len(self.parts) < ENDINGS:
                self.parts[part] = ids
        return {word: new[parts[0]] if len(parts) == 1 else new[parts[0]] + new[parts[1]] for word, parts in split.items()}

    def _key(self, part: str) -> str | None:
        """Under which word a part's ids may be cached already."""
        if self.drops_space:
            return part
        return part[1:] if part[:1] == " " else part if part[:1] == "\n" else None


_open: dict[str, WordCachedTokenizer] = {}


def tokenizer(path: str) -> WordCachedTokenizer:
    """One tokenizer for each file and worker process, so its cache outlives a task."""
    if path not in _open:
        _open[path] = WordCachedTokenizer(path)
    return _open[path]
