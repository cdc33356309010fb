"""Token ids of texts, through a tokenizer file of the ``tokenizers`` library.

Byte-level tokenizers never join two words across a space, so words are encoded once and
remembered: most words of a text have been seen before.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .text import byte_chunks
from .workers import give_back_memory

#: Words that a worker process remembers since it last made room; those of the time before are kept, too.
WORDS_KEPT = 180_000
#: Unknown words that the tokenizer reads as one text.  Its time per word doubles when its own,
#: much larger results outgrow the processor's cache.
WORDS_AT_ONCE = 50
#: Usual bytes of a word and its space.
WORD_BYTES = 7
#: A space after white space belongs to a run that must be encoded as a whole.
_RUN = re.compile(r"\s ")
#: Signs that may end a word of letters and are tokens of their own then.
_ENDS = ".,"


class _ByteSigns(dict):
    """Characters as byte-level tokenizers spell their bytes, for ``str.translate``."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        self[code] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return self[code]


def _splits_at_letters(rules: dict) -> bool:
    """Whether a word of letters is always one piece to the tokenizer, and a sign after it another."""
    pieces, added = rules.get("pre_tokenizer") or {}, rules.get("added_tokens") or []
    return (
        rules.get("normalizer") is None and rules["model"].get("type") == "BPE" and not rules["model"].get("dropout")
        and pieces.get("type") == "ByteLevel" and pieces.get("use_regex", True) and not pieces.get("add_prefix_space")
        and all(re.search(rf"[^\w\s{_ENDS}]", token["content"]) for token in added)
    )


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file, to be sent to the tasks; by default the 50k byte-level one of ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes texts to little-endian ids of two bytes, or of four for larger vocabularies.

    With ``escape``, names of special tokens in texts are plain characters, so that no text
    holds such an id.
    """

    def __init__(self, rules: str, escape: bool, words_kept: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(rules)
        self.tokenizer.encode_special_tokens = escape
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.opens_word = np.zeros(size, bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.opens_word[i] = token.startswith("Ġ")  # the byte-level sign for a space
        self.letters_apart = _splits_at_letters(json.loads(rules))
        self.model = self.tokenizer.model
        self.signs = _ByteSigns()
        self.raw_ids = [i.tobytes() for i in np.arange(size, dtype=self.dtype)]
        self.ends = {sign: self._plain(sign).tobytes() for sign in _ENDS}
        self.words_kept = words_kept
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def _piece(self, letters: str) -> bytes:
        """Ids of a word of letters with a space ahead, merged without looking for pieces in it."""
        spelled = letters if letters.isascii() else letters.translate(self.signs)
        return b"".join([self.raw_ids[token.id] for token in self.model.tokenize("Ġ" + spelled)])

    def _learn(self, words: list[str]) -> None:
        """Encode words, each with a space ahead: those of letters one by one, others many as one text, cut where words open."""
        rest = []
        for w in words:
            if self.letters_apart and w.isalpha():
                self.known[w] = self._piece(w)
            elif self.letters_apart and w[-1:] in self.ends and w[:-1].isalpha():
                self.known[w] = (self.known.get(w[:-1]) or self._piece(w[:-1])) + self.ends[w[-1]]
            elif not w or w[-1].isspace():
                self.known[w] = self._plain(" " + w).tobytes()
            else:
                rest.append(w)
        if not rest:
            return
        ids = np.concatenate([self._plain(" " + " ".join(rest[at : at + WORDS_AT_ONCE])) for at in range(0, len(rest), WORDS_AT_ONCE)])
        cuts = np.flatnonzero(self.opens_word[ids])
        assert len(cuts) == len(rest), "the tokenizer joins words across spaces"
        raw, cuts = ids.tobytes(), (cuts * self.dtype.itemsize).tolist()
        self.known.update((w, raw[a:b]) for w, a, b in zip(rest, cuts, [*cuts[1:], len(raw)], strict=True))

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, each with a space ahead."""
        if len(self.known) > self.words_kept:
            self.known, self.older = {}, self.known
        ids = list(map(self.known.get, words))
        missing = [at for at, known in enumerate(ids) if known is None]
        again = {words[at]: self.older[words[at]] for at in missing if words[at] in self.older}
        self.known.update(again)
        self._learn([words[at] for at in missing if words[at] not in again])
        for at in missing:
            ids[at] = self.known[words[at]]
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, as bytes; null is an empty text."""
        whole = [not t or _RUN.search(t) is not None for t in texts]
        split = pc.split_pattern(pa.array(["" if w else t for w, t in zip(whole, texts, strict=True)], pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        ids = pa.array(self._ids_of_words(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
        # The ids of all words lie back to back; a text's first word has no space ahead and is encoded by itself.
        if not texts:
            return []
        raw, ends = memoryview(ids.buffers()[2]), np.frombuffer(ids.buffers()[1], "i8")
        at = split.offsets.to_numpy()
        rest = zip(ends[at[:-1] + 1].tolist(), ends[at[1:]].tolist(), strict=True)
        heads = (t or "" if w else t.partition(" ")[0] for w, t in zip(whole, texts, strict=True))
        return [self._plain(h).tobytes() + raw[a:b] for h, (a, b) in zip(heads, rest, strict=True)]

    def encode_parts(self, texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
        """Rows and their ids, for about as many words at a time as are remembered; a longer text is a part of its own."""
        for rows, _, _ in byte_chunks(texts, self.words_kept * WORD_BYTES):
            yield rows, self.encode(texts[rows].to_pylist())


@lru_cache(maxsize=1)
def encoder(rules: str, escape: bool = False, words_kept: int = WORDS_KEPT) -> WordEncoder:
    """One encoder per worker process, kept between tasks."""
    give_back_memory()
    return WordEncoder(rules, escape, words_kept)


def forget_encoder() -> None:
    """Free the encoder that an earlier task left in this worker process."""
    if encoder.cache_info().currsize:
        encoder.cache_clear()
        give_back_memory()
