"""Token ids of whole texts.

The tokenizer library takes most of an encoding job's time. The supported
vocabularies give the same ids when symbols are joined by rank, which is several
times faster; whatever is out of the ordinary goes to the library itself.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

from pyspark.sql import DataFrame

from riskbeam.llm.columns import texts_of, with_columns

# How byte-level tokenizers divide a text.
DIVIDED = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for lower-case Latin-1 words of tokenizers that drop white space: letters, single digits, the rest.
LETTERS, DIGITS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe"
PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^{LETTERS}{DIGITS}]+")
# Signs for the end of a word's part, and between two words. Texts with any of these go to the library, and so do
# those with what Python takes for white space and tokenizers don't.
END, MARK = "\0", "\1"
SEPARATORS = f"{END}{MARK}\x1c\x1d\x1e\x1f"
REMEMBERED = 200_000
# More white space in a row than the joiner by rank can take: it fails at a million.
LONG_SPACE = re.compile(r"\s{100000,}")


def _bytes_by_sign() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: printable ones themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts as the ``tokenizers`` library does with ``path``, without added special tokens.

    Ids come as bytes, four for each id, little-endian. Special tokens written
    out in a text count as such, as the library has it. A tokenizer that works
    otherwise than the supported ones gets every text whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        parts = json.loads(self.library.to_str())
        self.spaced = self._keeps_spaces(parts)
        self.memory: dict[str, bytes] = {}
        if self.spaced is not None:
            self.ranked = self._ranked(parts["model"], DIVIDED if self.spaced else f"[^{END}]+{END}")
        if self.spaced is False:
            self.mark = array("I", self.ranked.encode_ordinary(MARK + END)).tobytes()
            # With ids of two bytes, and none of the mark's two a zero, it can't be found across two ids.
            if len(self.mark) != 4 or 0 in self.mark[:2] or len(parts["model"]["vocab"]) > 1 << 16:
                self.spaced = None

    @staticmethod
    def _keeps_spaces(parts: dict) -> bool | None:
        """Whether a space belongs to the word after it; None for tokenizers that are not supported."""
        normal, split, model = parts["normalizer"], parts["pre_tokenizer"] or {}, parts["model"]
        joined = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
        ids = [model["vocab"].get(x.replace("</w>", "", x.count("</w>") - 1), -1) for x in joined]
        if ids != sorted(ids) or ids[:1] == [-1]:
            return None  # ids don't rise in the order in which symbols are joined
        if not normal and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]:
            return True
        steps = [step["type"] for step in (normal or {}).get("normalizers", [])]
        first = split.get("pretokenizers", [{}])[0]
        if steps == ["NFC", "Replace", "Lowercase"] and first.get("behavior") == "Removed" and first.get("invert"):
            return False
        return None

    @staticmethod
    def _ranked(model: dict, pattern: str):
        """The vocabulary as ranks; the end of a word, where it counts, is a sign of its own."""
        import tiktoken

        byte, end = _bytes_by_sign(), model["end_of_word_suffix"]
        ranks = {}
        for token, number in model["vocab"].items():
            closed = bool(end) and token.endswith(end)
            signs = token[: -len(end)] if closed else token
            if all(sign in byte for sign in signs):
                ranks[bytes(byte[sign] for sign in signs) + END.encode() * closed] = number
        return tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def _whole(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        return [self._encode(text) for text in texts]

    def _encode(self, text: str) -> bytes:
        if self.spaced is None or any(s in text for s in self.special) or len(text) >= 100_000 and LONG_SPACE.search(text):
            return self._whole(text)
        if self.spaced:
            return array("I", self.ranked.encode_ordinary(text)).tobytes()
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return b"".join(map(self._by_word, text.split())) if self._splits(text) else self._whole(text)
        return self._by_memory(text.lower().split()) if self._splits(text) else self._whole(text)

    @staticmethod
    def _splits(text: str) -> bool:
        return not any(s in text for s in SEPARATORS)

    def _by_word(self, word: str) -> bytes:
        """The ids of a word that may have characters beyond Latin-1."""
        return self._by_memory([word.lower()]) if max(word) <= "\xff" else self._whole(word)

    def _by_memory(self, words: list[str]) -> bytes:
        """The ids of lower-case Latin-1 words; those not met before are encoded together."""
        memory = self.memory
        new = [word for word in set(words) if word not in memory]
        if len(memory) + len(new) > REMEMBERED:
            memory.clear()
            new = list(set(words))
        if new:
            ended = [w + END if w.isalpha() else "".join([p + END for p in PARTS.findall(w)]) for w in new]
            ids = array("I", self.ranked.encode_ordinary((MARK + END).join(ended))).tobytes()
            memory.update(zip(new, ids.split(self.mark), strict=True))
        return b"".join(map(memory.__getitem__, words))


@lru_cache(maxsize=2)
def encoder_of(path: str) -> Encoder:
    """The encoder of a tokenizer file; one for each Python worker, so its memory serves all tasks."""
    return Encoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, end: int, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``ids``: the whole text's token ids and the id ``end``, as little-endian 32-bit numbers.

    A null text is empty and has just ``end``. A column ``ids`` is replaced.
    Without ``keep_text`` the text is not returned.
    """
    last = end.to_bytes(4, "little")

    def make():
        encoder = encoder_of(tokenizer)
        return lambda batch: [[ids + last for ids in encoder.encode(texts_of(batch, text))]]

    return with_columns(docs, "ids binary", make, text, keep_text)
