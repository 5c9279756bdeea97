"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import unicodedata
from array import array

# A made-up text with the features on which splitting at white space could change the ids.
_PROBE = "The cats' 12 dogs, ran.\nIt's  (very) old; Été: yes! no? end"
_MARKS = ".,;:!?"
# Byte-level vocabularies write each byte as one character: printable Latin-1 as itself, the
# others as the characters from U+0100 on, in order.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {
    byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)
}


class TokenEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering the ids of words.

    Where the tokenizer treats white space only as a separator, a text's ids are those
    of its words in order, so each distinct word is encoded once per worker instead
    of once per occurrence. For other tokenizers whole texts are encoded. At most about
    ``capacity`` words are remembered; then it starts anew, so names and numbers that
    occur once don't fill the worker's memory.
    """

    def __init__(self, path: str, capacity: int = 200_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._capacity = capacity
        self._ids: dict[str, bytes] = {}
        encode = self._encode_all
        self._by_word = b"".join(encode(_PROBE.split())) == encode([_PROBE])[0]
        self._direct = False
        self._any_case = self._by_word and encode([_PROBE.lower()]) == encode([_PROBE])
        self._marks_apart = self._by_word and all(
            b"".join(encode(["cat", mark])) == encode(["cat" + mark])[0] for mark in _MARKS
        )
        letters = ["élève", "straße", "días", "wonderful"]
        self._direct = self._by_word and self._encode_letters(letters) == encode(letters)

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encodings]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of lower-case words of letters, straight from the model: no text rules apply to them."""
        tokenize = self._tokenizer.model.tokenize
        written = (
            w if w.isascii() else w.encode().decode("latin-1").translate(_BYTE_CHARACTERS) for w in words
        )
        return [array("I", [token.id for token in tokenize(w)]).tobytes() for w in written]

    def _learn(self, words: set[str]) -> None:
        known = self._ids
        if len(known) + len(words) > self._capacity:
            known.clear()
        plain, other, marked = [], [], []
        for word in words.difference(known):
            if self._direct and word.isalpha():
                plain.append(word)
            elif self._marks_apart and word[-1:] in _MARKS and word[:-1].lower().isalpha():
                marked.append(word)
            else:
                other.append(word)
        plain += {w[:-1] for w in marked}.difference(known, plain)
        lower = [w for w in plain if w.islower() and max(w) < "\u0100"] if self._direct else []
        other += set(plain).difference(lower)
        other += set(_MARKS).difference(known, other)
        known.update(zip(lower, self._encode_letters(lower)))
        known.update(zip(other, self._encode_all(other)))
        for word in marked:
            known[word] = known[word[:-1]] + known[word[-1]]

    def _words(self, text: str) -> list[str]:
        # Splitting at these characters only is safe: every tokenizer takes them as white space.
        # Lower-casing Latin-1 letters one by one and as a text gives the same result.
        if self._any_case:
            try:
                text.encode("latin-1")
                text = text.lower()
            except UnicodeEncodeError:
                pass
        if text.isascii() and text.isprintable():
            return text.split(" ")
        return text.replace("\n", " ").split(" ")

    def encode(self, text: str) -> bytes:
        """The ids of one text, four bytes each."""
        if not self._by_word:
            return self._encode_all([text])[0]
        words = self._words(text)
        get = self._ids.__getitem__
        try:
            return b"".join(map(get, words))
        except KeyError:
            distinct = set(words)
            if len(distinct) > self._capacity:  # one text with more words than are remembered
                return self._encode_all([text])[0]
            self._learn(distinct)
            return b"".join(map(get, words))


def _merge_encoder(tokenizer, split: str, end: str = ""):
    """An encoder of the tokenizer's vocabulary that merges bytes in the order of token numbers.

    Words are what ``split`` finds. Tokens that end in ``end`` are those before a space.
    """
    import tiktoken

    byte_of = {chr(b): b for b in _PRINTABLE} | {chr(c): b for b, c in _BYTE_CHARACTERS.items()}
    special = _special_tokens(tokenizer)
    ranks = {}
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        if token not in special:
            last = bool(end) and token.endswith(end)
            ranks[bytes(map(byte_of.__getitem__, token.removesuffix(end))) + b" " * last] = number
    return tiktoken.Encoding("bytes", pat_str=split, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def _special_tokens(tokenizer) -> set[str]:
    return {t.content for t in tokenizer.get_added_tokens_decoder().values()}


def _merges_in_order(model: dict) -> bool:
    """Whether a model's merges are numbered in the order in which they apply."""
    merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model.get("merges", [])]
    numbers = [model["vocab"][m] for m in merges]
    return bool(numbers) and numbers == sorted(numbers)


class ByteLevelEncoder:
    """Encodes texts for byte-level tokenizers, with the same ids several times as fast.

    Merges of these vocabularies are numbered in the order in which they apply, so a
    rank-based encoder gives the same ids. Texts that hold a special token go to the
    tokenizer itself.
    """

    # How such tokenizers split a text before they merge bytes: contractions, then words,
    # numbers and other signs, each with the space before it, then white space.
    SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, tokenizer):
        self._special = _special_tokens(tokenizer)
        self._tokenizer = tokenizer
        self._encode = _merge_encoder(tokenizer, self.SPLIT)

    @staticmethod
    def fits(tokenizer) -> bool:
        """Whether the tokenizer is of this kind and its merges are numbered in order."""
        parts = json.loads(tokenizer.to_str())
        split = parts["pre_tokenizer"] or {}
        plain = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
        return bool(plain and not parts["normalizer"] and _merges_in_order(parts["model"]))

    def encode(self, text: str) -> bytes:
        """The ids of one text, four bytes each."""
        if any(token in text for token in self._special):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self._encode(text)).tobytes()


class WordEndEncoder:
    """Encodes texts for byte-level tokenizers that ignore case and have tokens of their own for word ends.

    It gives the same ids as the tokenizer, several times as fast, and remembers no words, so
    its memory does not grow with the texts. Each word is followed by a space, which stands
    for its end. Texts that hold a special token, or a character too new for Python to know
    its kind, go to the tokenizer itself.
    """

    NORMALIZERS = [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ]

    def __init__(self, tokenizer):
        import regex

        parts = json.loads(tokenizer.to_str())
        self._special = _special_tokens(tokenizer)
        self._tokenizer = tokenizer
        self._words = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self._encode = _merge_encoder(tokenizer, "[^ ]+ ", parts["model"]["end_of_word_suffix"])

    @classmethod
    def fits(cls, tokenizer) -> bool:
        """Whether the tokenizer is of this kind and its merges are numbered in order."""
        parts = json.loads(tokenizer.to_str())
        split = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        return (
            [s["type"] for s in split] == ["Split", "ByteLevel"]
            and (split[0]["behavior"], split[0]["invert"], "Regex" in split[0]["pattern"]) == ("Removed", True, True)
            and not (split[1]["use_regex"] or split[1]["add_prefix_space"])
            and (parts["normalizer"] or {}).get("normalizers") == cls.NORMALIZERS
            and not any(t["normalized"] for t in parts["added_tokens"])
            and bool(parts["model"].get("end_of_word_suffix"))
            and _merges_in_order(parts["model"])
        )

    def encode(self, text: str) -> bytes:
        """The ids of one text, four bytes each."""
        if unicodedata.is_normalized("NFC", text):
            # The tokenizer has one small sigma wherever the letter stands; Python has another at word ends.
            lower = text.replace("\u03a3", "\u03c3").lower()
        else:
            lower = self._tokenizer.normalizer.normalize_str(text)
        words = " ".join(self._words(lower)) + " "
        unknown = not words.isprintable() and any(unicodedata.category(c) == "Cn" for c in set(words))
        if unknown or any(token in text for token in self._special):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self._encode(words)).tobytes()


_ENCODERS: dict[str, TokenEncoder | ByteLevelEncoder | WordEndEncoder] = {}


def encoder(path: str) -> TokenEncoder | ByteLevelEncoder | WordEndEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _ENCODERS:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        kinds = [kind for kind in (ByteLevelEncoder, WordEndEncoder) if kind.fits(tokenizer)]
        _ENCODERS[path] = kinds[0](tokenizer) if kinds else TokenEncoder(path)
    return _ENCODERS[path]
