"""Tokenising whole texts through a cache of their space-separated parts.

Byte-level tokenizers first split a text by a pattern in which a single space
belongs to the word after it.  A single space between two other characters is
therefore always a boundary, and a text's tokens are those of its parts, one
after the other.  Running text repeats its words, so most parts are looked up.
"""

from __future__ import annotations

from collections.abc import Callable

#: Parts that a worker keeps; beyond it the cache starts anew, which changes nothing but the time.
CACHED_PARTS = 400_000
#: Longer parts are tokenised each time.
LONGEST_CACHED = 64


class WordCache:
    """``encode(list of strings) -> list of values``, remembered by part.

    ``get`` returns the values of a text's parts in order.
    """

    def __init__(self, encode: Callable[[list[str]], list], size: int = CACHED_PARTS):
        self._encode = encode
        self._size = size
        self._values: dict[str, object] = {}

    def get(self, texts: list[str]) -> list[list]:
        split = [t.split(" ") if t else [] for t in texts]
        for words in split:
            if words:
                words[0] = " " + words[0]  # the text's start; see _part
        wanted = set().union(*split).difference(self._values) if split else set()
        if len(self._values) + len(wanted) > self._size:
            self._values = {}
            wanted = set().union(*split)
        values = self._values
        clean = [w for w in wanted if _clean(w)]
        values.update(dict.fromkeys(wanted))  # the others have no value of their own
        values.update(zip(clean, self._encode(list(map(_part, clean)))))
        get = values.__getitem__
        found = [list(map(get, words)) for words in split]
        for i, parts in enumerate(found):
            if None in parts:
                found[i] = self._encode(_merged(texts[i]))
        for word in wanted:
            if len(word) > LONGEST_CACHED:
                del values[word]
        return found


def _part(word: str) -> str:
    """The part that a word stands for: itself with the space before it, or without at the start of a text."""
    return word[1:] if word[0] == " " else " " + word


def _clean(word: str) -> bool:
    """Whether the spaces around a word are boundaries: it is not empty and has no white space at its ends."""
    return bool(word) and not word[-1].isspace() and (word[0] == " " or not word[0].isspace())


def _merged(text: str) -> list[str]:
    """A text with runs of white space, cut only before single spaces between other characters."""
    parts: list[str] = []
    for i, word in enumerate(text.split(" ")):
        if not i:
            parts.append(word)
        elif not word or word[0].isspace() or not parts[-1] or parts[-1][-1].isspace():
            parts[-1] += " " + word
        else:
            parts.append(" " + word)
    return parts
