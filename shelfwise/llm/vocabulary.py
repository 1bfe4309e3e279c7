"""Byte-level BPE vocabularies, and a fast way to look up the tokens of a text word by word.

Byte-level BPE first cuts a text into words and never merges across them.  A space that is followed by a visible
character always begins a word, so a text can be cut before each such space and every part looked up by itself.
Words repeat a lot: each task remembers what it found for a word and computes it once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import regex

#: The characters that Unicode calls white space; other libraries' \s differ in a few.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level BPE cuts a text into words.
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
LOOSE_SPACE = regex.compile(rf" (?:[{WHITE}]|\Z)")
WINDOW = 1 << 20
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64


def tokenizer_path(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """The given path, or else the named file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> tuple[dict[tuple[str, str], int], list[str]]:
    """The rank of each merge, and the special strings, of a byte-level BPE file.

    Raises ValueError for a file that asks for anything other than plain byte-level BPE.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    words, model = content.get("pre_tokenizer") or {}, content["model"]
    plain = (
        words.get("type") == "ByteLevel" and words.get("use_regex", True) and not words.get("add_prefix_space")
        and model["type"] == "BPE" and not content.get("normalizer") and not model.get("ignore_merges")
        and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in content["added_tokens"])
    )
    if not plain:
        raise ValueError(f"{path} isn't a plain byte-level BPE vocabulary")
    pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
    return {pair: rank for rank, pair in enumerate(pairs)}, [t["content"] for t in content["added_tokens"]]


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself where it is visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class Remembered(dict):
    """Remembers what a function returned for short strings; forgets all of them when there are too many."""

    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self.compute = compute

    def __missing__(self, word: str):
        found = self.compute(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found


def parts(text: str) -> Iterator[tuple[str, list[str]]]:
    """Cut a text where no word is cut: (start, the parts that each follow a space), window by window.

    Where a space is followed by more white space the text can't be cut so; it then comes whole as a start.
    """
    if LOOSE_SPACE.search(text):
        yield text, []
        return
    begin = 0
    while begin < len(text):
        end = text.find(" ", begin + WINDOW)
        end = len(text) if end < 0 else end
        first, *rest = text[begin:end].split(" ")
        yield first, rest
        begin = end
