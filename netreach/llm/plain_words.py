"""Words that a word-level tokenizer takes whole: letters alone, perhaps with punctuation after them."""

from __future__ import annotations

import re

from tokenizers import Tokenizer


class PlainWords:
    """Cuts words into lower-case letters and the punctuation after them, if the tokenizer treats both apart.

    Most words of a text are of this kind. The tokenizer's rules for normal forms and
    splits, which cost more than its model, needn't be applied to each of them. Which
    letters are safe is found by trying the rules. ``spelling`` maps them to what the
    model is given.
    """

    TAIL = ".,;:!?%#$&*"

    def __init__(self, tokenizer: Tokenizer):
        normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        split = lambda text: [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal(text))]
        letters = [c for c in map(chr, range(ord("a"), 0x250)) if c.isalpha() and c.lower() == c == normal(c) and len(split(c)) == 1]
        self.spelling = {ord(c): split(c)[0] for c in letters}
        text = "".join(letters)
        whole, upper = text.translate(self.spelling), "".join(c.upper() for c in letters if c.upper().lower() == c)
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        if (split(text) != [whole] or split(upper) != [upper.lower().translate(self.spelling)]
                or any(split(f"ab{tail}") != split("ab") + split(tail) for tail in (*self.TAIL, self.TAIL))
                or any(word.rstrip(self.TAIL).isalpha() or not word.strip(self.TAIL) for word in special)):
            self.spelling = {}
        self.fits = re.compile(f"[{''.join(map(chr, self.spelling))}]+" if self.spelling else "(?!)").fullmatch

    def cut(self, word: str) -> tuple[str, str] | None:
        """The letters in lower case and the punctuation after them; None for any other word."""
        stem = word.rstrip(self.TAIL)
        lower = stem.lower()
        return (lower, word[len(stem):]) if self.fits(lower) else None
