"""Token ids of whole texts from a public tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np

#: Words whose ids a worker remembers; beyond that it starts afresh.
REMEMBERED = 1_000_000
UPPER = "A B C D E F G H I J K L M N O P Q R S T U V W X Y Z THE OF"
#: Words of as many texts as are tokenized together.
TOGETHER = 100_000
#: New words in one text for the tokenizer; it gets slower per word on longer texts.
ROW = 100


class WordTokenizer:
    """Ids of a tokenizer that drops white space, so that every word can be looked up on its own.

    Most words of a corpus occur again and again. A worker tokenizes each once
    and joins the remembered ids, which gives the same ids as the whole text.
    """

    loaded: dict[str, WordTokenizer] = {}

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model, self.known = Tokenizer.from_file(path), {}
        self.bar, = self.model.encode("|", add_special_tokens=False).ids
        upper, lower = (self.model.encode(x, add_special_tokens=False).ids for x in (UPPER, UPPER.lower()))
        self.caseless = upper == lower

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        """The tokenizer of ``path``, read once in each Python process."""
        if path not in cls.loaded:
            cls.loaded[path] = cls(path)
        return cls.loaded[path]

    def ids(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(self.folded(text).split())
            size += len(waiting[-1])
            if size >= TOGETHER:
                yield from self.joined(waiting)
                waiting, size = [], 0
        yield from self.joined(waiting)

    def folded(self, text: bytes) -> bytes:
        """The text with A-Z lower-cased if that changes no id; some letters only join with an accent after them in lower case."""
        return text.lower() if self.caseless and b"\xcc" not in text and b"\xcd" not in text else text

    def joined(self, texts: list[list[bytes]]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        self.learn(list(set().union(*texts).difference(self.known)))
        for words in texts:
            yield b"".join(map(self.known.__getitem__, words))

    def learn(self, words: list[bytes]) -> None:
        """Tokenize new words in a row, with a bar between them; those that hold a bar themselves go one by one."""
        plain = [w for w in words if b"|" not in w]
        rows = [plain[i:i + ROW] for i in range(0, len(plain), ROW)]
        texts = [b" | ".join(row).decode("utf-8", "replace") for row in rows]
        for row, found in zip(rows, self.model.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            bars, raw = np.flatnonzero(ids == self.bar) * 4, ids.tobytes()
            self.known.update((w, raw[i:j]) for w, i, j in zip(row, [0, *(bars + 4).tolist()], [*bars.tolist(), len(raw)], strict=True))
        barred = [w for w in words if b"|" in w]
        found = self.model.encode_batch_fast([w.decode("utf-8", "replace") for w in barred], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(barred, found, strict=True))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
