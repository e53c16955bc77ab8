"""Token ids of whole texts, with a word cache in front of the tokenizer.

The tokenizers read here lower-case texts and never join characters across white space, nor a
letter with a following full stop or comma.  So a text's ids are the ids of its words, one after
the other.  Words repeat far more often than texts do: each worker encodes a word once and looks
it up afterwards.  New words with other letters than a to z are encoded together, and their ids
are parted again at the tokens that end a word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that a worker keeps (about 200 bytes each); later ones are encoded once per ``TEXTS`` texts.
CACHED_WORDS = 300_000
#: Longer words aren't kept, so that one text without spaces can't fill the cache.
CACHED_WORD_CHARS = 64
#: Texts encoded at once.
TEXTS = 1024
#: What keeps a text from being taken apart at full stops and commas, or lower-cased first: a
#: mark before the stop, a capital that is lower-cased by its place, or the string of a special token.
WHOLE = re.compile(r"[.,](?<=[^\w \n][.,])(?:[ \n]|$)|[Σİ_]|<\|")
END_OF_WORD = "</w>"


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordCachedEncoder:
    """Encodes texts to little-endian 32-bit ids, word by word."""

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(END_OF_WORD)]] = True
        self.bytes_of = [i.to_bytes(4, "little") for i in range(len(self.ends_word))]
        self.cache: dict[str, bytes] = {"": b""}

    def _ascii(self, word: str) -> bytes:
        """Ids of a word of the letters a to z, which goes to the model as it is."""
        return b"".join([self.bytes_of[t.id] for t in self.tokenizer.model.tokenize(word)])

    def _each(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _together(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters alone, each of which ends at the first token that ends a word."""
        joined = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(joined[0].ids, "<u4")
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        if len(ends) != len(words):
            return self._each(words)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    @staticmethod
    def _words(text: str) -> list[str]:
        text = text.replace("\n", " ")
        if not WHOLE.search(text):
            text = (text.lower() + " ").replace(". ", " . ").replace(", ", " , ")
        return text.split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self._words(text) for text in texts]
        known = self.cache
        new = list(set().union(*split) - known.keys())
        other, plain = [], []
        for word in new:
            if not word.isalpha():
                other.append(word)
            elif word.isascii() and word.islower():
                known[word] = self._ascii(word)
            else:
                plain.append(word)
        known.update(zip(plain, self._together(plain)))
        known.update(zip(other, self._each(other)))
        encoded = [b"".join(map(known.__getitem__, words)) for words in split]
        full = len(known) > CACHED_WORDS
        for word in new:
            if full or len(word) > CACHED_WORD_CHARS:
                del known[word]
        return encoded


@lru_cache(1)
def shared_encoder(tokenizer_path: str) -> WordCachedEncoder:
    """The encoder of this worker process, whose words serve all tasks that run in it."""
    return WordCachedEncoder(tokenizer_path)


def tokenized(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``(doc_id, ids)``: each text's ids and ``end_id`` as little-endian 32-bit integers.

    Reads ``doc_id`` and ``text`` alone.  A null or empty text has ``end_id`` alone.
    """
    end = int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                ids = [x + end for x in encoder.encode(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())],
                                                 names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")) \
        .mapInArrow(encode, "doc_id long, ids binary")
