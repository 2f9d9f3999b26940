"""Public subword tokenizers, and places where a text may be cut for them.

Tokenizer files lie in a folder that every machine has; without an argument it
is the one that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How byte-level tokenizers part a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters searched back for the start of a word.
LONGEST_WORD = 1_000
#: Characters tokenized at once; a tokenizer holds many bytes for each.
STRETCH = 20_000


def tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_level_tokenizer(folder: str | None = None) -> Encoding:
    """The byte-level tokenizer, with no special tokens.

    Ids follow the order of merges, so they serve as ranks: this gives the ids
    of the tokenizers library in a fifth of its time.
    """
    with open(tokenizer_file(folder, BYTE_LEVEL), encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    # The vocabulary writes bytes that are printable Latin-1 characters as
    # these, the others as characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if all(map(byte_of.__contains__, token))}
    return Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def piece_tokenizer(folder: str | None = None) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_file(folder, PIECES))


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id, with U+2581 as space and <0xHH> as a byte."""
    return [bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i in range(pieces.vocab_size()) for piece in [pieces.id_to_piece(i)]]


def _parts_words(text: str, place: int) -> bool:
    """Whether one space between two words lies here.

    No token of either tokenizer reaches across such a place, so both sides may
    be tokenized alone.
    """
    return (0 < place < len(text) - 1 and text[place] == " "
            and not text[place - 1].isspace() and not text[place + 1].isspace())


def word_start(text: str, at: int) -> int:
    """The first place from ``at`` on that parts words, or the end of the text."""
    return next((place for place in range(at, len(text)) if _parts_words(text, place)), len(text))


def last_word_start(text: str, at: int) -> int | None:
    """The last place up to ``at`` that parts words; None if that is further
    than LONGEST_WORD."""
    return next((place for place in range(at, max(0, at - LONGEST_WORD), -1) if _parts_words(text, place)), None)


def stretches(text: str, size: int) -> Iterator[str]:
    """Cut a text at word starts, each after ``size`` characters or more."""
    low = 0
    while len(text) - low > size:
        cut = word_start(text, low + size)
        yield text[low:cut]
        low = cut
    if low < len(text) or not text:
        yield text[low:]


def byte_level_ids(tokenizer: Encoding, text: str) -> np.ndarray:
    return np.concatenate([np.array(tokenizer.encode_ordinary(part), np.uint32) for part in stretches(text, STRETCH)])


def piece_ids(pieces: SentencePieceProcessor, text: str) -> np.ndarray:
    """Ids of a text that starts with a space, which the tokenizer adds itself."""
    return np.concatenate([np.array(pieces.encode(part[1:], num_threads=1), np.uint32) for part in stretches(text, STRETCH)])
