"""Helpers for checking token IDs and packed sequences against the reference tokenizer libraries."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import sentencepiece
import tokenizers

from barlake.llm.packing import TOKENIZER
from barlake.llm.vocabularies import load_vocabulary

cached_vocabulary = cache(load_vocabulary)


@cache
def library_encoder(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    if file.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def expected_pieces(rows, capacity=2048):
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array([*library_encoder(TOKENIZER)(text or ""), 1], "<u4")
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            pieces[doc_id, start, len(piece), zlib.crc32(piece), len(ids)] += 1
    return pieces


def assert_packed(result, rows, capacity=2048):
    """Assert that the packing is valid and return the fraction of sequence capacity used."""
    assert Counter(piece[:5] for piece in result) == expected_pieces(rows, capacity)
    sequence_lengths = defaultdict(int)
    for piece in sorted(result, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))
