"""Batch tokenization with public BPE vocabularies, matching the reference libraries' token ids.

A batch is split into words at spaces that no token can span. Only the distinct words, a fraction of
the text, are converted to symbols and merged.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from barlake.llm.pair_merging import REMOVED_SYMBOL, MergeRules, encode_pairs
from barlake.llm.ragged import unflatten_bytes, flatten_bytes, lengths_to_offsets
from barlake.shipping import register_module_by_value

register_module_by_value(__name__)

# Texts are tokenized in batches of this many bytes, which take about 25 times as much memory.
BATCH_BYTES = 4 << 20

_SPACE = ord(" ")
_SPACE_MARK = "▁"
_WHITESPACE_CHARS = [_SPACE_MARK, *filter(str.isspace, map(chr, range(0x3001)))]
# Flags the last UTF-8 byte of each whitespace character. A space after one may continue a run.
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256), [char.encode()[-1] for char in _WHITESPACE_CHARS]
)


class Vocabulary(ABC):
    """Tokenizes Arrow arrays of valid, non-null UTF-8 without adding BOS or EOS tokens."""

    rules: MergeRules

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        tokens, word_ids, offsets = self._tokenize_words(texts)
        return np.diff(lengths_to_offsets(np.diff(tokens.offsets)[word_ids])[offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        tokens, word_ids, offsets = self._tokenize_words(texts)
        ordered_tokens = tokens.take(word_ids)
        return (
            ordered_tokens.values.to_numpy(),
            ordered_tokens.offsets.to_numpy()[offsets],
        )

    def _tokenize_words(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the tokens of each distinct word, and the texts as a ragged array of word ids."""
        data, text_offsets = flatten_bytes(texts)
        boundaries = np.flatnonzero(self._word_edges(data, text_offsets))
        words = unflatten_bytes(data, boundaries).dictionary_encode()

        word_bytes, word_offsets = flatten_bytes(words.dictionary)
        symbols, is_start = self._spell(word_bytes, word_offsets)
        positions = np.flatnonzero(symbols != REMOVED_SYMBOL)
        merged = self.rules.apply(
            symbols[positions], np.flatnonzero(np.append(is_start[positions], True))
        )
        token_indices = np.flatnonzero(merged != REMOVED_SYMBOL)
        token_offsets = np.searchsorted(positions[token_indices], word_offsets)
        tokens = pa.LargeListArray.from_arrays(token_offsets, merged[token_indices])
        return (
            tokens,
            words.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    def _word_edges(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data == _SPACE)
        is_boundary[spaces] = ~_IS_WHITESPACE_END_BYTE[data[spaces - 1]]
        is_boundary[text_offsets] = True
        return is_boundary

    @abstractmethod
    def _spell(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each byte's initial symbol (or ``REMOVED_SYMBOL``) and a pre-token start mask."""


class PieceVocabulary(Vocabulary):
    """A SentencePiece BPE model with byte fallback and no normalisation except for spaces."""

    def __init__(self, path: Path) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        )
        ids = {model.id_to_piece(piece_id): piece_id for piece_id in normal_ids}
        _, ranks = np.unique(
            [-model.get_score(n) for n in ids.values()], return_inverse=True
        )
        self.rules = MergeRules(
            {
                (ids[piece[:split]], ids[piece[split:]]): (rank, ids[piece])
                for piece, rank in zip(ids, ranks.tolist(), strict=True)
                for split in range(1, len(piece))
                if piece[:split] in ids and piece[split:] in ids
            }
        )
        char_ids = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        char_ids[_SPACE] = ids[_SPACE_MARK]
        self._letter_ids = np.full(max(char_ids) + 2, REMOVED_SYMBOL, np.int32)
        self._letter_ids[list(char_ids)] = list(char_ids.values())
        self._byte_ids = np.array(
            [model[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )
        bigrams = {
            (ids[left], ids[right]) for piece in ids for left, right in pairwise(piece)
        }
        self._touching = pd.Index(encode_pairs(*np.array(sorted(bigrams)).T))

        probe = "  Tokenizers  disagree on ﬁne\tprint\n\U000e0100 "
        if self.encode(pa.array([probe]))[0].tolist() != model.encode(probe):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )

    def _tokenize_words(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        is_empty = pc.equal(pc.binary_length(texts), 0)
        return super()._tokenize_words(pc.if_else(is_empty, texts, prefixed))

    def _spell(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        code_points, positions = _decode_code_points(data)
        char_ids = self._letter_ids.take(code_points, mode="clip")
        is_known = char_ids != REMOVED_SYMBOL
        in_known_char = np.repeat(is_known, np.diff(positions, append=len(data)))
        symbols = np.where(in_known_char, REMOVED_SYMBOL, self._byte_ids[data])
        symbols[positions[is_known]] = char_ids[is_known]
        # No token can span a character bigram found in no piece. This also splits unspaced text.
        is_start = np.ones(len(data), bool)
        is_start[positions[1:]] = (
            self._touching.get_indexer(encode_pairs(char_ids[:-1], char_ids[1:])) < 0
        )
        is_start[offsets[:-1]] = True
        return symbols, is_start


class ByteVocabulary(Vocabulary):
    """A byte-level BPE model from the tokenizers library. Special tokens map to their own ids."""

    # Suffixes that the byte-level pre-tokenizer groups with a preceding apostrophe.
    _CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
    # One probe per character class: letter, digit, symbol. A character matching none is whitespace.
    _KIND_PROBES = "a1!"

    def __init__(self, path: Path) -> None:
        config = json.loads(path.read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        if config["normalizer"] or pre_tokenizer.get("type") != "ByteLevel":
            raise ValueError(
                f"{path} is not a byte-level BPE model without normalisation"
            )
        ids = model["vocab"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.rules = MergeRules(
            {
                (ids[left], ids[right]): (rank, ids[left + right])
                for rank, (left, right) in enumerate(merges)
            }
        )
        # Printable bytes map to themselves, and the rest to code points starting at 256.
        alphabet = set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        substitutes = map(chr, range(256, 512))
        chars = [
            chr(byte) if chr(byte) in alphabet else next(substitutes)
            for byte in range(256)
        ]
        self._byte_ids = np.array([ids[char] for char in chars], np.int32)
        self._special_ids = {
            t["content"].encode(): t["id"] for t in config["added_tokens"]
        }

        probe = " ".join(
            ["It's  1 café\n\n", *map(bytes.decode, self._special_ids), "end"]
        )
        expected = tokenizers.Tokenizer.from_file(str(path)).encode(
            probe, add_special_tokens=False
        )
        if self.encode(pa.array([probe]))[0].tolist() != expected.ids:
            raise ValueError(f"{path} uses options beyond plain byte-level BPE")

    def _word_edges(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = super()._word_edges(data, text_offsets)
        for match in self._specials(data, text_offsets):
            is_boundary[list(match.span())] = True
        return is_boundary

    def _spell(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        code_points, positions = _decode_code_points(data)
        is_start = np.zeros(len(data), bool)
        is_start[offsets[:-1]] = True
        is_start[positions] = self._pre_token_starts(
            code_points, np.append(is_start[positions], True)
        )
        symbols = self._byte_ids[data]
        for match in self._specials(data, offsets):
            symbols[match.start() : match.end()] = REMOVED_SYMBOL
            symbols[match.start()] = self._special_ids[match[0]]
        return symbols, is_start

    def _specials(self, data: np.ndarray, offsets: np.ndarray) -> list[re.Match]:
        """Find the special tokens within each row of a ragged array."""
        content = data.tobytes()
        present = sorted(
            (token for token in self._special_ids if token in content), reverse=True
        )
        if not present:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present)))
        spans = pairwise(offsets.tolist())
        return [match for span in spans for match in pattern.finditer(content, *span)]

    def _pre_token_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Mark pre-token starts, splitting on character class changes and contractions.

        A space attaches to the pre-token that follows it.
        """
        unique_points = np.flatnonzero(np.bincount(code_points, minlength=1))
        class_lookup = np.zeros(unique_points.max(initial=0) + 1, np.int8)
        class_lookup[unique_points] = [
            self._kind(chr(point)) for point in unique_points
        ]
        char_classes = class_lookup[code_points]
        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        is_whitespace = char_classes == len(self._KIND_PROBES)
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        )
        is_start[run_ends] = True
        is_start[run_ends[code_points[run_ends] == _SPACE] + 1] = False

        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in self._CONTRACTIONS:
            matches = apostrophes
            for offset, char in enumerate(suffix, start=1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(char)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start[:-1]

    def _kind(self, char: str) -> int:
        """Classify a character with the library's pre-tokenizer, to match its Unicode version."""
        split = tokenizers.pre_tokenizers.ByteLevel(
            add_prefix_space=False
        ).pre_tokenize_str
        is_same_class = [len(split(probe + char)) == 1 for probe in self._KIND_PROBES]
        return [*is_same_class, True].index(True)


def load_vocabulary(file: str, folder: str | None = None) -> Vocabulary:
    """Load a ``.model`` or ``.json`` vocabulary. A relative path is resolved against ``folder``.

    The folder defaults to the environment variable ``TOKENIZER_DIR``. Only the driver needs the
    file; executors receive the vocabulary's arrays with their tasks.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
    readers = {".model": PieceVocabulary, ".json": ByteVocabulary}
    if path.suffix not in readers:
        raise ValueError(f"{path} is neither a .model nor a .json file")
    return readers[path.suffix](path)


def _decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes into code points and their starting byte offsets."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
    return code_points, np.flatnonzero(data & 0xC0 != 0x80)
