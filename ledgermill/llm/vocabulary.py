"""Wrapper around a pretrained tokenizer, used by the tasks of the encoding and token counting jobs."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgermill.llm.batches import to_list_array

# Tokenizer pipeline steps whose output at any position depends only on a few surrounding characters.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_LOCAL_PRE_TOKENIZERS = [
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
]
_BPE_VARIANTS = ("dropout", "fuse_unk", "ignore_merges", "continuing_subword_prefix")

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(chr(code_point).encode()[-2:])
    for code_point in range(0x80, 0x3001)
    if chr(code_point).isspace()
]
_CACHE_BYTES = 12 << 20
_WORDS_PER_CALL = 8192


class Vocabulary:
    """A ``tokenizers`` library file, applied without added special tokens, truncation or padding.

    The file is read once on the driver and serialized with the tasks. A relative path is resolved
    against ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    ``is_local`` is true for plain BPE with pre-tokenization rules that need at most ``reach`` characters
    of context, apart from runs of combining marks. Only then can chunks of a text be encoded separately
    and concatenated without changing the result. With any other tokenizer, each text is encoded whole.
    """

    def __init__(self, path: str, folder: str | None = None) -> None:
        definition = json.loads(
            Path(folder or os.environ.get("TOKENIZER_DIR", ""), path).read_text("utf-8")
        )
        self.is_local = _is_local(definition)
        self.reach = 4 + max(
            (len(token["content"]) for token in definition["added_tokens"]), default=0
        )
        self._definition = json.dumps(
            definition | {"truncation": None, "padding": None, "post_processor": None}
        )
        self._forget_words()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    def ids_of(self, text: str) -> np.ndarray:
        """Return the token ids of a single text."""
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A bounded per-task cache avoids re-encoding repeated words."""
        if not self.is_local:
            return self._encode_each(texts)
        if self._words.nbytes > _CACHE_BYTES:
            self._forget_words()
        words, word_offsets = _split_before_spaces(texts)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_each(self._words[num_cached:])]
        )
        ids_by_word = self._word_ids.take(dict_encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets), ids_by_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, including special tokens. Out-of-vocabulary ids are skipped."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        is_valid = tokens.is_valid().to_numpy(zero_copy_only=False)
        lengths = np.bincount(
            pc.list_parent_indices(ids).to_numpy()[is_valid], minlength=len(ids)
        )
        if self.tokenizer.decoder is None:
            # Matches the library's output for a tokenizer without a decoder, at a tenth of the cost.
            return pc.binary_join(to_list_array(tokens.drop_null(), lengths), " ")
        id_lists = to_list_array(flat_ids[is_valid], lengths).to_pylist()
        return pa.array(
            self.tokenizer.decode_batch(id_lists, skip_special_tokens=False),
            pa.string(),
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        max_id = max(self.tokenizer.get_vocab().values())
        return pa.array(
            [self.tokenizer.id_to_token(token_id) for token_id in range(max_id + 1)],
            pa.string(),
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = (
                texts[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids += [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))


def _is_local(definition: dict) -> bool:
    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        steps = stage.get(steps_key, [stage]) if stage else []
        return [
            {name: value for name, value in step.items() if name != "trim_offsets"}
            for step in steps
        ]

    def is_literal(token: dict) -> bool:
        has_match_options = any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        return not has_match_options and not any(
            character.isspace() for character in token["content"]
        )

    model = definition["model"]
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in _BPE_VARIANTS)
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps(definition["normalizer"], "normalizers")
        )
        and get_steps(definition["pre_tokenizer"], "pretokenizers")
        in _LOCAL_PRE_TOKENIZERS
        and all(map(is_literal, definition["added_tokens"]))
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, with leading whitespace, and the index of each text's first word.

    Texts are split before each space or line feed that follows a non-whitespace character, which is
    always a word boundary for the local pre-tokenizers. The final index is the total word count.
    """
    texts = pa.concat_arrays([texts]).cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_starts = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_starts[-1])
    candidates = 2 + np.flatnonzero(
        ((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) & (data[1:-1] > ord(" "))
    )
    preceding_bytes = data[candidates - 2].astype(np.int32) << 8 | data[candidates - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = ~np.isin(
        preceding_bytes, _WIDE_SPACE_ENDINGS, kind="table"
    )
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return words, np.searchsorted(boundaries, text_starts)
