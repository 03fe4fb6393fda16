"""A vocabulary file of the tokenizers library, in the form in which it travels to the tasks."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast, SparkContext

from spillgate.llm import batches

ID_BYTES = 4
MAX_CACHED_WORDS = 500_000
MAX_CACHED_TOKENS = 8
TEXT_BATCH_SIZE = 4096

# The split pattern of word-level BPE vocabularies, which matches no white space.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
]
_WORDWISE_NORMALIZERS = [
    *({"type": name} for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# A word that the split pattern cuts into its letters and its punctuation, and that no byte mapping changes.
_PLAIN_WORD = re.compile(rb"([A-Za-z]+)([!#-&*,.:;?]*)")


def _remembered(make: Callable) -> property:
    """A property that is made once, and kept in the tokenizer's memory."""

    def value(tokenizer: Tokenizer) -> object:
        memory = tokenizer._shared.value if tokenizer._shared else vars(tokenizer)
        if make.__name__ not in memory:
            memory[make.__name__] = make(tokenizer)
        return memory[make.__name__]

    return property(value)


class Tokenizer:
    """Turns UTF-8 bytes into ids and back, without special tokens added, truncation or padding.

    Ids are packed as little-endian unsigned 32-bit numbers. Only the definition is pickled, so executors
    need no access to the file.
    """

    def __init__(self, definition: str, shared: Broadcast | None = None):
        self._definition = definition
        self._shared = shared

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple:
        return type(self), (self._definition, self._shared)

    def for_tasks(self, context: SparkContext) -> Tokenizer:
        """A copy that keeps its memory in a broadcast value, which a Python worker holds from task to task."""
        return type(self)(self._definition, context.broadcast({}))

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """The packed ids of each text. Where words are independent of each other, common ones are remembered."""
        if not self._is_wordwise:
            return self._encode_whole(texts)
        words, bounds = batches.split_words(
            pa.array(texts, pa.large_binary()).view(pa.large_string())
        )
        coded = words.view(pa.large_binary()).dictionary_encode()
        of_words = pa.array(
            self._encode_words(coded.dictionary.to_numpy(False).tolist()),
            pa.large_binary(),
        )
        data, ends = batches.raw_bytes(of_words.take(coded.indices))
        packed = data.tobytes()
        return [packed[start:end] for start, end in pairwise(ends[bounds].tolist())]

    def decode(self, encoded: Sequence[bytes]) -> pa.Array:
        """The text of each run of packed ids, special tokens included."""
        if self._library.decoder is not None:
            texts = (
                self._library.decode(
                    array("I", ids).tolist(), skip_special_tokens=False
                )
                for ids in encoded
            )
            return pa.array(texts, pa.string())
        # Without a decoder, the text is the tokens with spaces between them.
        data, bounds = batches.raw_bytes(pa.array(encoded, pa.large_binary()))
        tokens = self._tokens.take(data.view("<u4"))
        return pc.binary_join(
            pa.LargeListArray.from_arrays(bounds // ID_BYTES, tokens), " "
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        known = self._words
        encoded = list(map(known.get, words))
        missing = [place for place, ids in enumerate(encoded) if ids is None]
        for place, ids in zip(
            missing, self._encode_new([words[place] for place in missing])
        ):
            encoded[place] = ids
            if (
                len(known) < MAX_CACHED_WORDS
                and len(ids) <= MAX_CACHED_TOKENS * ID_BYTES
            ):
                known[words[place]] = ids
        return encoded

    def _encode_new(self, words: list[bytes]) -> Iterator[bytes]:
        """Plain words go straight to the merges, which take a third of the time of the library's whole pipeline."""
        plain = (
            list(map(_PLAIN_WORD.fullmatch, words))
            if self._only_lowers_plain_words
            else [None] * len(words)
        )
        others = iter(
            self._encode_whole([word for word, parts in zip(words, plain) if not parts])
        )
        merge = self._library.model.tokenize
        for parts in plain:
            if parts:
                tokens = merge(parts[1].lower().decode()) + (
                    merge(parts[2].decode()) if parts[2] else []
                )
                yield array("I", [token.id for token in tokens]).tobytes()
            else:
                yield next(others)

    def _encode_whole(self, texts: Sequence[bytes]) -> list[bytes]:
        packed = []
        for first in range(0, len(texts), TEXT_BATCH_SIZE):
            some = [
                text.decode(errors="replace")
                for text in texts[first : first + TEXT_BATCH_SIZE]
            ]
            encodings = self._library.encode_batch_fast(some, add_special_tokens=False)
            packed += [array("I", encoding.ids).tobytes() for encoding in encodings]
        return packed

    @_remembered
    def _words(self) -> dict[bytes, bytes]:
        return {}

    @_remembered
    def _library(self) -> tokenizers.Tokenizer:
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        library = tokenizers.Tokenizer.from_str(self._definition)
        library.no_truncation()
        library.no_padding()
        return library

    @_remembered
    def _tokens(self) -> pa.Array:
        count = max(self._library.get_vocab().values()) + 1
        return pa.array(map(self._library.id_to_token, range(count)), pa.string())

    @_remembered
    def _is_wordwise(self) -> bool:
        """Whether the definition proves that white space is dropped and that no step looks across it."""
        settings = json.loads(self._definition)
        first, *later = _pipeline_steps(settings["pre_tokenizer"], "pretokenizers") or [
            None
        ]
        return (
            first in _WORD_SPLITTERS
            and all(step["type"] == "ByteLevel" for step in later)
            and all(
                step in _WORDWISE_NORMALIZERS
                for step in _pipeline_steps(settings["normalizer"], "normalizers")
            )
            and all(
                token["content"].split() == [token["content"]]
                for token in settings["added_tokens"]
            )
        )

    @_remembered
    def _only_lowers_plain_words(self) -> bool:
        settings = json.loads(self._definition)
        first, *later = _pipeline_steps(settings["pre_tokenizer"], "pretokenizers")
        return (
            first == _WORD_SPLITTERS[0]
            and not any(
                step["add_prefix_space"] or step.get("use_regex", True)
                for step in later
            )
            and {"type": "Lowercase"}
            in _pipeline_steps(settings["normalizer"], "normalizers")
            and all("<" in token["content"] for token in settings["added_tokens"])
        )


def _pipeline_steps(setting: dict | None, key: str) -> list[dict]:
    return setting.get(key, [setting]) if setting else []
