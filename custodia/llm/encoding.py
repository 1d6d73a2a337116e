"""Fast exact encoding with the tokenizers library."""

from __future__ import annotations

import json
import os
import re
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Unicode white space, as the tokenizers' own patterns see it.
_BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pieces that these tokenizers never join: a run of other characters with one
#: blank before it, or a run of blanks up to that one.
_PIECE = re.compile(f" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")
#: Letters that byte-level tokenizers keep together, and marks at which they always end a run of letters.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_MARKS = r"!-/:-@\[-`{-~"
#: Pieces that byte-level tokenizers never join, and those of them that they never split.
_BYTE_LEVEL_PIECE = re.compile(f" ?[{_LETTERS}]++(?![^{_MARKS}{_BLANK}])|{_PIECE.pattern}")
_WORD = re.compile(f" ?[{_LETTERS}]+")
#: Pieces remembered by a worker, some 150 bytes each.
REMEMBERED = 600_000
#: Characters of texts that are split together.
SPLIT_TOGETHER = 1 << 23

_encoders: dict[int, PieceEncoder] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of each piece.

    The result equals encoding the whole text, because the tokenizer splits at
    these places first. A text that holds a special token's string is encoded
    as a whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        parts = json.loads(definition)
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        self.byte_level = not parts["normalizer"] and plain.items() <= (parts["pre_tokenizer"] or {}).items() and parts["model"]["type"] == "BPE"
        letters = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: letters.pre_tokenize_str(chr(c))[0][0] for c in range(1, 256)}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _forget(self) -> None:
        """Make room when too many pieces are known. Frequent pieces are learnt early, so the first half stays."""
        if len(self.known) > REMEMBERED:
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))

    def ids(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers; a null text is empty."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return self._encode([text])[0]
        self._forget()
        pieces = _PIECE.findall(text)
        new = [p for p in dict.fromkeys(pieces) if p not in self.known]
        if new:
            self.known.update(zip(new, self._encode(new)))
        return b"".join(map(self.known.__getitem__, pieces))

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces of a byte-level tokenizer. Words need no more splitting and go straight to its model."""
        words = [p for p in pieces if _WORD.fullmatch(p)]
        spelt = "\n".join(words).translate(self.letters).split(self.letters[ord("\n")]) if words else []
        found = [[t.id for t in self.tokenizer.model.tokenize(w)] for w in spelt]
        ids = np.fromiter(chain.from_iterable(found), dtype="<u4").tobytes()
        ends = list(accumulate((4 * len(its) for its in found), initial=0))
        self.known.update(zip(words, map(ids.__getitem__, map(slice, ends, ends[1:]))))
        others = list(pieces.difference(words))
        self.known.update(zip(others, self._encode(others)))

    def _ids_of_parts(self, parts: list[str]) -> list[bytes]:
        self._forget()
        found = list(map(self.known.get, parts))
        missing = [i for i, ids in enumerate(found) if ids is None]
        pieces = [_BYTE_LEVEL_PIECE.findall(parts[i]) for i in missing]
        self._learn(set(chain.from_iterable(pieces)).difference(self.known))
        for i, its in zip(missing, pieces):
            found[i] = b"".join(map(self.known.__getitem__, its))
        return found

    def ids_of_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text, as `ids` finds them.

        Byte-level tokenizers never join a blank to a character before it that is
        not blank. So texts are cut before their blanks, and each different part is
        looked at once. Texts with blanks in a row are encoded on their own.
        """
        if not self.byte_level:
            return [np.frombuffer(self.ids(t), "<u4") for t in texts]
        out: list[np.ndarray] = []
        group = np.cumsum([len(t or "") for t in texts]) // SPLIT_TOGETHER
        for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
            out += self._ids_of_some([texts[i] or "" for i in some.tolist()])
        return out

    def _ids_of_some(self, texts: list[str]) -> list[np.ndarray]:
        alone = np.array([any(s in t for s in ("\0", *self.special)) for t in texts], dtype=bool)
        column = pa.array(["" if a else t for t, a in zip(texts, alone)], pa.large_string())
        cut = pc.split_pattern(pc.replace_substring(column, " ", "\0 "), "\0")
        coded = cut.flatten().dictionary_encode()
        found = self._ids_of_parts(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        in_a_row = pc.match_substring_regex(coded.dictionary, f"^ (?:[{_BLANK}]|\\z)").to_numpy(zero_copy_only=False)
        which, bounds = coded.indices.to_numpy(), cut.offsets.to_numpy().tolist()
        out = []
        for text, first, last, whole in zip(texts, bounds, bounds[1:], alone.tolist()):
            its = which[first:last]
            if whole or in_a_row[its].any():
                out.append(np.frombuffer(self.ids(text), "<u4"))
                continue
            taken = sizes[its]
            before = np.cumsum(taken) - taken
            out.append(ids[np.repeat(starts[its] - before, taken) + np.arange(taken.sum())])
        return out


def shared_encoder(spark: SparkSession, path: str):
    """A function for tasks that returns the worker's encoder for a tokenizer file.

    The driver reads the file, so executors need no copy of it.
    """
    with open(path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encoder() -> PieceEncoder:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        key = hash(definition.value)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = PieceEncoder(definition.value)
        return _encoders[key]

    return encoder
