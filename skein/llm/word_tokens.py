"""Fast exact token ids for tokenizers that never join text across a space.

Encoding whole texts repeats the same work for every common word. Here a text
is cut at spaces and newlines, each distinct chunk is encoded once per worker,
and a document's ids are the chunks' ids joined. This gives the ids of
``Tokenizer.encode`` exactly, because such tokenizers drop white space before
they look at anything else.
"""

from __future__ import annotations

import json
from itertools import islice

import numpy as np
import regex
from tokenizers import Tokenizer

CACHE_CHUNKS = 600_000


def _byte_characters() -> list[str]:
    """The printable stand-in that byte-level vocabularies use for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class ChunkEncoder:
    """Token ids as little-endian unsigned 32-bit bytes, with a bounded cache.

    The tokenizer file must drop white space in a split step. For chunks of
    Latin characters its normalising, splitting and byte mapping are done
    here, and only new pieces reach the merge model; all other chunks, and
    those that may hold an added token, go through the library's own encode.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        split, *rest = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if steps != ["NFC", "Replace", "Lowercase"] or not split.get("invert") \
                or [r["type"] for r in rest] != ["ByteLevel"]:
            raise ValueError("this encoder needs a lower-casing tokenizer that drops white space")
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.byte_map = dict(enumerate(_byte_characters()))
        self.chunks: dict[str, bytes] = {"": b""}
        self.known: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            mapped = piece.encode().decode("latin-1").translate(self.byte_map)
            ids = np.array([t.id for t in self.model.tokenize(mapped)], "<u4").tobytes()
            self.known[piece] = ids
        return ids

    def _chunk(self, chunk: str) -> bytes:
        if (chunk.isascii() or max(chunk) < "ɐ") and not any(t in chunk for t in self.added):
            return b"".join(map(self._piece, self.pieces(chunk.lower())))
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; null counts as empty."""
        words = (text or "").replace("\n", " ").split(" ")
        cached = self.chunks
        try:
            return b"".join(map(cached.__getitem__, words))
        except KeyError:
            for chunk in set(words).difference(cached):
                cached[chunk] = self._chunk(chunk)
            ids = b"".join(map(cached.__getitem__, words))
            for cache in (self.chunks, self.known):
                if len(cache) > CACHE_CHUNKS:  # forget the older half
                    for old in list(islice(cache, CACHE_CHUNKS // 2)):
                        del cache[old]
            cached[""] = b""
            return ids


_ENCODERS: dict[str, ChunkEncoder] = {}


def chunk_encoder(path: str) -> ChunkEncoder:
    """This worker process's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ChunkEncoder(path)
    return _ENCODERS[path]
