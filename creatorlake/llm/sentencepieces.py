"""SentencePiece tokens of documents, each with the bytes of the original text that it stands for.

A model may replace characters before it looks for pieces: its compiled map is a trie of strings and
their replacements, of which the longest that matches is taken. Each byte of the normalised text
keeps the place that it came from, so that every piece is traced back to the text as it was.

Null texts count as empty. Empty texts have the end token alone, if one is asked for. Repeated rows
are encoded as often as they occur.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from creatorlake.llm.columns import with_text_columns
from creatorlake.sources.tables import table_path

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁".encode()
_USER_DEFINED, _BYTE = 4, 6
_KEY = np.arange(1, 256, dtype=np.int64)


class CharacterMap:
    """A model's compiled map: the size of a double-array trie, the trie, and the replacements.

    A node of the trie has a 32-bit unit: the byte that leads to it, where its children begin, and
    whether a string ends there. The unit of such an end is the place of the replacement.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.replacements = compiled[4 + size :]
        # Words can be looked up one by one if no string of the map holds a space.
        self.parts = re.compile(rb"(?s).+" if self._has_spaces() else rb"[^ ]+| +")
        self.replace = lru_cache(100_000)(self._replace)

    @staticmethod
    def _children(unit):
        return (unit >> 10) << ((unit >> 9 & 1) * 8)

    def _has_spaces(self) -> bool:
        units = np.array(self.units, np.int64)
        nodes = self._children(units[:1])
        while len(nodes):
            below = nodes[:, None] ^ _KEY
            real = below < len(units)
            real &= (units[np.where(real, below, 0)] & 0x800000FF) == _KEY
            if real[:, 31].any():
                return True
            nodes = below[real] ^ self._children(units[below[real]])
        return False

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest string of the map that ``text`` has at ``at``."""
        found, node = None, self._children(self.units[0])
        for to in range(at, len(text)):
            node ^= text[to]
            if node >= len(self.units) or self.units[node] & 0x800000FF != text[to]:
                break
            unit = self.units[node]
            node ^= self._children(unit)
            if unit >> 8 & 1:
                found = to + 1 - at, self.units[node] & 0x7FFFFFFF
        return found and (found[0], self.replacements[found[1] : self.replacements.index(b"\0", found[1])])

    def _replace(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and the place in ``text`` that each byte comes from."""
        out, places, at = [], [], 0
        while at < len(text):
            size = 1 if text[at] < 0x80 else 2 if text[at] < 0xE0 else 3 if text[at] < 0xF0 else 4
            size, new = self.longest(text, at) or (size, text[at : at + size])
            out.append(new)
            places += [at] * len(new)
            at += size
        return b"".join(out), np.array(places, np.int32)

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        parts = [(m.start(), *self.replace(m[0])) for m in self.parts.finditer(text)]
        places = [start + places for start, _, places in parts]
        return np.frombuffer(b"".join(new for _, new, _ in parts), np.uint8), np.concatenate([np.zeros(0, np.int32), *places])


class PieceEncoder:
    """Encodes texts as the library does with the same model, and keeps the pieces' places.

    Models must mark spaces at the start of words, spell unknown characters in bytes and have no
    pieces defined by their users, which are exempt from normalisation.
    """

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        spec, trainer = proto.normalizer_spec, proto.trainer_spec
        if trainer.treat_whitespace_as_suffix or not spec.escape_whitespaces or not trainer.byte_fallback:
            raise ValueError("only models that mark spaces at the start of words and have pieces for bytes are supported")
        if any(p.type == _USER_DEFINED for p in proto.pieces):
            raise ValueError("models with pieces defined by users are not supported")
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.dummy_prefix, self.collapse = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.is_byte = np.array([p.type == _BYTE for p in proto.pieces])
        self.sizes = np.where(self.is_byte, 1, [len(p.piece.encode()) for p in proto.pieces])
        # Texts reach the library normalised; it must not do that again.
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self.processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.end_id = self.processor.eos_id()

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text in which pieces are found, and where in ``text`` each of its bytes comes from."""
        if self.map:
            out, places = self.map(text)
        else:
            out, places = np.frombuffer(text, np.uint8), np.arange(len(text), dtype=np.int32)
        blank = out == 32
        if self.collapse:
            kept = ~(blank & np.append(True, blank[:-1])[: len(blank)])
            out, places, blank = out[kept], places[kept], blank[kept]
        if self.dummy_prefix and len(out):
            out, places, blank = np.append(np.uint8(32), out), np.append(places[:1], places), np.append(True, blank)
        places = np.append(np.repeat(places, np.where(blank, len(SPACE), 1)), np.int32(len(text)))
        normal = out.tobytes().replace(b" ", SPACE)
        while self.collapse and normal.endswith(SPACE):
            normal = normal[: -len(SPACE)]
        return normal, places

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where in ``text`` each piece begins and ends.

        Of a character spelled in bytes, the last piece has its place and the others are empty.
        """
        normal, places = self.normalise(text)
        ids = np.array(self.processor.encode(normal.decode()), np.int32)
        ends = np.cumsum(self.sizes[ids])
        starts = ends - self.sizes[ids]
        spelled = np.flatnonzero(self.is_byte[ids])
        if len(spelled):
            leads = np.flatnonzero((np.frombuffer(normal + b" ", np.uint8) & 0xC0) != 0x80)
            at = np.searchsorted(leads, starts[spelled], side="right")
            starts[spelled] = leads[at - 1]
            ends[spelled] = np.where(ends[spelled] == leads[at], leads[at], leads[at - 1])
        return ids, places[starts], places[ends]


_encoders: dict[int, PieceEncoder] = {}
_processors: dict[int, SentencePieceProcessor] = {}


def _shared_model(spark: SparkSession, model_file: str):
    with open(model_file, "rb") as f:
        model = f.read()
    return spark.sparkContext.broadcast(model), zlib.crc32(model)


def encode_pieces(docs: DataFrame, model_file: str, end_token: bool = True) -> DataFrame:
    """``docs`` with lists ``ids``, ``starts`` and ``ends``: tokens and their bytes in ``text``."""
    model, key = _shared_model(docs.sparkSession, model_file)

    def encode(texts: pa.Array, _) -> dict[str, pa.Array]:
        # Workers serve many tasks: what one has learnt about words helps the next.
        if key not in _encoders:
            _encoders[key] = PieceEncoder(model.value)
        encoder, found = _encoders[key], []
        for text in texts.cast(pa.large_binary()):
            text = text.as_py()
            pieces = encoder.encode(text)
            found.append([np.append(x, np.int32(last)) for x, last in zip(pieces, (encoder.end_id, len(text), len(text)))] if end_token else pieces)
        ends = np.cumsum([0, *(len(ids) for ids, _, _ in found)]).astype(np.int32)
        return {
            name: pa.ListArray.from_arrays(ends, np.concatenate(values))
            for name, values in zip(("ids", "starts", "ends"), zip(*found))
        }

    return with_text_columns(docs, "ids array<int>, starts array<int>, ends array<int>", encode)


def decode_pieces(tokens: DataFrame, model_file: str) -> DataFrame:
    """``tokens`` with ``text``, decoded from ``ids`` by the library; no ids give an empty text."""
    model, key = _shared_model(tokens.sparkSession, model_file)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        if key not in _processors:
            _processors[key] = SentencePieceProcessor(model_proto=model.value)
        return pa.array([_processors[key].decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in ids], pa.string())

    return tokens.withColumn("text", decode("ids"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checksums of all documents' tokens and of the texts decoded from them."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    return decode_pieces(encode_pieces(docs, model_file), model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
