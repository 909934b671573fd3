"""SentencePiece encoding that keeps each piece's place in the source, and decoding.

The text is normalised here, by the model's own compiled character map: at each
place the longest rule that fits is applied, and every normalised byte records the
source byte it came from. The library's segmenter then cuts the normalised text
into pieces, which the record projects back to byte spans of the original.

Pieces never reach over the start of a word in models that split at white space,
so words are segmented one by one and remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from array import array
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tidemark.llm.corpus import read_table, whole_text

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
#: Words a worker remembers before it starts anew, and the longest word it remembers.
REMEMBERED, LONGEST = 300_000, 64
#: Texts encoded at once.
BLOCK = 200


class Encoded(NamedTuple):
    ids: np.ndarray
    #: Byte offsets in the source's UTF-8 form, one for each id; begin and end ids span nothing.
    starts: np.ndarray
    ends: np.ndarray


class CharacterMap:
    """Normalisation rules: source strings and what replaces them."""

    def __init__(self, rules: dict[str, str]):
        self.rules = rules
        self.longest = max(map(len, rules), default=0)
        self.first = re.compile("[" + "".join(map(re.escape, sorted({k[0] for k in rules}))) + "]") if rules else None

    @classmethod
    def compiled(cls, data: bytes) -> CharacterMap:
        """The rules in a model's compiled map: a double-array trie, then the replacements."""
        if not data:
            return cls({})
        (size,) = struct.unpack_from("<I", data)
        units = np.frombuffer(data, "<u4", size // 4, 4).tolist()
        texts = data[4 + size :]
        rules, open_nodes = {}, [(0, b"")]
        while open_nodes:
            at, key = open_nodes.pop()
            unit = units[at]
            base = at ^ ((unit >> 10) << ((unit & 0x200) >> 6))
            if unit >> 8 & 1:
                start = units[base] & 0x7FFFFFFF
                rules[key.decode()] = texts[start : texts.index(b"\0", start)].decode()
            for byte in range(1, 256):
                child = base ^ byte
                if child < len(units) and units[child] & 0x800000FF == byte:
                    open_nodes.append((child, key + bytes([byte])))
        return cls(rules)

    def apply(self, text: str) -> list[tuple[str, int]]:
        """The text in parts: what each becomes, and its length in the source, or -1 for a part kept as it is."""
        parts, at, kept = [], 0, 0
        while self.first and (found := self.first.search(text, at)):
            at = found.start()
            for end in range(min(len(text), at + self.longest), at, -1):
                if (new := self.rules.get(text[at:end])) is not None:
                    parts += [(text[kept:at], -1), (new, len(text[at:end].encode()))]
                    at = kept = end
                    break
            else:
                at += 1
        return [*parts, (text[kept:], -1)]


class Codec:
    """Encodes and decodes with one model. It can be pickled to the executors."""

    def __init__(self, model: bytes):
        self.model = model
        self._load()

    def __getstate__(self) -> dict:
        return {"model": self.model}

    def __setstate__(self, state: dict) -> None:
        self.__init__(state["model"])

    def _load(self) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(self.model)
        spec = proto.normalizer_spec
        if not proto.trainer_spec.byte_fallback or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model must fall back to bytes and mark white space before words")
        self.prefix, self.squeeze, self.escape = spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces
        self.map = CharacterMap.compiled(spec.precompiled_charsmap)
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        pieces = [p.piece for p in proto.pieces]
        across = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self.words = re.compile(r".+" if across else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.S)
        #: Bytes of normalised text that each piece covers; a byte piece covers one.
        self.widths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        self.known: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text, and for each of its bytes and its end the source byte.

        No record is made where only single spaces changed: their places follow
        from the text itself.
        """
        if not text:
            return "", None
        space = SPACE if self.escape else " "
        if not self.map.rules and not self.squeeze:
            return (space if self.prefix else "") + text.replace(" ", space), None
        out, origin, at = [], [], 0
        for part, length in self.map.apply(text):
            for char in part:
                width = len(char.encode())
                out.append(char)
                origin.append((at, at + width) if length < 0 else (at, at + length))
                at += width if length < 0 else 0
            at += max(length, 0)
        if self.squeeze:
            keep = [i for i, c in enumerate(out) if c != " " or (i and out[i - 1] != " ")]
            while keep and out[keep[-1]] == " ":
                keep.pop()
            out, origin = [out[i] for i in keep], [origin[i] for i in keep]
        if self.prefix and out:
            out, origin = [" ", *out], [(origin[0][0],) * 2, *origin]
        out = [space if c == " " else c for c in out]
        starts = [a + min(i, b - a) for c, (a, b) in zip(out, origin) for i in range(len(c.encode()))]
        return "".join(out), np.array([*starts, origin[-1][1] if origin else 0])

    def encode(self, text: str) -> Encoded:
        return next(self.encode_all([text]))

    def encode_all(self, texts: list[str]) -> Iterator[Encoded]:
        """For each text its ids with begin and end, and the bytes of the source that each came from."""
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        normal = [self.normalise(t) for t in texts]
        words = [self.words.findall(n) for n, _ in normal]
        new = list(set().union(*words).difference(self.known))
        self.known.update((w, array("I", i).tobytes()) for w, i in zip(new, self.segmenter.encode(new, num_threads=1)))
        begin, end = (array("I", [i]).tobytes() for i in (self.plain.bos_id(), self.plain.eos_id()))
        for text, (changed, origin), parts in zip(texts, normal, words):
            ids = np.frombuffer(b"".join([begin, *map(self.known.__getitem__, parts), end]), "<u4")
            yield self._project(text, changed, origin, ids)
        for word in new:
            if len(word) > LONGEST:
                del self.known[word]

    def _project(self, text: str, normal: str, origin: np.ndarray | None, ids: np.ndarray) -> Encoded:
        widths = self.widths[ids]
        widths[[0, -1]] = 0
        if origin is None:
            # Each normalised byte came from one source byte, but for the spaces, whose mark is wider.
            codes = np.frombuffer(normal.encode(), np.uint8)
            step = np.ones(len(codes) + 1, np.int64)
            if self.escape:
                marks = np.flatnonzero(codes == 0xE2)
                marks = marks[(codes[marks + 1] == 0x96) & (codes[marks + 2] == 0x81)]
                real = np.flatnonzero(np.array([c == SPACE for c in text if c in (" ", SPACE)])) if SPACE in text else []
                marks = np.delete(marks, np.asarray(real, int) + int(self.prefix))
                step[marks + 1] = step[marks + 2] = 0
            if self.prefix and len(codes):
                step[0] = 0
            origin = np.concatenate([[0], np.cumsum(step)[:-1]])
        edges = np.concatenate([[0], np.cumsum(widths)])
        return Encoded(ids, origin[edges[:-1]], origin[edges[1:]])

    def decode(self, ids: np.ndarray) -> str:
        return self.plain.decode(ids.tolist())


def load_codec(model_file: str | None = None) -> Codec:
    """The codec of a model file; by default of the BPE model in the folder TOKENIZER_DIR names."""
    return Codec((Path(model_file) if model_file else Path(os.environ["TOKENIZER_DIR"]) / MODEL).read_bytes())


def encode_texts(docs: DataFrame, codec: Codec) -> DataFrame:
    """The columns of ``docs`` and a struct ``pieces``: ids, their start and end bytes in the text, and the text they decode to.

    A null text counts as empty and has only the begin and end ids. A column named
    ``pieces`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    @F.pandas_udf("ids array<int>, starts array<int>, ends array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = shared.value
        for texts in batches:
            for i in range(0, len(texts), BLOCK):  # small blocks, as pieces take more memory than text
                found = codec.encode_all(texts.iloc[i : i + BLOCK].tolist())
                rows = [(e.ids.astype(np.int32), e.starts.astype(np.int32), e.ends.astype(np.int32), codec.decode(e.ids)) for e in found]
                yield pd.DataFrame(rows, columns=["ids", "starts", "ends", "decoded"])

    return docs.withColumn("pieces", encode(whole_text(docs["text"])))


def encoding_report(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Per document, the number of ids and digests of the ids and of the text they decode to.

    ``covered_bytes`` adds up the spans of all pieces: the whole text's bytes.
    """
    docs = read_table(spark, tables, "documents")
    return encoding_digests(docs, load_codec(model_file)).select("doc_id", "digest.*")


def encoding_digests(docs: DataFrame, codec: Codec) -> DataFrame:
    """The columns of ``docs`` and a struct ``digest`` that stands for each text's encoding."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = shared.value
        for texts in batches:
            rows = []
            for found in (e for i in range(0, len(texts), BLOCK) for e in codec.encode_all(texts.iloc[i : i + BLOCK].tolist())):
                back = codec.decode(found.ids).encode()
                rows.append((len(found.ids), hashlib.sha256(found.ids.tobytes()).hexdigest(), hashlib.sha256(back).hexdigest(), int((found.ends - found.starts).sum())))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"])

    return docs.withColumn("digest", digest(whole_text(docs["text"])))
