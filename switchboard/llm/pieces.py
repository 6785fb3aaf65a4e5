"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it covers, and decoding.

Text is normalised by longest-prefix matches in the character map compiled
into the model, recording which source bytes each normalised byte came from.
Pieces never span the start of a word, so each distinct word is segmented once
per batch and looked up afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from switchboard.session import small_batches

SPACE = "▁"  # stands for a space inside pieces
CACHED_WORDS = 600_000  # words kept per task before the cache starts anew
ROWS_OUT = 256  # rows per Arrow batch handed back, which bounds memory on long texts


class CharacterMap:
    """Longest-prefix replacement through a compiled character map (a double-array trie and its strings)."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob, dtype="<u4", count=size // 4, offset=4).tolist() if blob else []
        self.strings = blob[4 + size:]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Bytes matched at ``at`` and their replacement, or None."""
        if not self.units:
            return None
        found, node = None, self._children(0, self.units[0])
        for i in range(at, len(source)):
            node ^= source[i]
            if node >= len(self.units) or self.units[node] & 0x800000FF != source[i]:
                break
            unit = self.units[node]
            node = self._children(node, unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.strings[start:self.strings.index(b"\0", start)]
        return found

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << ((unit & 512) >> 6))


class PieceCodec:
    """Encodes and decodes texts with one SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.space = SPACE if rules.escape_whitespaces else " "
        rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces = b"", False, False
        self.segmenter = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.begin, self.end = self.segmenter.bos_id(), self.segmenter.eos_id()
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.surface, self.width = [], []
        for p in proto.pieces:
            if p.type == kinds.BYTE:
                self.surface.append(bytes([int(p.piece[3:-1], 16)]))
                self.width.append(1)
            elif p.type in (kinds.CONTROL, kinds.UNKNOWN):
                self.surface.append(proto.trainer_spec.unk_surface.encode() if p.type == kinds.UNKNOWN else b"")
                self.width.append(0)
            else:
                self.surface.append(p.piece.replace(SPACE, " ").encode())
                self.width.append(len(p.piece.encode()))
        self.width = np.array(self.width)
        self.source_width = np.array([len(s) if w else 0 for s, w in zip(self.surface, self.width)])
        # words can be segmented apart if no piece goes on over a space
        self.apart = self.space == SPACE and proto.trainer_spec.byte_fallback and not any(
            re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces)
        self.words: dict[str, bytes] = {}

    def plain(self, text: str) -> bool:
        """Whether normalising only turns spaces into their mark and adds one in front."""
        return not self.map.units and self.prefix and not self.squeeze and self.space == SPACE and SPACE not in text

    def normalised(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the source byte where it starts."""
        source, out, origin, at = text.encode(), bytearray(), [], 0
        mark = self.space.encode()
        if self.prefix and source:
            out += mark
            origin += [0] * len(mark)
        blank = bool(self.squeeze)
        while at < len(source):
            width = 1
            while at + width < len(source) and source[at + width] & 0xC0 == 0x80:
                width += 1
            width, new = self.map.longest(source, at) or (width, source[at:at + width])
            for part in re.findall(b" |[^ ]+", new):
                if part == b" " and blank and self.squeeze:
                    continue
                blank = part == b" "
                part = mark if blank else part
                out += part
                origin += [at] * len(part)
            at += width
        end = len(source)
        while self.squeeze and out.endswith(mark) and out:
            del out[-len(mark):]
            end = origin[-len(mark)]
            del origin[-len(mark):]
        return out.decode(), np.array([*origin, end])

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.words]
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words.clear()
            new = list(words)
        for w, ids in zip(new, self.segmenter.encode(new, num_threads=1) if new else []):
            self.words[w] = np.array(ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per text its ids, begin and end included, and the source byte where each piece ends."""
        plain = [self.plain(t) for t in texts]
        split = []
        for text, easy in zip(texts, plain):
            norm, origin = (SPACE + text.replace(" ", SPACE) if text else "", None) if easy else self.normalised(text)
            if not self.apart:
                units = [norm] if norm else []
            elif norm[:1] == SPACE and norm[-1] != SPACE and SPACE * 2 not in norm:
                units = norm.replace(SPACE, " " + SPACE).split(" ")[1:] if " " not in norm else [norm]
            else:
                units = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+$", norm)
            split.append((units, origin))
        self._learn({u for units, _ in split for u in units})
        for (units, origin), easy in zip(split, plain):
            ids = np.frombuffer(b"".join(map(self.words.__getitem__, units)), dtype="<u4")
            if easy:
                ends = np.cumsum(self.source_width[ids]) - 1
            else:
                ends = origin[np.minimum(np.cumsum(self.width[ids]), len(origin) - 1)]
            yield (np.concatenate([[self.begin], ids, [self.end]]).astype("<u4"),
                   np.concatenate([[0], ends, ends[-1:] if len(ends) else [0]]).astype("<u4"))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; the space put in front when encoding is taken off again."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.prefix and text[:1] == " " else text


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text; one row per input row.

    Returns the id column, ``ids`` and ``piece_ends`` (little-endian unsigned
    32-bit integers: the ids with begin and end, and for each the byte of the
    original text where its piece ends, a piece starting where the one before
    it ends) and ``decoded``, the text made from the ids. A null text counts as
    empty; other columns are left out. The model file is read once, where the
    job is planned, and must fit in memory.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(at, ROWS_OUT)
                texts = [t or "" for t in part.column(1).to_pylist()]
                rows = list(codec.encode(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([i.tobytes() for i, _ in rows], pa.binary()),
                     pa.array([e.tobytes() for _, e in rows], pa.binary()),
                     pa.array([codec.decode(i) for i, _ in rows], pa.string())],
                    ["id", "ids", "piece_ends", "decoded"])

    small_batches(docs.sparkSession)
    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(
        encode, f"id {kind}, ids binary, piece_ends binary, decoded string").withColumnRenamed("id", id_col)
