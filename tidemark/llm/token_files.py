"""Token ids in files that give any token without decoding its neighbours.

An id is cut into bytes. Level 0 holds every id's lowest byte; an id that needs more bytes has its
bit set in the level's bitmap and goes on in the next level. Where it stands there is the number
of bits set before it, which a directory of running counts, one for every ``BLOCK`` bits, gives in
constant time. These are directly addressable codes.

A file is a row of segments, each followed by ``MARK``. All numbers are little-endian. A segment is:

    magic      8 bytes, MAGIC
    n_docs     uint64
    n_tokens   uint64
    n_levels   uint64
    doc_id     int64 per document
    end        uint64 per document: tokens of the segment up to its end
    then for each level:
    n_codes    uint64
    codes      a byte per code, padded with zeros to a multiple of 8 bytes
    bitmap     a bit per code, lowest bit first, padded to whole blocks
    directory  uint64 per block: bits set before it
"""

from __future__ import annotations

import codecs
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidemark.llm.framed_files import read_files, write_frames
from tidemark.llm.units import UnitEncoder
from tidemark.llm.workers import keep
from tidemark.session import new_work_dir

MAGIC = b"TOKENDAC"
MARK = "SEGMENT\n"
BLOCK = 512
NO_DOC_ID = -(1 << 63)  # stands for a null doc_id
REMEMBERED_BYTES = 160_000_000  # of a worker's known units, some 800,000 words


def _level(codes: np.ndarray, goes_on: np.ndarray) -> bytes:
    padded = np.zeros(-(-len(codes) // BLOCK) * BLOCK, bool)
    padded[:len(codes)] = goes_on
    before = np.concatenate([[0], np.cumsum(padded.reshape(-1, BLOCK).sum(1))])[:-1]
    return b"".join([len(codes).to_bytes(8, "little"), codes.astype(np.uint8).tobytes(), bytes(-len(codes) % 8),
                     np.packbits(padded, bitorder="little").tobytes(), before.astype("<u8").tobytes()])


def pack_segment(doc_ids: list[int], ids: list[bytes]) -> bytes:
    """One segment of documents, whose ids come as little-endian 32-bit integers."""
    values = np.frombuffer(b"".join(ids), "<u4")
    ends = np.cumsum([len(part) // 4 for part in ids])
    levels = []
    rest = values
    while len(rest) or not levels:
        goes_on = rest > 255
        levels.append(_level(rest & 255, goes_on))
        rest = rest[goes_on] >> 8
    header = np.array([len(doc_ids), len(values), len(levels)], "<u8").tobytes()
    return b"".join([MAGIC, header, np.array(doc_ids, "<i8").tobytes(), ends.astype("<u8").tobytes(), *levels])


class Segment:
    """A segment over a buffer, of which only the parts that are asked for are touched."""

    def __init__(self, data: bytes | pa.Buffer, at: int = 0) -> None:
        if bytes(memoryview(data)[at:at + 8]) != MAGIC:
            raise ValueError("not a token segment")
        self.data, self.end = data, at + 8
        n_docs, self.n_tokens, n_levels = self._take("<u8", 3).tolist()
        self.doc_ids, self.ends = self._take("<i8", n_docs), self._take("<u8", n_docs).astype(np.int64)
        self.levels = []
        for _ in range(n_levels):
            n_codes = int(self._take("<u8", 1)[0])
            codes = self._take("<u1", n_codes)
            self.end += -n_codes % 8
            blocks = -(-n_codes // BLOCK)
            self.levels.append((codes, self._take("<u1", blocks * BLOCK // 8), self._take("<u8", blocks)))

    def _take(self, kind: str, count: int) -> np.ndarray:
        taken = np.frombuffer(self.data, kind, count, self.end)
        self.end += taken.nbytes
        return taken

    def token(self, place: int) -> int:
        """The id at one place of the segment, from one code of each level that it reaches."""
        if not 0 <= place < self.n_tokens:
            raise IndexError(place)
        value = 0
        for shift, (codes, bitmap, directory) in enumerate(self.levels):
            value |= int(codes[place]) << (8 * shift)
            if not bitmap[place // 8] >> (place % 8) & 1:
                return value
            block = place // BLOCK
            bits = int.from_bytes(bitmap[block * BLOCK // 8:place // 8 + 1].tobytes(), "little")
            place = int(directory[block]) + (bits & ((1 << place % BLOCK) - 1)).bit_count()
        return value

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``."""
        values = np.zeros(max(stop - start, 0), np.uint32)
        at = np.arange(len(values))
        for shift, (codes, bitmap, directory) in enumerate(self.levels):
            if not len(at):
                break
            values[at] |= codes[start:start + len(at)].astype(np.uint32) << np.uint32(8 * shift)
            block = start // BLOCK
            bits = np.unpackbits(bitmap[block * BLOCK // 8:-(-(start + len(at)) // 8)], bitorder="little")
            skipped = start - block * BLOCK
            next_start = int(directory[block]) + int(bits[:skipped].sum())
            at = at[bits[skipped:skipped + len(at)] > 0]
            start = next_start
        return values


def segments(content: bytes | pa.Buffer) -> Iterator[Segment]:
    """The segments of a whole file."""
    at = 0
    while at < memoryview(content).nbytes:
        segment = Segment(content, at)
        at = segment.end + len(MARK)
        if bytes(memoryview(content)[segment.end:at]) != MARK.encode():
            raise ValueError("a token file ends within a segment")
        yield segment


# For texts of these characters alone, the standard byte-level pattern can be written with plain classes.
_OTHER_CHARACTERS = re.compile(r"[^\t\n\r -~À-ÖØ-öø-ÿ]")
_PRE_TOKENS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[!-/:-@\[-`{-~]+|\s+(?!\S)|\s+")


def _split_units(text: str) -> list[str]:
    """Units of a byte-level pre-tokenizer: its own pieces, or for texts in other scripts, longer runs of them.

    Whatever the script, it starts anew at one space between two visible characters.
    """
    if "<|" not in text and not _OTHER_CHARACTERS.search(text):  # "<|" may begin a special token
        return _PRE_TOKENS.findall(text)
    parts = text.split(" ")
    units = [parts[0]]
    for part in parts[1:]:
        if part and not part[0].isspace() and units[-1] and not units[-1][-1].isspace():
            units.append(" " + part)
        else:
            units[-1] += " " + part
    return units


# Letters, digits or signs alone, which a byte-level pre-tokenizer never divides.
_WORD = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]+|[!-/:-@\[-`{-~]+)")


def _byte_signs() -> str:
    """The character that stands for each byte in a byte-level vocabulary."""
    signs = set(ByteLevel.alphabet())
    others = iter(sorted(sign for sign in signs if ord(sign) > 255))
    return "".join(chr(byte) if chr(byte) in signs else next(others) for byte in range(256))


def _unit_encoding(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """A function that gives the ids of units, each encoded as a text of its own.

    Words go straight to the tokenizer's model, which spares most of the time that a short text takes. Other units go
    through the whole tokenizer, and so do all if it changes texts first or has added tokens that words can hold.
    """
    model, signs = tokenizer.model, _byte_signs()
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    changes = tokenizer.normalizer is not None or tokenizer.pre_tokenizer.pre_tokenize_str("a")[0][0] != "a"
    whole = changes or " " in added or any(map(_WORD.fullmatch, added))
    packed = [i.to_bytes(4, "little") for i in range(max(tokenizer.get_vocab().values(), default=0) + 1)]

    def encode(units: list[str]) -> list[bytes]:
        words = [] if whole else list(filter(_WORD.fullmatch, units))
        spelt = codecs.charmap_decode("\n".join(words).encode(), "strict", signs)[0].split(signs[ord("\n")])
        found = {word: b"".join([packed[token.id] for token in model.tokenize(spelling)])
                 for word, spelling in zip(words, spelt)}
        rest = [unit for unit in units if unit not in found]
        for unit, encoding in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            found[unit] = b"".join([packed[i] for i in encoding.ids])
        return [found[unit] for unit in units]

    return encode


def _encoder(tokenizer_file: str) -> UnitEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    encode = _unit_encoding(Tokenizer.from_file(SparkFiles.get(tokenizer_file)))
    at_once = 10_000  # the library's results are large
    return UnitEncoder(_split_units, lambda units: (
        ids for i in range(0, len(units), at_once) for ids in encode(units[i:i + at_once])), REMEMBERED_BYTES)


def _encode_segments(tokenizer_file: str, end_id: int, tokens_per_segment: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = keep(("tokens", tokenizer_file), lambda: _encoder(tokenizer_file))
        end = end_id.to_bytes(4, "little")
        doc_ids: list[int] = []
        ids: list[bytes] = []
        size = 0
        packed = lambda: pa.RecordBatch.from_arrays([pa.array([pack_segment(doc_ids, ids)], pa.binary())], ["segment"])
        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column("text"))
            for key, found in zip(batch.column("doc_id").to_pylist(), encoder.ids(texts)):
                doc_ids.append(NO_DOC_ID if key is None else key)
                ids.append(found + end)
                size += len(found) // 4 + 1
                if size >= tokens_per_segment:
                    yield packed()
                    doc_ids, ids, size = [], [], 0
        if doc_ids:
            yield packed()

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                      end_id: int = 0, tokens_per_segment: int = 1_000_000, segments_per_file: int = 32) -> None:
    """Encode whole texts and write their ids, in ascending order of an integer key.

    ``end_id`` follows every document; null and empty texts have only it. Rows are range-partitioned
    by the key before they are encoded, and files hold consecutive ranges in the order of their
    names. A null key comes first. Rows with equal keys stay side by side, in no fixed order. The
    tokenizer's file must describe a byte-level pre-tokenizer with its standard pattern. It is sent
    to every executor once. An empty table writes no file with content.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    tokenizer_file = tokenizer_path.rsplit("/", 1)[-1]
    in_order = (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
                .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    packed = in_order.mapInArrow(_encode_segments(tokenizer_file, end_id, tokens_per_segment), "segment binary")
    write_frames(packed, "segment", path, MARK, segments_per_file)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(batch.column("file").to_pylist(), batch.column("content")):
            start = 0
            for segment in segments(content.as_buffer()):
                begins = np.concatenate([[0], segment.ends[:-1]]).astype(np.int64)
                values = segment.tokens(0, segment.n_tokens)
                sums = [zlib.crc32(values[a:b].astype("<u4").tobytes()) for a, b in zip(begins, segment.ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file] * len(sums)), pa.array(segment.doc_ids, mask=segment.doc_ids == NO_DOC_ID),
                     pa.array(start + begins), pa.array(segment.ends - begins), pa.array(sums, pa.int64())],
                    ["file", "doc_id", "start", "n_tokens", "ids_crc32"])
                start += segment.n_tokens


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [sum(segment.n_tokens for segment in segments(content.as_buffer())) for content in batch.column("content")]
        yield pa.RecordBatch.from_arrays([batch.column("file"), pa.array(sizes, pa.int64())], ["file", "size"])


def read_token_index(spark, path: str) -> DataFrame:
    """What the files under ``path`` hold: (doc_id, start, n_tokens, ids_crc32) per document.

    ``start`` counts the tokens of all documents before it, over all files. Only one row per file
    is gathered to add these up.
    """
    schema = "file string, doc_id long, start long, n_tokens long, ids_crc32 long"
    files = read_files(spark, path)
    found = files.mapInArrow(_describe, schema)
    sizes = files.mapInArrow(_count, "file string, size long")  # from the segments' headers
    # Names hold the partition's number and the file's number within it, both without leading zeros from some size on.
    number = lambda mark: F.regexp_extract("file", mark + "([0-9]+)", 1).cast("long")
    before = Window.orderBy(number("^part-"), number("-c")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return found.join(offsets, "file").select("doc_id", (F.col("start") + F.col("offset")).alias("start"),
                                              "n_tokens", "ids_crc32")


def document_tokens(spark, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of every document to files and describe what the files give back.

    The tokenizer is by default the byte-level one in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = new_work_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_index(spark, path)
