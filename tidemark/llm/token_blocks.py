"""Token ids of a corpus in compressed blocks.

A corpus is stored as Parquet rows, one per segment. A segment holds the ids
of whole documents, in ascending document order, cut into blocks of
``BLOCK_IDS`` ids. Each block is packed by patched frame of reference: the
block's least id is subtracted, the differences are written with just enough
bits for ``WIDTH_SHARE`` of them, and the few that need more go into an
exception list. ``block_starts`` gives the byte where each block begins, so a
reader can decode any block alone.

Bytes of a block: ids in it (uint32), least id (uint32), bits per id (uint32),
exceptions (uint32); the packed low bits; exception positions (uint32); the
exceptions' high bits (uint32). All numbers are little-endian.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table
from tidemark.llm.texts import as_list, flat_bytes, pieces, text_slices
from tidemark.session import fresh_dir, ship_package

BLOCK_IDS = 4096
WIDTH_SHARE = 0.99
REMEMBERED_PIECES = 400_000

_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_MARK = np.isin(np.arange(256), [*range(0x21, 0x7F)]) & ~_LETTER & ~np.isin(np.arange(256), [*range(48, 58)])

SEGMENTS = ("shard int, shard_offset bigint, doc_ids array<bigint>, lengths array<int>, "
            "block_starts array<int>, blocks binary")
READ_BACK = "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids_crc32 bigint"


def pack_block(ids: np.ndarray) -> bytes:
    """Encode up to ``BLOCK_IDS`` ids (at least one) as one block."""
    low = ids.min()
    rest = (ids - low).astype(np.uint32)
    width = int(np.partition(rest, at := int(np.ceil(WIDTH_SHARE * len(rest))) - 1)[at]).bit_length()
    over = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    wide = 16 if width <= 16 else 32
    bits = np.unpackbits(rest.astype(f">u{wide // 8}").view(np.uint8)).reshape(-1, wide)[:, wide - width:]
    return b"".join([np.array([len(ids), low, width, len(over)], "<u4").tobytes(), np.packbits(bits).tobytes(),
                     over.astype("<u4").tobytes(), (rest[over] >> np.uint32(width)).astype("<u4").tobytes()])


def unpack_block(block: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that begins at byte ``start``."""
    count, low, width, n_over = (int(x) for x in np.frombuffer(block, "<u4", 4, start))
    packed = (count * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(block, np.uint8, packed, start + 16), count=count * width)
    room = 16 if width <= 16 else 32
    wide = np.zeros((count, room), np.uint8)
    wide[:, room - width:] = bits.reshape(count, width)
    ids = np.packbits(wide.ravel()).view(f">u{room // 8}").astype(np.uint32)
    if n_over:
        at = np.frombuffer(block, "<u4", n_over, start + 16 + packed)
        ids[at] |= np.frombuffer(block, "<u4", n_over, start + 16 + packed + 4 * n_over) << np.uint32(width)
    return ids + np.uint32(low)


class PieceEncoder:
    """Token ids of many texts at once, encoding each distinct piece of text once.

    A byte-level vocabulary never joins a blank or a punctuation mark to the
    letters before it, so a text may be cut there and its pieces encoded
    apart. Cuts are made before a single space between two visible characters
    and before ASCII punctuation after a letter; visible characters are
    printable ASCII and Latin-1 letters, and everything else stays in one
    piece. The string of a special token gets that token's id, so it is never cut.
    """

    WORD = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+$"

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}
        shown = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.shown = {i: shown.pre_tokenize_str(chr(i))[0][0] for i in range(128) if i != 10}
        for lead in (0xC2, 0xC3):
            for i in range(0x80, 0xC0):
                both = shown.pre_tokenize_str(bytes([lead, i]).decode())[0][0]
                self.shown |= {lead: both[0], i: both[1]}

    def _learn(self, missing: list[bytes]) -> None:
        """Encode pieces not met before; single words skip the splitting and take only the vocabulary's merges."""
        whole = pc.match_substring_regex(pa.array(missing, pa.binary()).cast(pa.string()), self.WORD).to_pylist()
        merge = self.tokenizer.model.tokenize
        words = list(compress(missing, whole))
        shown = b"\n".join(words).decode("latin-1").translate(self.shown).split("\n")
        self.known.update((p, array("I", [t.id for t in merge(w)]).tobytes()) for p, w in zip(words, shown))
        others = [p for p, word in zip(missing, whole) if not word]
        found = self.tokenizer.encode_batch_fast([p.decode() for p in others], add_special_tokens=False)
        self.known.update((p, array("I", e.ids).tobytes()) for p, e in zip(others, found))

    def ids(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, ``end_id`` after each, and the offsets where each text's ids begin and end."""
        data, bounds = flat_bytes(texts)
        letter = _LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        letter_after = _LETTER[data] | (data == 0xC3)
        mark = _MARK[data]
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (data[1:-1] == 0x20) & (letter | mark)[:-2] & (letter_after | mark)[2:]
        cut[1:] |= mark[1:] & letter[:-1]
        whole = data.tobytes()
        for string in self.special:
            at = whole.find(string)
            while at >= 0:
                cut[at + 1:at + len(string)] = False
                at = whole.find(string, at + len(string))
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        encoded = pieces(data, starts).dictionary_encode()
        codes, distinct = encoded.indices.to_numpy(), as_list(encoded.dictionary)
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        self._learn([p for p in distinct if p not in self.known])
        own = [self.known[p] for p in distinct]
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
        table, table_at = np.frombuffer(b"".join(own), np.uint32), np.cumsum(sizes) - sizes
        piece_sizes = sizes[codes]
        piece_ends = np.concatenate([[0], np.cumsum(piece_sizes)])
        flat = table[np.arange(piece_ends[-1]) + np.repeat(table_at[codes] - piece_ends[:-1], piece_sizes)]
        ends = piece_ends[np.searchsorted(starts, bounds)]
        return np.insert(flat, ends[1:], end_id), ends + np.arange(len(ends))


_ENCODERS: dict[str, PieceEncoder] = {}


def _segments(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if tokenizer not in _ENCODERS:
        _ENCODERS[tokenizer] = PieceEncoder(tokenizer)
    shard, offset = TaskContext.get().partitionId(), 0
    for batch in text_slices(batches):
        ids, bounds = _ENCODERS[tokenizer].ids(batch.column("text"), end_id)
        blocks = [pack_block(ids[at:at + BLOCK_IDS]) for at in range(0, len(ids), BLOCK_IDS)]
        starts = np.cumsum([0, *map(len, blocks)])[:-1]
        rows = [[shard], [offset], [batch.column("doc_id").to_pylist()], [np.diff(bounds).tolist()],
                [starts.tolist()], [b"".join(blocks)]]
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(r, k) for r, k in zip(rows, kinds, strict=True)],
                                         ["shard", "shard_offset", "doc_ids", "lengths", "block_starts", "blocks"])
        offset += len(ids)


def encode_corpus(documents: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Segments of packed token ids for all documents, in ascending ``doc_id`` order over shards.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A
    null or empty text is the end id alone. Rows that share an id follow each
    other, ordered by a hash of their text; rows without an id come first. An
    empty table gives no segments. ``tokenizer`` is the path of a byte-level
    vocabulary file that every executor can read.
    """
    ship_package(documents.sparkSession)
    ordered = (documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    return ordered.mapInArrow(lambda batches: _segments(batches, tokenizer, end_id), SEGMENTS)


def _decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.concatenate([unpack_block(row["blocks"], at) for at in row["block_starts"]]).astype("<u4")
            ends = np.cumsum(row["lengths"], dtype=np.int64)
            starts = ends - row["lengths"]
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array([row["shard"]] * len(ends), pa.int32()),
                 pa.array(starts + row["shard_offset"], pa.int64()), pa.array(row["lengths"], pa.int64()),
                 pa.array(sums, pa.int64())], ["doc_id", "shard", "offset", "n_tokens", "ids_crc32"])


def read_corpus(segments: DataFrame) -> DataFrame:
    """Per document: the number of ids before it, how many it has, and the checksum of those decoded.

    ``start`` needs only one total per shard besides the segments themselves.
    """
    ship_package(segments.sparkSession)
    totals = (segments.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n))
                                            .alias("ids")))
    before = F.coalesce(F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = totals.select("shard", before.alias("before"))
    return (segments.mapInArrow(_decoded, READ_BACK).join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token blocks and describe what the files give back."""
    path = fresh_dir(spark, "token-blocks")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode_corpus(read_table(spark, data_dir, "documents"), vocabulary).write.parquet(path)
    return read_corpus(spark.read.schema(SEGMENTS).parquet(path))
