"""Byte-level BPE encoding and decoding as a tree reduction.

A text is cut in half until its parts are short, the parts are encoded, and neighbours
are joined going up. The tokens at a join may be wrong, as the cut may have split a word
or a pair that merges. A join therefore encodes a window around the boundary anew and
grows it until the tokens outside are certain. They are once both ends of the window lie
between a letter and a character that isn't one: no match of the split pattern crosses
such a place, the next match starts there whatever stands before, and BPE never merges
across matches. Without such a place the window grows to the whole of a half.

Joining is associative, so any tree gives the tokens of the whole text. Decoding
concatenates the bytes of both halves.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: The pattern whose matches are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters, or ids, of a part that is not cut any further.
LEAF = 2048


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _certain(text: str, at: int) -> bool:
    """Whether a match of the pattern ends before ``at`` and another starts there in any surroundings."""
    return text[at - 1].isalpha() and not text[at].isalpha()


class Tree:
    """Encodes texts by halves and decodes by halves."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = LEAF) -> None:
        self.coder, self.leaf = encoding(ranks), max(1, leaf)
        self.bytes = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text."""
        if len(text) <= self.leaf:
            return self.coder.encode_ordinary(text)
        middle = len(text) // 2
        return self.join(text[:middle], self.encode(text[:middle]), text[middle:], self.encode(text[middle:]))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Token ids of both texts together, from those of each."""
        low, high = len(left) - 1, 1
        while low > 0 and not _certain(left, low):
            low -= 1
        while high < len(right) and not _certain(right, high):
            high += 1
        low, keep, skip = max(0, low), len(left_ids), 0
        gone = len(left[low:].encode())
        while gone > 0:
            keep -= 1
            gone -= len(self.bytes[left_ids[keep]])
        gone = len(right[:high].encode())
        while gone > 0:
            gone -= len(self.bytes[right_ids[skip]])
            skip += 1
        return left_ids[:keep] + self.coder.encode_ordinary(left[low:] + right[:high]) + right_ids[skip:]

    def decode(self, ids: list[int]) -> bytes:
        """The text's bytes."""
        if len(ids) <= self.leaf:
            return b"".join([self.bytes[i] for i in ids])
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id and ids (array of ints) of every row of docs (doc_id, text); a null text is empty.

    Repeated rows and null ids stay. ``ranks`` travels to the tasks as one broadcast vocabulary file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree(shared.value)
        for batch in batches:
            ids = [np.array(tree.encode(text or ""), np.int32) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>")


def encoding_digests(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode every row of encoded (doc_id, ids): doc_id, n_tokens, ids_sha256 and decoded_sha256.

    The first digest is of the decimal ids joined by commas, the second of the decoded bytes.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree(shared.value)
        decimal = {rank: str(rank) for rank in tree.bytes}
        for batch in batches:
            column, rows = batch.column("ids"), ([], [], [])
            values, ends = column.values.to_numpy(), column.offsets.to_numpy()
            for start, end in zip(ends, ends[1:]):
                ids = values[start:end].tolist()
                rows[0].append(len(ids))
                rows[1].append(hashlib.sha256(",".join([decimal[i] for i in ids]).encode()).hexdigest())
                rows[2].append(hashlib.sha256(tree.decode(ids)).hexdigest())
            columns = [pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.string()), pa.array(rows[2], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        digest, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
