"""Byte-level BPE as a finite-state transducer, and streaming decoding.

BPE has two properties that allow reading from left to right. Every prefix of
a piece has one encoding, and a sequence of tokens is an encoding exactly when
each two neighbours are, which :meth:`MergeTransducer._stay_apart` decides
from the merges.  So the last token of a prefix is the one that stays apart from
the last token of the prefix before it, and the state is the last tokens of as
many prefixes as the longest token has bytes.  There are too many such states to
keep, and most serve one word only; what is kept is which tokens stay apart.

A token is emitted once every unfinished token starts after it, which is at
most the length of the longest token later, or when the piece ends.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.common import read_table, release_memory, text_bytes

# Splits a text into the pieces that are encoded separately: English clitics,
# words, numbers and other signs with a leading space, and white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pairs of tokens and pieces that one Python process keeps before it lets older ones go.
MAX_PAIRS = 200_000
MAX_PIECES = 150_000
# Bytes of a long piece after which finished tokens are emitted.
EMIT_EVERY = 4096
# Longer pieces are read prefix by prefix, so that no prefix has to ask for many others in turn.
SHORT_PIECE = 200
# Stands for the last token of a prefix that was not needed so far.
UNREAD = -1
# Bytes of packed ids that are decoded at a time.
DECODE_BYTES = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


class MergeTransducer:
    """Encodes pieces of bytes by merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # The lengths of tokens with the same three last bytes; others have two bytes at most.
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            if len(token) > 2:
                lengths.setdefault(token[-3:], {1, 2}).add(len(token))
        self.lengths = {ending: tuple(sorted(found, reverse=True)) for ending, found in lengths.items()}
        self._parts: dict[bytes, tuple[bytes, bytes]] = {}
        self._apart: dict[tuple[int | None, int], bool] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes ``token``."""
        found = self._parts.get(token)
        if found is None:
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                merges = [self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
                at = merges.index(min(merges))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self._parts[token] = found = parts[0], parts[1]
        return found

    def _spine(self, rank: int, right: bool) -> list[tuple[bytes, float]]:
        """The parts at one edge of a token while it forms, each with the rank of the merge that ends it."""
        part, ended = self.tokens[rank], math.inf
        found = [(part, ended)]
        while len(part) > 1:
            ended, part = self.ranks[part], self._halves(part)[right]
            found.append((part, ended))
        found.reverse()
        return found

    def _stay_apart(self, left: int | None, right: int) -> bool:
        """Whether merging the bytes of two tokens together gives these two tokens again.

        Follows the parts on both sides of the border while they grow.  They
        merge across it if that merge ranks before those that end either
        part; of equal merges the leftmost comes first.
        """
        if left is None:
            return True
        before, after = self._spine(left, True), self._spine(right, False)
        i = j = 0
        while True:
            (a, a_ended), (b, b_ended) = before[i], after[j]
            across = self.ranks.get(a + b, math.inf)
            if across < a_ended and across <= b_ended and across < math.inf:
                return False
            if a_ended == b_ended == math.inf:
                return True
            if a_ended <= b_ended:
                i += 1
            else:
                j += 1

    def encode(self, piece: bytes) -> list[int]:
        """The tokens of one piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self._apart) > MAX_PAIRS:
            self._apart.clear()
        out, newest = [], [None]
        for start in range(0, len(piece), EMIT_EVERY):
            # Bytes of tokens that are not settled, and of those that follow.
            held = len(newest) - 1
            part = piece[start - held:start + EMIT_EVERY]
            newest += [UNREAD] * (len(part) - held)
            if len(part) > SHORT_PIECE:
                for end in range(held + 1, len(part)):
                    self._last_token(part, end, newest)
            self._last_token(part, len(part), newest)
            if len(part) - held == EMIT_EVERY:
                out += self._settled(newest)
        return out + self._walk_back(newest, len(newest) - 1)

    def _last_token(self, piece: bytes, end: int, newest: list[int | None]) -> int:
        """The last token of the first ``end`` bytes, also kept in ``newest``.

        Reads only those shorter prefixes that a token could follow.
        """
        for size in self.lengths.get(piece[max(end - 3, 0):end], (2, 1)):
            if size > end:
                continue
            token = self.ranks.get(piece[end - size:end])
            if token is None:
                continue
            before = newest[end - size]
            if before == UNREAD:
                before = self._last_token(piece, end - size, newest)
            pair = before, token
            apart = self._apart.get(pair)
            if apart is None:
                apart = self._apart[pair] = self._stay_apart(*pair)
            if apart:
                newest[end] = token
                return token

    def _walk_back(self, newest: list[int | None], end: int) -> list[int]:
        tokens = []
        while end > 0:
            tokens.append(newest[end])
            end -= len(self.tokens[newest[end]])
        return tokens[::-1]

    def _settled(self, newest: list[int | None]) -> list[int]:
        """Take out the tokens that all encodings still possible have in common.

        The next token starts after one of the last prefixes, no further back
        than the longest token reaches.
        """
        borders = set(range(max(len(newest) - self.longest, 0), len(newest)))
        while len(borders) > 1:
            last = max(borders)
            borders.remove(last)
            borders.add(last - len(self.tokens[newest[last]]))
        end = borders.pop()
        tokens = self._walk_back(newest, end)
        del newest[:end]
        return tokens


class _Recent(dict):
    """Pieces met lately and their tokens, packed as little-endian 32-bit numbers."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        packed = self.older.get(text)
        if packed is None:
            packed = self.encode(text)
        if len(self) >= MAX_PIECES:
            self.older = dict(self)
            self.clear()
        self[text] = packed
        return packed


class ByteBpe:
    """Encodes texts to packed token ids and decodes them again."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split = regex.compile(PIECES).findall
        self.transducer = MergeTransducer(ranks)
        self.tokens = self.transducer.tokens
        self.pieces = _Recent(self._encode_piece)

    def _encode_piece(self, piece: str) -> bytes:
        tokens = self.transducer.encode(piece.encode())
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def decode_stream(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Text of packed ids that arrive in chunks, always in whole characters."""
        rest = b""
        for packed in chunks:
            rest += self.decode(packed)
            ready = len(rest) - unfinished_bytes(rest)
            yield rest[:ready].decode("utf-8", "replace")
            rest = rest[ready:]
        if rest:
            yield rest.decode("utf-8", "replace")


def decoded_digest(coder: ByteBpe, packed: bytes) -> str:
    """SHA-256 of the text of packed ids, decoded in chunks."""
    digest = hashlib.sha256()
    for text in coder.decode_stream(packed[k:k + DECODE_BYTES] for k in range(0, len(packed), DECODE_BYTES)):
        digest.update(text.encode())
    return digest.hexdigest()


def unfinished_bytes(data: bytes) -> int:
    """How many bytes at the end begin a UTF-8 character that is not complete.

    The state is the number of bytes still due; only the last four bytes can
    leave one open.
    """
    due = begun = 0
    for byte in data[-4:]:
        if due and byte & 0xC0 == 0x80:
            due, begun = due - 1, begun + 1
        else:
            due = 3 if byte >> 3 == 0x1E else 2 if byte >> 4 == 0xE else 1 if byte >> 5 == 6 else 0
            begun = 1
    return begun if due else 0


def encode_documents(documents: DataFrame, rank_file: str | None = None, with_ids: bool = False) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian 32-bit numbers) and ``decoded_sha256``, and with
    ``with_ids`` also ``token_ids``, the packed ids.  NULL texts count as
    empty and have no tokens; each repeated row gets a row; other columns are
    ignored.  The rank file, by default the one in the folder that the
    environment variable TOKENIZER_DIR names, is read where the job starts.
    """
    ranks = read_ranks(rank_file or default_rank_file())
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", token_ids binary" * with_ids

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        coder = ByteBpe(ranks)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                packed = [coder.encode(text.as_py().decode("utf-8", "replace")) for text in rows.column(1)]
                columns = [rows.column(0), pa.array([len(p) // 4 for p in packed], pa.int64()),
                           pa.array([hashlib.sha256(p).hexdigest() for p in packed]),
                           pa.array([decoded_digest(coder, p) for p in packed])]
                if with_ids:
                    columns.append(pa.array(packed, pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])
        # The coder and its cache refer to each other, so the next task would otherwise start with their memory taken.
        del coder
        release_memory()

    return documents.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(code, schema)


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document."""
    return encode_documents(read_table(spark, base_dir, "documents"))
