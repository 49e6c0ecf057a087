"""Byte-pair encoding by backtracking over longest matches, and decoding by an offset table.

The usual encoder replays merges one by one. This one reads a word from left to
right and takes the longest token that starts at each position. A token may
follow another only if replaying the merges over both would leave the border
between them alone; that test depends on the two tokens only, so its answers
form a pair-compatibility table. If no token fits, the last one is taken back
and replaced by the next shorter one. The only sequence in which all neighbours
are compatible is the one that the merges give, so the result is exact, and as
dead ends are remembered the work is linear in the length of the word.

The vocabulary is a tokenizer file of the `tokenizers` library: byte-level BPE
with the library's usual splitting of a text into words. The file is read by
the driver and sent to tasks as text (a few MB), so executors need no copy.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces that start where a word starts and end where it ends; each can be encoded alone.
CHUNKS = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
#: Words as byte-level tokenizers split them: contractions, letters, digits, other signs, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Chunks whose ids a task remembers: up to twice as many, of which the half not used lately is forgotten.
MEMORY = 500_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others get the characters
    from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class Vocabulary:
    """Tokens, merges and derived tables of one tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        self.id_of = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of = {i: token for token, i in self.id_of.items()} | {i: s.encode() for s, i in self.special.items()}

        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made_at: dict[int, int] = {}
        self.compatible: dict[tuple[int, int], bool] = {}
        reachable = {i for token, i in self.id_of.items() if len(token) == 1}
        for k, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            left, right = (self.id_of[bytes(letters[c] for c in side)] for side in (left, right))
            self.rank[left, right] = k
            whole = self.id_of[self.bytes_of[left] + self.bytes_of[right]]
            if whole not in self.parts and {left, right} <= reachable and self._border_stays(left, right, until=k):
                self.parts[whole], self.made_at[whole] = (left, right), k
                reachable.add(whole)

        self.text_of = {i: self.bytes_of[i].decode("latin-1") for i in reachable}
        self.token_of = {token: i for i, token in self.text_of.items()}
        self.matcher = ahocorasick.Automaton()
        self.shorter: dict[int, int] = {}  # the longest other token that each token starts with
        for token, i in self.token_of.items():
            self.matcher.add_word(token, i)
            prefixes = (self.token_of.get(token[:n]) for n in range(len(token) - 1, 0, -1))
            self.shorter[i] = next((p for p in prefixes if p is not None), -1)
        self.matcher.make_automaton()

        size = max(self.bytes_of, default=-1) + 1
        tokens = [self.bytes_of.get(i, b"") for i in range(size)]
        self.blob = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens], dtype=np.int64)]).astype(np.int64)

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """The tokens that touch one edge of `token` while it is built, each with the merge that ends it."""
        ends = float("inf")
        while True:
            yield token, ends
            if token not in self.parts:
                return
            ends, token = self.made_at[token], self.parts[token][side]

    def _border_stays(self, left: int, right: int, until: float) -> bool:
        """Whether no merge before `until` joins the two tokens across their border.

        Where a merge could join either the border or the inside of a token,
        the leftmost place comes first.
        """
        for a, a_ends in self._edge(left, 1):
            for b, b_ends in self._edge(right, 0):
                at = self.rank.get((a, b))
                if at is not None and at < until and at < a_ends and at <= b_ends:
                    return False
        return True

    def fits(self, left: int, right: int) -> bool:
        """Whether `right` may follow `left` (an entry of the pair-compatibility table, filled on first use)."""
        pair = (left, right)
        known = self.compatible.get(pair)
        if known is None:
            known = self.compatible[pair] = self._border_stays(left, right, float("inf"))
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given as its UTF-8 bytes in Latin-1."""
        if word in self.token_of:
            return [self.token_of[word]]
        ids: list[int] = []
        dead: set[int] = set()  # places that cannot be reached, or from which no token fits
        at, token = 0, self._longest(word, 0)
        while at < len(word):
            while token >= 0 and (at + len(self.text_of[token]) in dead or ids and not self.fits(ids[-1], token)):
                token = self.shorter[token]
            if token >= 0:
                ids.append(token)
                at += len(self.text_of[token])
                token = self._longest(word, at) if at < len(word) else -1
            else:
                dead.add(at)
                last = ids.pop()
                at -= len(self.text_of[last])
                token = self.shorter[last]
        return ids

    def _longest(self, word: str, at: int) -> int:
        """The longest token that starts at a place; there is one, as every byte is a token."""
        return next(self.matcher.iter_long(word, at))[1]

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; ids that the vocabulary lacks give nothing, broken UTF-8 gives U+FFFD."""
        ids = ids[ids < len(self.offsets) - 1].astype(np.int64)
        start = self.offsets[ids]
        size = self.offsets[ids + 1] - start
        shift = np.repeat(start - (np.cumsum(size) - size), size)
        return self.blob[np.arange(len(shift)) + shift].tobytes().decode("utf-8", "replace")


class TextEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers; keeps the ids of chunks it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")").split if names else lambda text: [text]

    def _chunk(self, chunk: str) -> bytes:
        found = self.older.get(chunk)
        if found is None:
            # Letters alone, with or without a space before them, are one word.
            words = [chunk] if chunk.isalpha() or chunk[1:].isalpha() and chunk[0] == " " else WORDS.findall(chunk)
            encode = self.vocabulary.encode_word
            ids = [i for word in words for i in encode(word.encode().decode("latin-1"))]
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self.known) >= MEMORY:
            self.known, self.older = {}, self.known
        self.known[chunk] = found
        return found

    def encode(self, text: str | None) -> bytes:
        out: list[bytes] = []
        for k, part in enumerate(self.split_special(text or "")):
            if k % 2:
                out.append(np.array([self.vocabulary.special[part]], dtype="<u4").tobytes())
            else:
                out += [self.known.get(chunk) or self._chunk(chunk) for chunk in CHUNKS.findall(part)]
        return b"".join(out)


class LibraryEncoder:
    """The same ids from a compiled library, for jobs that need tokens rather than this encoder."""

    def __init__(self, vocabulary: Vocabulary):
        self.library = tiktoken.Encoding(
            "corpus", pat_str=WORDS.pattern, mergeable_ranks=vocabulary.id_of, special_tokens=vocabulary.special
        )
        self.own = TextEncoder(vocabulary)

    def encode(self, text: str | None) -> bytes:
        try:
            return self.library.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes()
        except ValueError:  # the library gives up on very long runs of white space
            return self.own.encode(text)


@lru_cache(maxsize=2)
def encoder_of(kind: type[TextEncoder] | type[LibraryEncoder], tokenizer_json: str) -> TextEncoder | LibraryEncoder:
    """An encoder whose tables and remembered chunks serve all tasks that one Python worker runs."""
    return kind(Vocabulary(tokenizer_json))


def read_tokenizer(path: str) -> str:
    """Content of a tokenizer file, read on the driver."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """`docs` with `ids` (binary, little-endian unsigned 32-bit) of every whole text and `decoded`, their text.

    A null or empty text has no ids and decodes to an empty text. Strings of
    special tokens become their ids, as the `tokenizers` library does by
    default. Existing columns named `ids` or `decoded` are replaced.
    """
    kept = docs.drop("ids", "decoded")
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(TextEncoder, shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [encoder.encode(t) for t in part.column(text).to_pylist()]
                decoded = [encoder.vocabulary.decode(np.frombuffer(i, dtype="<u4")) for i in ids]
                columns = [*part.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "ids", "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(run, f"{fields}, ids binary, decoded string")


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document (doc_id, text): the number of tokens, and SHA-256 of the ids and of the decoded text."""
    coded = encode_and_decode(docs.select("doc_id", "text"), tokenizer_path)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
