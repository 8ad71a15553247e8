"""Token counts and token ids of whole texts, by a tokenizer file.

A ``.json`` file is read by the tokenizers library and a ``.model`` file by
sentencepiece; what they return is what counts here.  No begin, end or other
special tokens are added, nothing is cut or padded, and special strings inside
a text are read as the library does by default.

**Batches.**  Texts are encoded in batches of about ``BATCH_BYTES``, whatever
their number of rows.  A byte-level tokenizer splits a text into words before
it merges bytes, so a text may be cut in front of a space that follows a
non-space character without changing a token.  Texts of such tokenizers are cut
at all of these places, however long they are, and each different piece is
encoded once per worker process while it is remembered; words repeat, so this saves most
of the work.  Texts with unusual white space are encoded as they are.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

BATCH_BYTES = 1 << 20
REMEMBERED = 400_000
DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, text_col: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every document.

    A null or empty text has no bytes and no tokens.  Rows are independent, so
    equal rows and ids, null ids and an empty table need no care.  Columns of
    ``docs`` with the names of the new ones are replaced.  The tokenizer file
    must be readable on every executor under the same path.
    """
    docs = docs.drop("n_bytes", "n_tokens", "over_limit")
    new = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        for batch in batches:
            for part, texts in by_bytes(batch, text_col):
                sizes = [len(t.encode()) for t in texts]
                counts = model.counts(texts)
                columns = [*part.columns, pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "n_bytes", "n_tokens", "over_limit"])

    return docs.mapInArrow(count, StructType(docs.schema.fields + new))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path()).drop("text")


def by_bytes(batch: pa.RecordBatch, text_col: str, size: int = BATCH_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch of rows into parts of about ``size`` bytes of text, with each part's texts."""
    column = batch.column(batch.schema.get_field_index(text_col))
    at = 0
    while at < len(batch):
        texts, total = [], 0
        while at + len(texts) < len(batch) and total < size:
            texts.append(column[at + len(texts)].as_py() or "")
            total += len(texts[-1])
        yield batch.slice(at, len(texts)), texts
        at += len(texts)


class Encoder:
    """A tokenizer with a memory of pieces."""

    def __init__(self, path: str):
        self.pieces: dict[str, bytes] = {}
        self.sizes: dict[str, int] = {}
        self.in_pieces = False
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: model.encode(texts, num_threads=1)
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        model.no_truncation()
        model.no_padding()
        self.encode = lambda texts: [x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)]
        with open(path, encoding="utf-8") as file:
            self.in_pieces = _cuts_at_spaces(json.load(file))
        if self.in_pieces:
            # A token that begins with a space, written as this letter, opens a piece.
            self.opens = np.zeros(model.get_vocab_size(), dtype=bool)
            self.opens[[i for token, i in model.get_vocab().items() if token[0] == "Ġ"]] = True

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        return self._each(texts, self.sizes, len, sum)

    def ids(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit numbers."""
        return self._each(texts, self.pieces, _packed, b"".join)

    def _each(self, texts: list[str], known: dict, of: Callable, total: Callable) -> list:
        if not self.in_pieces:
            return [of(ids) for ids in self.encode(texts)]
        split = [text.split(" ") for text in texts]
        self._learn(set(chain.from_iterable(pieces[1:] for pieces in split)), known)
        result = []
        for text, pieces, head in zip(texts, split, self.encode([pieces[0] for pieces in split]), strict=True):
            try:
                if pieces[0][-1:].isspace():
                    raise KeyError
                result.append(total(chain([of(head)], map(known.__getitem__, pieces[1:]))))
            except KeyError:  # some piece is empty or begins or ends with white space
                result.append(of(self.encode([text])[0]))
        return result

    def _learn(self, pieces: set[str], known: dict) -> None:
        """Encode and remember the pieces not seen before, all as one text."""
        if len(known) > REMEMBERED:  # frequent pieces are in this batch too, and stay
            kept = {x: known[x] for x in pieces & known.keys()}
            known.clear()
            known.update(kept)
        new = [x for x in pieces - known.keys() if x and not x[0].isspace() and not x[-1].isspace()]
        for at in range(0, len(new), 20_000):
            part = new[at : at + 20_000]
            ids = np.array(self.encode([" " + " ".join(part)])[0], dtype="<u4")
            bounds = np.append(np.flatnonzero(self.opens[ids]), len(ids))
            if known is self.sizes:
                values = np.diff(bounds).tolist()
            else:
                packed, cuts = ids.tobytes(), (4 * bounds).tolist()
                values = [packed[lo:hi] for lo, hi in pairwise(cuts)]
            known.update(zip(part, values, strict=True))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker process's encoder; later tasks of the process go on with its memory."""
    return Encoder(path)


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def _cuts_at_spaces(settings: dict) -> bool:
    """Whether the tokenizer is a byte-level one that never merges across the start of a word."""
    before = settings.get("pre_tokenizer") or {}
    plain = not settings.get("normalizer") and not settings.get("post_processor") and not settings["model"].get("dropout")
    words = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    return plain and words and not any(x["lstrip"] or x["rstrip"] or " " in x["content"] for x in settings.get("added_tokens", []))
