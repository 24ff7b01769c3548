"""Text embedding stage: pluggable embedders, retry policy and a batched Spark pass.

Texts are embedded in ``mapInPandas`` over distinct pending texts, so each
text is sent once per model however many rows share it.  The embedder is a
small picklable object; the default one is offline feature hashing, and a
hosted model plugs in by implementing :class:`Embedder`.
"""

from __future__ import annotations

import hashlib
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StringType, StructField, StructType

DEFAULT_MODEL = "text-embedding-3-small"
DEFAULT_DIM = 1536

# A task holds the vectors of about this many texts at a time: an Arrow batch of
# texts is small, but its vectors are not.
TEXTS_AT_ONCE = 256

EMBED_SCHEMA = StructType(
    [
        StructField("text_hash", StringType(), False),
        StructField("model", StringType(), False),
        StructField("status", StringType(), False),
        StructField("attempts", IntegerType(), False),
        StructField("embedding", ArrayType(FloatType()), True),
    ]
)

# The same with each vector in the column that takes less space: a vector that is
# mostly zeros is in ``sparse``, and ``embedding`` is NULL.
SPARSE = StructField("sparse", VectorUDT(), True)
PACKED_SCHEMA = StructType([*EMBED_SCHEMA, SPARSE])
_FLOATS = pa.list_(pa.float32())
_SPARSE = pa.struct([("type", pa.int8()), ("size", pa.int32()), ("indices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))])


def _packed(vectors: list[np.ndarray | None]) -> list[pa.Array]:
    """The columns ``embedding`` and ``sparse`` of some vectors."""
    dense, sparse = list(vectors), [None] * len(vectors)
    for i, vector in enumerate(vectors):
        if vector is not None and 3 * len(at := np.flatnonzero(vector)) < len(vector):
            dense[i] = None
            sparse[i] = {"type": 0, "size": len(vector), "indices": at.astype(np.int32), "values": vector[at].astype(np.float64)}
    return [pa.array(dense, _FLOATS), pa.array(sparse, _SPARSE)]


def unpacked(df: DataFrame) -> DataFrame:
    """``df`` with every vector whole in ``embedding``, without ``sparse``.

    Joins, shuffles and sorts move far less if they come before this.
    """
    filled = F.when(F.col("sparse").isNotNull(), vector_to_array("sparse", "float32")).otherwise(F.col("embedding"))
    return df.withColumn("embedding", filled).drop("sparse")


def text_hash(text: Column) -> Column:
    """SHA-256 hex of a text: the store key, with the model name."""
    return F.sha2(text, 256)


class RateLimitError(Exception):
    """The provider asked the caller to slow down; the call may be retried."""


class Embedder:
    """Text-to-vector provider.  Subclasses implement :meth:`embed`.

    A provider that takes several texts in one request sets ``batch`` and
    implements :meth:`embed_many` too.
    """

    batch: int = 1

    model: str = DEFAULT_MODEL
    dim: int = DEFAULT_DIM
    # The default provider receives newlines as spaces.
    flatten_newlines: bool = True

    def embed(self, text: str) -> np.ndarray:
        raise NotImplementedError

    def embed_many(self, texts: list[str]) -> list[np.ndarray]:
        return [self.embed(t) for t in texts]


_TOKEN = re.compile(r"\w+", re.UNICODE)
# An embedder remembers the hashes of about this many words.
KNOWN_WORDS = 200_000


@dataclass
class HashingEmbedder(Embedder):
    """Offline embedder: signed feature hashing of lower-cased word tokens, L2-normalised.

    Deterministic, so equal texts get equal vectors in any task.
    """

    model: str = DEFAULT_MODEL
    dim: int = DEFAULT_DIM
    flatten_newlines: bool = True
    _hashes: dict[str, int] = field(default_factory=dict, init=False, repr=False, compare=False)

    def _hash(self, word: str) -> int:
        if len(self._hashes) >= KNOWN_WORDS:
            self._hashes.clear()
        self._hashes[word] = h = int.from_bytes(hashlib.blake2b(word.encode("utf-8"), digest_size=8).digest(), "little")
        return h

    def embed(self, text: str) -> np.ndarray:
        v = np.zeros(self.dim, dtype=np.float64)
        for tok in _TOKEN.findall(text.lower()):
            h = self._hashes.get(tok) or self._hash(tok)
            v[h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
        n = np.linalg.norm(v)
        return (v / n if n else v).astype(np.float32)


@dataclass
class RetryPolicy:
    """Retry rate-limit errors only: ``attempts`` tries, waits growing exponentially within bounds."""

    attempts: int = 5
    min_wait: float = 1.0
    max_wait: float = 60.0
    multiplier: float = 1.0
    sleep: Callable[[float], None] = field(default=time.sleep, repr=False)

    def wait(self, attempt: int) -> float:
        """Seconds to wait after failed attempt number ``attempt`` (1-based)."""
        return min(self.max_wait, max(self.min_wait, self.multiplier * 2.0**attempt))


@dataclass
class RequestBudget:
    """At most ``per_second`` requests in any second, from ``callers`` tasks at a time.

    Each task keeps to its share by leaving a fixed time between its requests,
    so tasks need not know of each other.  Retries count as requests.  Turn off
    speculative execution, which would run a caller twice.
    """

    per_second: float
    callers: int = 4

    def pace(self) -> Callable[[], None]:
        """A function that a task calls before each request; it waits for the task's turn."""
        gap, due = self.callers / self.per_second, time.monotonic() + self.callers / self.per_second

        def turn() -> None:
            nonlocal due
            time.sleep(max(0.0, due - time.monotonic()))
            due = time.monotonic() + gap

        return turn


def _at_once() -> None:
    """No need to wait for a turn."""


def embed_one(embedder: Embedder, text: str | None, policy: RetryPolicy, turn: Callable[[], None] = _at_once):
    """(status, attempts, vector) for one text.

    'empty' for a missing or empty text (no call); 'ok' on success;
    'skipped' (no vector) when every attempt hit the rate limit; 'fallback'
    (zeros) for any other provider error.
    """
    if text is None or text == "":
        return "empty", 0, None
    payload = text.replace("\n", " ") if embedder.flatten_newlines else text
    for attempt in range(1, policy.attempts + 1):
        turn()
        try:
            return "ok", attempt, np.asarray(embedder.embed(payload), dtype=np.float32)
        except RateLimitError:
            if attempt == policy.attempts:
                return "skipped", attempt, None
            policy.sleep(policy.wait(attempt))
        except Exception:
            return "fallback", attempt, np.zeros(embedder.dim, dtype=np.float32)
    return "skipped", policy.attempts, None


def embed_batch(embedder: Embedder, texts: list[str | None], policy: RetryPolicy, turn: Callable[[], None] = _at_once) -> list[tuple]:
    """:func:`embed_one` for every text, with one request for all of them.

    If the request fails for another reason than the rate limit, the texts are
    sent one by one, so that only those at fault fall back.
    """
    asked = [i for i, t in enumerate(texts) if t]
    out: list[tuple] = [("empty", 0, None)] * len(texts)
    payloads = [texts[i].replace("\n", " ") if embedder.flatten_newlines else texts[i] for i in asked]
    for attempt in range(1, policy.attempts + 1) if asked else ():
        turn()
        try:
            found = [("ok", attempt, np.asarray(v, dtype=np.float32)) for v in embedder.embed_many(payloads)]
        except RateLimitError:
            found = [("skipped", attempt, None)] * len(asked)
            if attempt < policy.attempts:
                policy.sleep(policy.wait(attempt))
                continue
        except Exception:
            found = [embed_one(embedder, texts[i], policy, turn) for i in asked]
        for i, result in zip(asked, found, strict=True):
            out[i] = result
        break
    return out


def embed_texts(
    texts: DataFrame,
    embedder: Embedder | None = None,
    policy: RetryPolicy | None = None,
    text_col: str = "combined",
    budget: RequestBudget | None = None,
) -> DataFrame:
    """Embed each row's text once: (text_hash, model, status, attempts, embedding)."""
    return unpacked(embed_packed(texts, embedder, policy, text_col, budget)).select(*EMBED_SCHEMA.fieldNames())


def embed_packed(
    texts: DataFrame,
    embedder: Embedder | None = None,
    policy: RetryPolicy | None = None,
    text_col: str = "combined",
    budget: RequestBudget | None = None,
) -> DataFrame:
    """:func:`embed_texts` with packed vectors (``PACKED_SCHEMA``), for writing or joining.

    ``texts`` should already be distinct by text; the work is spread over
    its partitions in Arrow batches, or over the budget's callers if there is one.
    """
    emb = embedder or HashingEmbedder()
    pol = policy or RetryPolicy()
    src = texts.select(text_hash(F.col(text_col)).alias("text_hash"), F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = budget.pace() if budget else _at_once
        size = max(TEXTS_AT_ONCE // emb.batch, 1) * emb.batch
        for some in (batch.slice(at, size) for batch in batches for at in range(0, batch.num_rows, size)):
            hashes, sent = (column.to_pylist() for column in some.columns)
            if emb.batch > 1:
                rows = [r for at in range(0, len(sent), emb.batch) for r in embed_batch(emb, sent[at : at + emb.batch], pol, turn)]
            else:
                rows = [embed_one(emb, t, pol, turn) for t in sent]
            statuses, attempts, vectors = zip(*rows)
            columns = [
                pa.array([h or "" for h in hashes], pa.string()),
                pa.array([emb.model] * len(rows), pa.string()),
                pa.array(statuses, pa.string()),
                pa.array(attempts, pa.int32()),
                *_packed(vectors),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = PACKED_SCHEMA.fieldNames()
    return (src.repartition(budget.callers) if budget else src).mapInArrow(run, PACKED_SCHEMA)


def hourly_vector_mean(df: DataFrame, keys, vector_col: str = "embedding") -> DataFrame:
    """Element-wise mean of the non-NULL vectors per group, and how many there were.

    ``Summarizer`` aggregates whole vectors (no explode per element), merged
    partially before the shuffle.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    v = df.where(F.col(vector_col).isNotNull()).withColumn("_vec", array_to_vector(F.col(vector_col)))
    return v.groupBy(*keys).agg(
        vector_to_array(Summarizer.mean(F.col("_vec"))).alias(vector_col), F.count(F.lit(1)).alias("vectors")
    )


def expand_vector(df: DataFrame, vector_col: str, size: int, prefix: str = "emb_") -> DataFrame:
    """Numbered double columns for the first ``size`` elements of a vector column (NULL when absent)."""
    return df.withColumns({f"{prefix}{i}": F.get(F.col(vector_col), i).cast("double") for i in range(size)}).drop(vector_col)
