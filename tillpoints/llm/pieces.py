"""SentencePiece encoding and decoding of a corpus. Neither requires a shuffle.

Segmentation is implemented in `tillpoints.llm.viterbi` and matches the SentencePiece library's ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillpoints.llm.piece_model import PieceModel
from tillpoints.llm.rows import map_batches, map_texts, or_empty
from tillpoints.llm.viterbi import Encoder

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 * 1024 * 1024


def resolve_model_path(model_path: str | None = None) -> Path:
    """Return ``model_path``, defaulting to `DEFAULT_MODEL` in the ``TOKENIZER_DIR`` directory."""
    if not (model_path or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"name a model, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL}"
        )
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to be a SentencePiece model")
    return path


def _broadcast_model(spark: SparkSession, model_path: str | None) -> Broadcast:
    return spark.sparkContext.broadcast(
        {"model_file": resolve_model_path(model_path).read_bytes()}
    )


def _get_encoder(model_bc: Broadcast) -> Encoder:
    """Return the worker's encoder, cached on the broadcast value to reuse its state across tasks."""
    if "encoder" not in model_bc.value:
        model_bc.value["encoder"] = Encoder(PieceModel(model_bc.value["model_file"]))
    return model_bc.value["encoder"]


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize ``docs``, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip`` per row.

    The model is read on the driver (see `resolve_model_path`). ``round_trip`` indicates whether
    decoding the ids reproduces the text. It is true unless the text contains U+2581, which
    SentencePiece treats as a space. Ties between unigram paths go to the longer final piece, and
    ties between BPE merges go to the leftmost.

    Null or empty text produces no ids. No BOS or EOS id is added, and a literal ``<s>`` is ordinary
    text. Null ids and duplicate rows pass through, empty input returns no rows, and other columns
    are ignored. Texts are never truncated, and encoding uses about 30x the text size in memory.
    """
    model_bc = _broadcast_model(docs.sparkSession, model_path)

    def make_encode_fn() -> Callable[[str], tuple]:
        encoder = _get_encoder(model_bc)

        def encode_text(text: str) -> tuple:
            ids = encoder.encode(text)
            return (
                np.asarray(ids, np.int32),
                len(ids),
                encoder.model.decode(ids) == text,
            )

        return encode_text

    texts = docs.select("doc_id", or_empty("text").alias("text"))
    return map_texts(
        texts,
        ["text"],
        make_encode_fn,
        "ids array<int>, n_tokens long, round_trip boolean",
    )


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row of ``encoded`` (``doc_id``, ``ids``) to ``doc_id`` and ``text``.

    The text is null if ``ids`` is null or contains a null or out-of-vocabulary id. Duplicate
    rows pass through, and other columns are ignored.
    """
    model_bc = _broadcast_model(encoded.sparkSession, model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_bc.value["model_file"])
        valid_ids = frozenset(range(len(model)))
        for batch in batches:
            texts = [
                (
                    model.decode(ids)
                    if ids is not None and valid_ids.issuperset(ids)
                    else None
                )
                for ids in (row.as_py() for row in batch["ids"])
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            )

    token_ids = encoded.select("doc_id", "ids")
    schema = StructType([token_ids.schema["doc_id"], StructField("text", StringType())])
    return map_batches(token_ids, decode_batches, schema)
