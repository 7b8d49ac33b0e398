"""Fill-in-the-middle (FIM) transformation, implemented with a secondary sort.

Each text is split into prefix, middle and suffix, which are marked with sentinels and reordered so
that the middle comes last (Bavarian et al., "Efficient Training of Language Models to Fill in the
Middle", 2022). The parts are emitted as *pieces* of bounded size, keyed by document and output
position. Repartitioning by document and sorting within partitions orders the pieces so they can be
hashed incrementally. Restoration needs only that stream and its form: it rekeys each piece by its
original position and sorts again, without a second shuffle.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from tillpoints.llm.rows import map_rows, or_empty

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Output order of the prefix (0), middle (1) and suffix (2) for each form.
_LAYOUTS = {PSM: (0, 2, 1), SPM: (2, 0, 1)}

# Piece position = part index * stride + offset. The stride exceeds Spark's maximum string length.
_PART_STRIDE = 2**32

# Position of the header row, which holds the document's metadata and no text.
_HEADER_POSITION = -1
_METADATA_SCHEMA = "n long, form string, prefix_chars long, middle_chars long"

# Pieces are (position, text) pairs. A document is a (metadata, pieces) pair.
Pieces = Iterator[tuple[int, str]]
_Document = tuple[tuple, Pieces]


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings. All random choices are derived from the SHA-256 of ``<seed>:<doc_id>``.

    Attributes:
        percent: Percentage of texts to transform.
        suffix_first_percent: Percentage of transformed texts with the suffix before the prefix.
        sentinels: Tokens that mark the start of the prefix, middle and suffix.
        piece_units: Maximum code points per piece. Affects the plan but never the result.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    piece_units: int = 8192

    def __post_init__(self) -> None:
        if self.piece_units < 1:
            raise ValueError("a piece holds at least one code point")
        tokens = self.sentinels
        has_overlap = any(
            token[offset:].startswith(other) or other.startswith(token[offset:])
            for token in tokens
            for other in tokens
            for offset in range(token == other, len(token))
        )
        if len(set(tokens) - {""}) != 3 or has_overlap:
            raise ValueError(
                "three sentinels are needed, which cannot overlap in any text"
            )

    def cut(self, doc_id: object, text: str) -> tuple[str, int | None, int | None]:
        """Return a text's form, prefix length and middle length. Lengths are None if plain."""
        digest = hashlib.sha256(
            f"{self.seed}:{'' if doc_id is None else doc_id}".encode()
        ).digest()
        cut_a, cut_b, draw, order_draw = struct.unpack_from(">4I", digest)
        if (
            not text
            or draw % 100 >= self.percent
            or any(token in text for token in self.sentinels)
        ):
            return PLAIN, None, None
        start, end = sorted((cut_a % (len(text) + 1), cut_b % (len(text) + 1)))
        return (
            SPM if order_draw % 100 < self.suffix_first_percent else PSM,
            start,
            end - start,
        )

    def chunks(self, text: str, start: int, end: int, position: int = 0) -> Pieces:
        """Split ``text[start:end]`` into pieces, with positions starting at ``position``."""
        for offset in range(start, end, self.piece_units):
            yield position + offset - start, text[
                offset : min(offset + self.piece_units, end)
            ]

    def output_pieces(
        self, text: str, form: str, prefix_len: int | None, middle_len: int | None
    ) -> Pieces:
        """Yield a text's pieces in source order, each with its output position."""
        if form == PLAIN:
            yield from self.chunks(text, 0, len(text))
            return
        bounds = (0, prefix_len, prefix_len + middle_len, len(text))
        for part, sentinel in enumerate(self.sentinels):
            position = _LAYOUTS[form].index(part) * _PART_STRIDE
            pieces = self.chunks(text, bounds[part], bounds[part + 1], position)
            yield position, sentinel + next(pieces, (position, ""))[1]
            yield from pieces

    def original_pieces(self, output: Iterable[str], form: str) -> Pieces:
        """Parse a streamed output into pieces keyed by their position in the original text.

        A sentinel may span any number of output pieces. A missing sentinel raises ValueError.
        """
        pending = [] if form == PLAIN else list(_LAYOUTS[form])
        position, buffer = 0, ""
        for piece in output:
            buffer += piece
            while pending and self.sentinels[pending[0]] in buffer:
                before, _, buffer = buffer.partition(self.sentinels[pending[0]])
                if before:
                    yield position, before
                position = pending.pop(0) * _PART_STRIDE
            if len(buffer) >= self.piece_units:
                end = max(
                    len(buffer)
                    - (len(self.sentinels[pending[0]]) - 1 if pending else 0),
                    0,
                )
                yield position, buffer[:end]
                position, buffer = position + end, buffer[end:]
        if pending:
            raise ValueError(
                f"an output of the form {form} lacks its {self.sentinels[pending[0]]}"
            )
        yield position, buffer


def _columns(docs: DataFrame, metadata_schema: str) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {metadata_schema}"


def _piece_schema(header_schema: str) -> str:
    return f"serial long, position long, text string, facts struct<{header_schema}>"


def _split_and_sort_pieces(
    df: DataFrame, split: Callable[..., _Document], header_schema: str
) -> DataFrame:
    """Split each row into a header and pieces, sorted by document and position per partition."""

    def emit_pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shuffle_key, row_id, *values in rows:
            header, pieces = split(*values)
            yield shuffle_key, row_id, _HEADER_POSITION, None, header
            yield from (
                (shuffle_key, row_id, position, text, None) for position, text in pieces
            )

    # The generated row id distinguishes duplicate rows but can change on task retry, so it must not
    # be part of the shuffle key. Including the source partition id limits skew from duplicates.
    key = F.hash(spark_partition_id(), *df.columns)
    keyed_df = df.select(
        key.alias("route"), monotonically_increasing_id().alias("serial"), "*"
    )
    pieces = map_rows(
        keyed_df, emit_pieces, f"route int, {_piece_schema(header_schema)}"
    )
    return (
        pieces.repartition("route")
        .drop("route")
        .sortWithinPartitions("serial", "position")
    )


def _iter_documents(rows: Iterator[tuple]) -> Iterator[tuple[int, dict, Iterator[str]]]:
    """Group sorted rows by document and yield each one's row id, metadata and text stream."""
    for row_id, doc_rows in groupby(rows, itemgetter(0)):
        yield row_id, next(doc_rows)[3], map(itemgetter(2), doc_rows)


def _build_output_pieces(docs: DataFrame, config: InfillingConfig) -> DataFrame:
    def split_document(doc_id: object, text: str) -> _Document:
        split_spec = config.cut(doc_id, text)
        return (doc_id, len(text), *split_spec), config.output_pieces(text, *split_spec)

    df = docs.select("doc_id", or_empty("text").alias("text"))
    return _split_and_sort_pieces(df, split_document, _columns(docs, _METADATA_SCHEMA))


def _assemble_documents(pieces: DataFrame, header_schema: str) -> DataFrame:
    def concat_pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (*header.values(), "".join(texts))
            for _, header, texts in _iter_documents(rows)
        )

    return map_rows(pieces, concat_pieces, f"{header_schema}, text string")


def transform(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply the FIM transformation to each document.

    Returns ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` text.
    Lengths are in code points. A text stays plain, with null part lengths, if it is empty or null,
    contains a sentinel, or is not sampled. Equal split points give an empty middle. A null id is
    hashed as an empty string. Duplicate rows are preserved, empty input gives empty output, and
    other columns are ignored. Texts are never truncated and need about 5x their size in memory.
    """
    outputs = _assemble_documents(
        _build_output_pieces(docs, config), _columns(docs, _METADATA_SCHEMA)
    )
    return outputs.withColumnRenamed("text", "output")


def restore(
    outputs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Invert `transform` from ``output`` and ``form`` alone, returning ``doc_id`` and ``text``.

    A null output is treated as empty and a null form as plain. A missing sentinel fails the job.
    """

    def split_output(doc_id: object, form: str | None, output: str) -> _Document:
        stream = (text for _, text in config.chunks(output, 0, len(output)))
        return (doc_id, form), config.original_pieces(stream, form or PLAIN)

    schema = _columns(outputs, "form string")
    df = outputs.select("doc_id", "form", or_empty("output").alias("output"))
    return _assemble_documents(
        _split_and_sort_pieces(df, split_output, schema), schema
    ).drop("form")


def compute_digests(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Like `transform`, but return ``output_sha256`` and ``restored_sha256`` instead of the output.

    Use this to verify that a corpus round-trips. After a text is split, no task holds more than one
    batch of it in memory.
    """
    schema = _columns(docs, f"{_METADATA_SCHEMA}, output_sha256 string")

    def hash_stream(texts: Iterator[str], digest) -> Iterator[str]:
        for text in texts:
            digest.update(text.encode())
            yield text

    def hash_and_rekey(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row_id, header, texts in _iter_documents(rows):
            digest = hashlib.sha256()
            for position, text in config.original_pieces(
                hash_stream(texts, digest), header["form"]
            ):
                yield row_id, position, text, None
            yield row_id, _HEADER_POSITION, None, (*header.values(), digest.hexdigest())

    def hash_restored(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, header, texts in _iter_documents(rows):
            digest = hashlib.sha256()
            for text in texts:
                digest.update(text.encode())
            yield *header.values(), digest.hexdigest()

    rekeyed_df = map_rows(
        _build_output_pieces(docs, config), hash_and_rekey, _piece_schema(schema)
    )
    sorted_df = rekeyed_df.sortWithinPartitions("serial", "position")
    return map_rows(sorted_df, hash_restored, f"{schema}, restored_sha256 string")
