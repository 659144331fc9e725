"""Pack documents into training sequences without splitting any document that fits in a single sequence.

See Ding et al., "Fewer truncations improve language modeling", 2024.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from videolake.llm.bins import pack
from videolake.llm.rows import pack_row_struct
from videolake.llm.tasks import map_rows
from videolake.llm.tokens import ID_TYPE, default_tokenizer_path, load_encoder
from videolake.operators.lookup import lookup_join
from videolake.storage.scratch import materialize

SEQUENCE_TOKENS = 2048
PIECES_PER_SHARD = 20_000


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split into pieces of `capacity` tokens; only the first may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (little-endian
    uint32). Null or empty text yields just `end_id`. All rows are processed, including duplicates and rows with a
    null id; other columns are ignored. The tokenizer file only needs to exist on the driver.
    """
    tokenizer_config = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_config)

    def tokenize(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = load_encoder(tokenizer_broadcast.value)
        end_token = np.array([end_id], ID_TYPE)
        for doc_id, text in rows:
            ids = np.concatenate(
                [encode((text or b"").decode(errors="replace")), end_token],
                dtype=ID_TYPE,
            )
            boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
            for piece, (start, end) in enumerate(pairwise(boundaries)):
                yield doc_id, piece, start, end - start, ids[start:end].tobytes()

    texts = docs.select("doc_id", col("text").cast("binary"))
    id_type = texts.schema[0].dataType.simpleString()
    return map_rows(
        texts,
        tokenize,
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` in that sequence, overwriting any columns with those names.

    Each sequence holds at most `capacity` contiguous tokens. Bin packing shuffles only the lengths: partial pieces
    are hash-partitioned into shards of about `pieces_per_shard`, so each shard reflects the corpus's length
    distribution. Pieces of equal length are packed in input order. Rows whose `length` is not between 1 and
    `capacity` are retained with nulls in both columns.
    """
    packing_columns = {"number": monotonically_increasing_id(), "length": col("length")}
    indexed_pieces = materialize(
        pack_row_struct(pieces, packing_columns, ("sequence_id", "offset"))
    )
    partial_pieces = indexed_pieces.filter(
        col("length").between(1, capacity - 1)
    ).select("number", "length")
    num_shards = max(1, -(-partial_pieces.count() // pieces_per_shard))

    def pack_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, shard in groupby(rows, itemgetter(2)):
            piece_ids, lengths, _ = zip(*shard)
            for bin_indices in pack(lengths, capacity):
                offset = 0
                for index in bin_indices:
                    yield piece_ids[index], piece_ids[bin_indices[0]], offset
                    offset += lengths[index]

    sharded = partial_pieces.withColumn(
        "shard", pmod(xxhash64("number"), lit(num_shards)).cast("int")
    )
    partitioned = sharded.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", "number"
    )
    assignments = materialize(
        map_rows(
            partitioned, pack_shards, "number bigint, sequence_id bigint, offset bigint"
        )
    )

    # A sequence takes the id of its first piece. A full-length piece forms its own sequence.
    is_full = col("length") == capacity
    return lookup_join(indexed_pieces, assignments, ["number"]).select(
        "row.*",
        when(is_full, col("number")).otherwise(col("sequence_id")).alias("sequence_id"),
        when(is_full, 0).otherwise(col("offset")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence: concatenated `ids`, plus `doc_ids` and `lengths` for masking."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences = (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
