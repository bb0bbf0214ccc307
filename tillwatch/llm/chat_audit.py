"""Parse formatted conversations to verify a lossless round trip and audit the loss mask."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.batches import limit_batch_size
from tillwatch.llm.chat import INSTRUCTION_TEMPLATE, Template

_AUDIT_SCHEMA = """
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    n_violations long
"""
_ROWS_PER_BATCH = 4096


def _audit_conversation(turns: Iterable[dict], template: Template) -> dict:
    counts = dict.fromkeys(
        ["n_turns", "loss_chars", "formatted_chars", "n_violations"], 0
    )
    turns_hash, loss_hash = sha256(), sha256()

    def iter_formatted_turns() -> Iterator[str]:
        for turn in turns:
            counts["n_violations"] += turn["violation"] is not None
            for segment in turn["segments"]:
                counts["formatted_chars"] += len(segment["text"])
                if segment["loss"]:
                    unescaped = template.unescape(segment["text"])
                    counts["loss_chars"] += len(unescaped)
                    loss_hash.update(unescaped.encode())
            yield "".join(segment["text"] for segment in turn["segments"])

    for role, text in template.parse(iter_formatted_turns()):
        counts["n_turns"] += 1
        turns_hash.update(f"{role}\n{text}\n".encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def audit_conversations(
    formatted: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute per-conversation digests of the parsed turns and of the text included in the loss.

    Digests must be computed in order, so each conversation is streamed through a single task, one
    turn at a time.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (turn for batch in batches for turn in batch.to_pylist())
        results = (
            {"conv_id": conv_id, **_audit_conversation(conv_turns, template)}
            for conv_id, conv_turns in groupby(turns, key=lambda turn: turn["conv_id"])
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    limit_batch_size(formatted.sparkSession)
    sorted_turns = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_turns.select("conv_id", "segments", "violation").mapInArrow(
        audit_partition, schema
    )
