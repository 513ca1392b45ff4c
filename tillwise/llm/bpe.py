"""Byte-level BPE encoding and decoding, in which a long text is shared among many tasks.

A text is cut into overlapping chunks, and each chunk is pre-tokenised from its own start. That start may lie
inside a pre-token, but the split pattern never looks back: from the first boundary on which two neighbours agree
in their overlap, both are right. The text is stitched at these seams, and the stretches between them are encoded
independently. Where a pre-token outlasts an overlap there is no seam, and the two stretches stay one.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.documents import make_text_udf, slice_batches, sanitise_text
from tillwise.llm.vocabulary import Vocabulary

# Pre-tokens: English contractions; letters, digits or other signs after an optional space; white space.
PRE_TOKENISE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A boundary this near the end of a chunk may exist only because the chunk ends there.
_BOUNDARY_MARGIN_CHARS = 3
_MIN_OVERLAP = 8
_SLICE_BYTES = 1 << 20
_DECODE_BATCH_SIZE = 256


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 1 << 16,
    overlap: int = 256,
) -> DataFrame:
    """The token `ids` of each document, beside its `doc_id`. They do not depend on `chunk_chars` or `overlap`.

    No string is treated as a special token. A null or empty text has no ids, and bytes that are not UTF-8 are read
    as U+FFFD. Rows with a null or repeated id are encoded like any other. Other columns are ignored, and an empty
    table gives no rows. The call itself reads `docs` until it finds a text of more than one chunk.
    """
    if not _MIN_OVERLAP <= overlap <= chunk_chars:
        raise ValueError(f"overlap must lie between {_MIN_OVERLAP} and chunk_chars")
    ids = make_text_udf(
        lambda texts: vocabulary.encode(pre_tokenise(texts)), "array<int>", _SLICE_BYTES
    )("text")
    texts = docs.select("doc_id", sanitise_text().alias("text"))
    is_one_chunk = (F.octet_length("text") <= chunk_chars) | (
        F.length("text") <= chunk_chars
    )
    short = texts.filter(is_one_chunk).select("doc_id", ids.alias("ids"))
    # Sharing long texts among tasks takes several shuffles, which cost time even without a row.
    if texts.filter(~is_one_chunk).isEmpty():
        return short

    # Equal rows are encoded once and repeated at the end.
    long = texts.filter(~is_one_chunk).groupBy(
        F.struct("doc_id", F.sha2("text", 256).alias("digest")).alias("row")
    )
    long = long.agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    stitched = long.join(_find_split_points(long, chunk_chars, overlap), "row", "left")
    cuts = F.concat(
        F.array(F.lit(0)), F.coalesce("seams", F.array()), F.array(F.length("text"))
    )
    stretches = _split_texts(
        stitched.select(
            F.struct("row.*", "copies").alias("row"), "text", cuts.alias("cuts")
        ),
        0,
    )
    parts = stretches.select("row", F.struct("start", ids.alias("ids")).alias("part"))
    joined = parts.groupBy("row").agg(
        F.flatten(F.sort_array(F.collect_list("part"))["ids"]).alias("ids")
    )
    repeated = joined.select(
        "row.doc_id", "ids", F.explode(F.sequence(F.lit(1), "row.copies")).alias("copy")
    )
    return short.unionByName(repeated.drop("copy"))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The bytes that an array of ids stands for; none for a null array. An unknown id fails the job."""

    def concatenate(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [decoded for _, decoded in decode_in_batches(rows, vocabulary)]
        )

    return F.arrow_udf(concatenate, "binary")(ids)


def decode_in_batches(
    rows: pa.ListArray, vocabulary: Vocabulary
) -> Iterator[tuple[pa.ListArray, pa.BinaryArray]]:
    """A few rows of ids at a time, with their bytes. This is for use inside a task."""
    for start in range(0, len(rows), _DECODE_BATCH_SIZE):
        part = rows[start : start + _DECODE_BATCH_SIZE]
        yield part, vocabulary.decode(part)


def pre_tokenise(texts: pa.Array) -> pa.ListArray:
    split = regex.compile(PRE_TOKENISE_PATTERN).findall
    return pa.array(
        [split(text, concurrent=False) for text in texts.to_pylist()],
        pa.list_(pa.string()),
    )


def find_overlap_boundaries(
    chunk: str, start: int, chunk_chars: int, overlap: int
) -> tuple[list[int], list[int]]:
    """The boundaries that could be seams, in the chunk's overlap with the one before and with the one after.

    A boundary behind white space is no seam, because how white space is split depends on what follows it.
    """
    pieces = regex.findall(PRE_TOKENISE_PATTERN, chunk, concurrent=False)
    ends = [
        end
        for end in accumulate(map(len, pieces))
        if end <= overlap or end >= chunk_chars
    ]
    sure = [
        end
        for end in ends
        if end < len(chunk) - _BOUNDARY_MARGIN_CHARS and not chunk[end - 1].isspace()
    ]
    return [start + end for end in sure if end <= overlap], [
        start + end for end in sure if end >= chunk_chars
    ]


def _find_split_points(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Each `row` with its sorted `seams`: per overlap, the first boundary that both chunks have found."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunks = zip(batch["text"].to_pylist(), batch["start"].to_pylist())
            heads, tails = zip(
                *(
                    find_overlap_boundaries(*chunk, chunk_chars, overlap)
                    for chunk in chunks
                )
            )
            found = [
                pa.array(boundaries, pa.list_(pa.int32()))
                for boundaries in (heads, tails)
            ]
            yield pa.record_batch(
                [batch["row"], batch["start"], *found], ["row", "start", "head", "tail"]
            )

    length = F.length("text")
    cuts = F.array_append(F.sequence(F.lit(0), length - 1, F.lit(chunk_chars)), length)
    chunks = _split_texts(texts.select("row", "text", cuts.alias("cuts")), overlap)
    found = chunks.mapInArrow(
        find,
        f"{chunks.select('row', 'start').schema.toDDL()}, head array<int>, tail array<int>",
    )
    sides = found.selectExpr(
        "row",
        f"stack(2, start, head, NULL, start + {chunk_chars}, NULL, tail) AS (at, a, b)",
    )
    agreed = sides.groupBy("row", "at").agg(
        F.array_min(F.array_intersect(F.max("a"), F.max("b"))).alias("seam")
    )
    return agreed.groupBy("row").agg(F.sort_array(F.collect_set("seam")).alias("seams"))


def _split_texts(texts: DataFrame, overlap: int) -> DataFrame:
    """Cut each `text` at its `cuts`, and deal the parts (`row`, `start`, `text`) out over the cluster."""
    schema = f"{texts.select('row').schema.toDDL()}, start int, text string"
    return texts.mapInArrow(
        partial(_split_text_batches, overlap=overlap), schema
    ).repartition("row", "start")


def _split_text_batches(
    batches: Iterator[pa.RecordBatch], overlap: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for index, (text, cuts) in enumerate(
            zip(batch["text"].to_pylist(), batch["cuts"].to_pylist())
        ):
            parts = pa.array(
                [text[start : end + overlap] for start, end in pairwise(cuts)],
                batch["text"].type,
            )
            columns = [
                batch["row"].take([index] * len(parts)),
                pa.array(cuts[:-1], pa.int32()),
                parts,
            ]
            yield pa.record_batch(columns, ["row", "start", "text"])
