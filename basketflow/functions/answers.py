"""Extract the response from model output and parse its recommendation blocks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split_part,
    struct,
    substring_index,
    transform,
    when,
)

from basketflow.functions.prompts import RESPONSE_MARKER
from basketflow.functions.text import strip

INLINE_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}&&[^\n]]*+"
REST_OF_LINE_PATTERN = r"(?>.*\P{IsWhite_Space})"
BLOCK_LINE_PATTERNS = (
    rf"[0-9]++\. (?>(.*?) - )({REST_OF_LINE_PATTERN})",
    rf"Description: ({REST_OF_LINE_PATTERN})",
    rf"Color: (?>(.*?), Available Sizes: )({REST_OF_LINE_PATTERN})",
    rf"Price: \$({REST_OF_LINE_PATTERN}?)",
    rf"Why: ({REST_OF_LINE_PATTERN})",
)
# Matches five consecutive lines, ignoring leading and trailing whitespace. Only a line feed terminates a line.
BLOCK_PATTERN = (
    rf"(?dm)^{INLINE_WHITESPACE_PATTERN}"
    + rf"{INLINE_WHITESPACE_PATTERN}\n{INLINE_WHITESPACE_PATTERN}".join(
        BLOCK_LINE_PATTERNS
    )
)
BLOCK_FIELDS = [
    "category",
    "sub_category",
    "description",
    "color",
    "sizes",
    "price",
    "reason",
]

# Responses contain no product ids, so these fields serve as the natural key.
ITEM_FIELDS = BLOCK_FIELDS[:3]


def count_response_markers(model_output: Column) -> Column:
    """Count occurrences of the response marker. Null input returns 0."""
    return coalesce(regexp_count(model_output, lit(rf"\Q{RESPONSE_MARKER}\E")), lit(0))


def extract_response(model_output: Column) -> Column:
    """Return the stripped text between the first response marker and the next marker or the end of the text.

    Text without a marker is returned unchanged.
    """
    response = strip(split_part(model_output, lit(RESPONSE_MARKER), lit(2)))
    return when(model_output.contains(RESPONSE_MARKER), response).otherwise(
        model_output
    )


def blocks(response: Column) -> Column:
    """Extract the text of each complete recommendation block, in order. A null response returns an empty array."""
    return regexp_extract_all(coalesce(response, lit("")), lit(BLOCK_PATTERN), 0)


def extract_block_field(block: Column, name: str) -> Column:
    """Extract a block field verbatim. The price is cast to decimal, or is null if it is not a plain amount."""
    # Fields never contain a line feed, so it is a safe delimiter. All fields share this subexpression, so Spark
    # evaluates the regex only once per block.
    fields = regexp_replace(
        block,
        BLOCK_PATTERN,
        "\n".join(f"${group + 1}" for group in range(len(BLOCK_FIELDS))),
    )
    text = substring_index(
        substring_index(fields, "\n", BLOCK_FIELDS.index(name) + 1), "\n", -1
    )
    if name == "price":
        amount = regexp_extract(
            replace(text, lit(",")), r"\A[0-9]{1,16}(?:\.[0-9]{1,2})?\z", 0
        )
        return amount.try_cast("decimal(18,2)").alias(name)
    return text.alias(name)


def items(block_texts: Column) -> Column:
    """Parse an array of blocks into (category, sub_category, description) structs."""
    return transform(
        block_texts,
        lambda block: struct(
            *(extract_block_field(block, name) for name in ITEM_FIELDS)
        ),
    )
