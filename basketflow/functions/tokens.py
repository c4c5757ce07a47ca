"""Build fixed-length training inputs from arrays of token ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    array_size,
    concat,
    lit,
    transform,
    when,
)

IGNORED_LABEL = -100


def truncate_and_pad(ids: Column, length: int, pad_id: int) -> Column:
    """Truncate or right-pad ``ids`` to exactly ``length`` tokens."""
    return concat(
        F.slice(ids, 1, length), array_repeat(lit(pad_id), length - array_size(ids))
    )


def attention_mask(ids: Column, length: int) -> Column:
    """Return a mask with 1 for each token that ``truncate_and_pad`` keeps and 0 for padding."""
    return truncate_and_pad(array_repeat(lit(1), array_size(ids)), length, 0)


def mask_pad_id(input_ids: Column, pad_id: int) -> Column:
    """Build labels that exclude ``pad_id`` from the loss. If EOS is the pad token, real EOS tokens are masked too."""
    return transform(
        input_ids, lambda token: when(token == pad_id, IGNORED_LABEL).otherwise(token)
    )


def mask_padding(input_ids: Column, mask: Column) -> Column:
    """Build labels that exclude only the right padding from the loss, so the model can learn when to stop."""
    seq_len = array_size(array_remove(mask, 0))
    return concat(
        F.slice(input_ids, 1, seq_len),
        array_repeat(lit(IGNORED_LABEL), array_size(mask) - seq_len),
    )
