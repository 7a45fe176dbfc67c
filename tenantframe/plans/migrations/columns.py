"""Definitions of the columns added or replaced by the shared table's migrations."""

from tenantframe.functions.text import deterministic_id_sql
from tenantframe.operators.evolution import ColumnSwap
from tenantframe.sources.snapshot import Field
from tenantframe.sources.table import Table

# A 36-character identifier repeated 20 times and padded to 2000 characters.
FILLER_FIELD = Field(
    "filler",
    "string",
    default=f"repeat({deterministic_id_sql('filler', 'row_id')}, 20) || space(2000 - 20 * 36)",
)
ROW_TOKEN_FIELD = Field(
    "row_token", "string", default=deterministic_id_sql("row_token", "row_id")
)
CONTENT_LENGTH_FIELD = Field("content_length", "int", default="length(content_text)")
CONTENT_BYTES_FIELD = Field(
    "content_bytes", "bigint", default="octet_length(content_text)"
)

_IS_VALID_AMOUNT = r"amount_text RLIKE r'\A *-?[0-9]{1,15}(\.[0-9]{1,2})? *\z'"
_IS_VALID_REF_CODE = r"ref_code RLIKE r'\A[A-Za-z]+-[0-9]{5}\z'"


def build_amount_to_cents_swap(table: Table) -> ColumnSwap:
    """Build a column swap that converts string amounts such as '12.50' to integer cents."""
    cents_sql = f"CASE WHEN {_IS_VALID_AMOUNT} THEN CAST(CAST(trim(amount_text) AS decimal(17, 2)) * 100 AS bigint) END"
    return ColumnSwap(
        table,
        key="row_id",
        old=Field("amount_text", "string"),
        new=(Field("amount_cents", "bigint", computed=cents_sql),),
        backward="CAST(amount_cents * 0.01BD AS string)",
    )


def build_ref_code_split_swap(table: Table) -> ColumnSwap:
    """Build a column swap that splits codes such as 'RF-00182' into a prefix and a number.

    Codes in any other format are stored unchanged in the prefix.
    """
    return ColumnSwap(
        table,
        key="row_id",
        old=Field("ref_code", "string"),
        new=(
            Field(
                "ref_prefix",
                "string",
                computed=f"if({_IS_VALID_REF_CODE}, substring_index(ref_code, '-', 1), ref_code)",
            ),
            Field(
                "ref_number",
                "bigint",
                computed=f"if({_IS_VALID_REF_CODE}, CAST(right(ref_code, 5) AS bigint), NULL)",
            ),
        ),
        backward="ref_prefix || coalesce('-' || lpad(ref_number, greatest(5, length(ref_number)), '0'), '')",
    )
