"""Reusable DataFrame operators: de-duplication, top-k, row index, distribution summaries, sketches, size-checked
joins and JSON records to columns."""

from marketlens.operators.dedup import distinct_rows, latest_per_key, spread
from marketlens.operators.joins import fits_broadcast, join_small
from marketlens.operators.records import infer_types, records_to_table, scalar_variant_fields

__all__ = [
    "distinct_rows",
    "fits_broadcast",
    "infer_types",
    "join_small",
    "latest_per_key",
    "records_to_table",
    "scalar_variant_fields",
    "spread",
]
