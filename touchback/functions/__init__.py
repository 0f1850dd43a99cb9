"""Column-level helpers built from Spark's native expressions."""

from touchback.functions.columns import (
    first_field,
    int_text,
    missing_name,
    seeded_hash,
)
