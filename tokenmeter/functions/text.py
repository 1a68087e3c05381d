"""Column expressions for names, payload text and JSON details."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tokenmeter.functions.arithmetic import floor_div

CHARACTERS_PER_TOKEN = 4


def is_named(name: Column) -> Column:
    """Return whether ``name`` is neither null nor empty."""
    return name.isNotNull() & (name != "")


def normalize_name(name: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters for typo detection.

    Identities are always matched exactly; the normalized form is only used to suggest corrections.
    """
    return F.translate(F.trim(name), ascii_uppercase, ascii_lowercase)


def estimate_token_count(length: Column) -> Column:
    """Estimate tokens for ``length`` code points using the usual characters-per-token heuristic."""
    return floor_div(length.cast("long") + 1, CHARACTERS_PER_TOKEN)


def json_object(**fields: Column) -> Column:
    """Serialize fields as a JSON object. Nulls are kept because a null limit means "no limit"."""
    record = F.struct(*(value.alias(key) for key, value in fields.items()))
    return F.to_json(record, {"ignoreNullFields": "false"})


def json_field(
    json_column: Column | str, key: str, data_type: str = "string"
) -> Column:
    """Extract a top-level JSON field, or null if it is missing or cannot be parsed or cast."""
    return F.try_variant_get(
        F.try_parse_json(json_column), f"$.{key}", "string"
    ).try_cast(data_type)
