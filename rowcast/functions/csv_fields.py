"""SQL fragments for splitting raw CSV lines and strictly parsing their fields.

Fields are comma-separated and never trimmed. A field fully enclosed in double quotes may contain
commas. Spark's ``from_csv`` is unsuitable here: it needs the number of fields in advance and, like
a plain cast, accepts ``+1``, ``NaN`` or ``2024-1-5``.
"""

_INTEGER = "-?[0-9]+"

# Required format for each type, narrowest type first. Any text is a valid string.
TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": _INTEGER + "(?:[.][0-9]+)?(?:[eE][-+]?[0-9]+)?",
    "boolean": "(?i:true|false)",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_TYPE_BITS = {
    data_type: 1 << position for position, data_type in enumerate(TYPE_PATTERNS)
}

# Matches one field and its trailing comma; the capture group is the unquoted value.
_FIELD = '"?+((?<=")[^"]*+|[^,]*+)"?,'


def split_csv_fields(line: str) -> str:
    """Split a line into an array of unquoted fields. Lines without quotes skip the field regex."""
    return (
        f"""if(contains({line}, '"'), regexp_extract_all(concat({line}, ','), '{_FIELD}', 1), """
        f"split({line}, ','))"
    )


def count_fields(line: str) -> str:
    """Count the fields in a line without extracting their values."""
    stripped = (
        f"""if(contains({line}, '"'), regexp_replace({line}, '"[^"]*"', ''), {line})"""
    )
    return f"size(split({stripped}, ','))"


def parse_field(field: str, data_type: str) -> str:
    """Parse the field as ``data_type``, returning null if it is empty, malformed or out of range."""
    if data_type == "string":
        return f"nullif({field}, '')"
    return f"if({_matches_type_pattern(field, data_type)}, try_cast({field} AS {data_type}), NULL)"


def compatible_type_mask(field: str) -> str:
    """Return a bitmask of the types that can represent the field, or null if it is empty.

    Aggregating with ``bit_and`` gives the types compatible with a whole column. Numbers and dates
    sort before ':', so values at or above it only need checking against the boolean pattern.
    """
    int_bit, bigint_bit, double_bit, boolean_bit, date_bit = _TYPE_BITS.values()
    return f"""CASE
        WHEN {field} = '' THEN NULL
        WHEN {field} >= ':' THEN if({_matches_type_pattern(field, "boolean")}, {boolean_bit}, 0)
        WHEN {_matches_type_pattern(field, "int")} THEN CASE
            WHEN octet_length({field}) <= 9 THEN {int_bit | bigint_bit | double_bit}
            WHEN try_cast({field} AS bigint) IS NULL THEN {double_bit}
            WHEN try_cast({field} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1}
                THEN {int_bit | bigint_bit | double_bit}
            ELSE {bigint_bit | double_bit} END
        WHEN {_matches_type_pattern(field, "double")} THEN {double_bit}
        WHEN {parse_field(field, "date")} IS NOT NULL THEN {date_bit}
        ELSE 0 END"""


def narrowest_type(mask: str) -> str:
    """Return the name of the narrowest type in a mask from ``compatible_type_mask``."""
    cases = " ".join(
        f"WHEN {mask} & {bit} > 0 THEN '{name}'" for name, bit in _TYPE_BITS.items()
    )
    return f"CASE {cases} ELSE 'string' END"


def _matches_type_pattern(field: str, data_type: str) -> str:
    return rf"{field} RLIKE r'\A{TYPE_PATTERNS[data_type]}\z'"
