"""Strict, lossless JSON parsing, generated as Spark SQL strings so it can also be used in catalog views.

Spark's parsers stop after the first value, so they accept ``{"a": 1} and more``. To reject trailing
content, the input is parsed as the first element of an array, followed by its own hash as a sentinel.

They also convert numbers to doubles, which reformats ``1.50`` and rounds ``9007199254740993.0``.
Where that matters, each number is first *boxed*: replaced by an object that holds it as a string.

Input expressions are passed as SQL strings.
"""

_SENTINEL_KEY = "threadmart_seal"
_BOXED_NUMBER_KEY = "threadmart_number"

# From the end of the previous match, capture non-numeric text (including whole strings), then the next number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'
_NUMBER_PARTS = r"^-?([0-9]+)\.?([0-9]*)[eE]?(.*)"
_CONTAINER_START = r'^(\{["}]|\[([\[\]{"0-9-]|true|false|null))'
# Java's output format for a number parsed as a double, plus the 0 it produces for -0.
_RESERIALIZED_NUMBER = r'^(-?[0-9]+\.[0-9]+(E-?[0-9]+)?|"-?Infinity"|0)\z'
_MAX_RESERIALIZED_LENGTH = 25


def string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse(text: str, boxed: bool = False) -> str:
    """Parse ``text`` as a variant, optionally with ``boxed`` numbers; null unless it is exactly one JSON value."""
    wrapped = f"try_parse_json(concat('[', {box_numbers(text) if boxed else text}, ',', xxhash64({text}), ']'))"
    has_sentinel = f"try_variant_get(sealed, '$[1]', 'bigint') = xxhash64({text})"
    return let(
        "sealed", wrapped, f"if({has_sentinel}, variant_get(sealed, '$[0]'), NULL)"
    )


def at(value: str, path: str, as_type: str = "variant") -> str:
    """Extract the value at a path such as ``.data.children``; null if it is missing or cannot be cast."""
    return f"try_variant_get({value}, {string_literal('$' + path)}, '{as_type}')"


def parse_object(text: str, fields: str) -> str:
    """Parse directly into a struct of ``fields``; null unless ``text`` is a single object matching the schema.

    This is several times faster than ``parse``, but coerces any value in a string field to a string.
    """
    wrapped = f"""concat('{{"both":[', {text}, ',{{"{_SENTINEL_KEY}":', xxhash64({text}), '}}]}}')"""
    schema = f"both array<struct<{fields}, {_SENTINEL_KEY}: bigint>>, misfit string"
    strict_options = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
    options = f"map({strict_options}, 'columnNameOfCorruptRecord', 'misfit')"
    is_valid = f"sealed.misfit IS NULL AND get(sealed.both, 1).{_SENTINEL_KEY} = xxhash64({text})"
    return let(
        "sealed",
        f"from_json({wrapped}, '{schema}', {options})",
        f"if({is_valid}, sealed.both[0], NULL)",
    )


def may_be_reprinted(text: str) -> str:
    """Check whether a string from ``parse_object`` could be a reserialized object, array or number."""
    is_closed = f"(endswith({text}, '}}') OR endswith({text}, ']'))"
    is_container = f"{is_closed} AND left({text}, {len('[false')}) RLIKE {string_literal(_CONTAINER_START)}"
    could_be_number = (
        f"octet_length({text}) <= {_MAX_RESERIALIZED_LENGTH} AND {text} < ':'"
    )
    is_number = (
        f"{could_be_number} AND {text} RLIKE {string_literal(_RESERIALIZED_NUMBER)}"
    )
    return f"({is_container} OR {is_number})"


def may_be_rounded(text: str, key: str) -> str:
    """Check whether ``key`` holds a JSON number of up to twelve digits that could lose its fraction as a double."""
    long_fraction_or_exponent = r'"\s*+:\s*+-?[0-9]++(\.[0-9]{4}|[.0-9]*+[eE])'
    return f"{text} RLIKE {string_literal(key + long_fraction_or_exponent)}"


def box_numbers(text: str) -> str:
    """Wrap each number in an object as a string. The result is valid JSON if and only if ``text`` is."""
    return f"""regexp_replace({text}, {string_literal(_NEXT_NUMBER_PATTERN)}, '$1{{"{_BOXED_NUMBER_KEY}":"$2"}}')"""


def unbox_numbers(text: str) -> str:
    """Reverse ``box_numbers`` in JSON serialized by Spark."""
    boxed_pattern = rf'\{{"{_BOXED_NUMBER_KEY}":"([^"]++)"\}}'
    return f"regexp_replace({text}, {string_literal(boxed_pattern)}, '$1')"


def string_content(value: str) -> str:
    """Extract a JSON string's content; null for other types, since only strings can be cast to binary."""
    return f"CAST(try_cast({value} AS binary) AS string)"


def number_text(value: str) -> str:
    """Extract the original text of a boxed number; null for any other value."""
    return at(value, f".{_BOXED_NUMBER_KEY}", "string")


def scalar_text(value: str) -> str:
    """Extract a string, boxed number or boolean as text; null for JSON nulls, objects and arrays."""
    return f"coalesce({string_content(value)}, {number_text(value)}, CAST(try_cast({value} AS boolean) AS string))"


def whole_number(value: str, quoted: bool = True) -> str:
    """Cast a boxed integer (5, 5.0, 1e3) or, if ``quoted``, a digit string to bigint; null if invalid or out of range.

    A number is an integer if its exponent and trailing zeros cover its decimal places. No doubles are used.
    """
    integer_part, fraction, exponent = (
        f"regexp_extract(number, {string_literal(_NUMBER_PARTS)}, {group})"
        for group in (1, 2, 3)
    )
    significant_digits = (
        f"length(trim(TRAILING '0' FROM concat({integer_part}, {fraction})))"
    )
    exact_cast = f"""CASE WHEN number RLIKE '^-?[0-9]+([.]0+)?$' THEN try_cast(substring_index(number, '.', 1) AS bigint)
        WHEN {significant_digits} = 0 THEN 0
        WHEN try_cast(coalesce(nullif({exponent}, ''), '0') AS int) >= {significant_digits} - length({integer_part})
        THEN try_cast(try_cast(number AS decimal(38, 0)) AS bigint) END"""
    parsed_number = let("number", number_text(value), exact_cast)
    digits = "regexp_substr({}, {})".format(
        string_content(value), string_literal(r"^[+-]?[0-9]+\z")
    )
    return (
        f"coalesce({parsed_number}, try_cast({digits} AS bigint))"
        if quoted
        else parsed_number
    )


def true_or_false(value: str) -> str:
    """Parse a boolean or a case-insensitive 'true' or 'false'; null for anything else, including 'yes' and 1."""
    return f"CASE lower(try_cast({value} AS string)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END"
