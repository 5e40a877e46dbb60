"""Strict JSON parsing and lossless JSON serialisation.

Spark's parsers stop after the first value and ignore trailing content. To accept exactly one
value, the input is parsed as the first element of an array whose second element is a random
sentinel. Trailing text, a second value or an unmatched bracket displaces the sentinel.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame

from creditweir.functions.casts import strict_cast

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_SENTINEL = f"seal{uuid.uuid4().hex[:16]}"
_FIRST_ELEMENT = "[0]"
_PARSER_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'misfit')"""

_STRING_CONTENT_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_VALUE_PREFIX_PATTERN = rf'\G((?:[^"\d-]++|"{_STRING_CONTENT_PATTERN}"(?=\s*+:))*+)'
_STRING_OR_NUMBER_PATTERN = rf'(?:("){_STRING_CONTENT_PATTERN}"|{_NUMBER_PATTERN})'
_NUMBER_PREFIX_PATTERN = rf'\G((?:[^"\d-]++|"{_STRING_CONTENT_PATTERN}")*+)'
# Forms the streaming parser may emit for a fraction, an exponent, an overflow or negative zero.
_NORMALIZED_NUMBER_PATTERN = r'^(?:-?\d+\.\d+(?:E-?\d+)?|"?-?Infinity"?|0)$'

_SURROGATE_PAIR_PATTERN = r"\\ud[89ab]\p{XDigit}{2}\\ud[c-f]\p{XDigit}{2}"
_NON_ASCII_ESCAPES_PATTERN = (
    rf"(?i:{_SURROGATE_PAIR_PATTERN}|\\u(?!00[0-7]|d[89a-f])\p{{XDigit}}{{4}})++"
)
_OTHER_TEXT_PATTERN = r"(?:[^\\]++|\\[^u])++|\\u"


def is_json(text: str) -> str:
    """Check whether the text is exactly one JSON value; false for null."""
    wrapped = f"""try_parse_json(concat('[', {text}, ',"{_SENTINEL}"]'))"""
    return f"(try_variant_get({wrapped}, '$[1]', 'string') <=> '{_SENTINEL}')"


def to_single_line_json(json_text: str) -> str:
    """Collapse valid JSON onto one line and unescape its non-ASCII characters.

    Line breaks can only occur between tokens. Everything else is preserved verbatim, including
    numbers and escaped lone surrogates, which UTF-8 cannot encode.
    """
    segments = f"regexp_extract_all({json_text}, r'{_NON_ASCII_ESCAPES_PATTERN}|{_OTHER_TEXT_PATTERN}', 0)"
    unescaped_segment = r"""CASE WHEN startswith(piece, r'\u') AND length(piece) > 2
        THEN string(parse_json(concat('"', piece, '"'))) ELSE piece END"""
    unescaped_json = rf"""CASE WHEN contains({json_text}, r'\u')
        THEN array_join(transform({segments}, piece -> {unescaped_segment}), '') ELSE {json_text} END"""
    return rf"replace(replace({unescaped_json}, '\n', ' '), '\r', ' ')"


def mask_json_values(text: str) -> str:
    """Replace every string value with a fixed placeholder and every number with zero.

    Keys, nesting and types are preserved, as are syntax errors: only valid tokens are replaced.
    """
    pattern = _VALUE_PREFIX_PATTERN + _STRING_OR_NUMBER_PATTERN
    return f"regexp_replace({text}, r'{pattern}', '$1$2 0 $2')"


def to_json_object(*columns: str) -> str:
    """Serialise the columns as a JSON object, keeping null fields and microsecond precision."""
    options = (
        f"""map('ignoreNullFields', 'false', 'timestampFormat', "{TIMESTAMP_FORMAT}")"""
    )
    return f"to_json(struct({', '.join(columns)}), {options})"


def with_pushdown_barrier(expression: str, alias: str) -> str:
    """Build an aliased select expression that blocks predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse every row again. It cannot push a filter below a generator.
    """
    return f"explode_outer(array({expression})) AS {alias}"


class JsonReader:
    """Extracts known paths, such as ``store.tags[0].id``, from a JSON string column.

    ``parse`` makes one streaming pass per row and keeps only those paths. If the result is
    ambiguous (a type mismatch, a null that may be a missing key, a brace that may start a string,
    a number that may have been normalised), the row is reparsed as a variant, which is exact but
    slower. In both cases numbers keep their original text representation.
    """

    def __init__(self, column: str, paths: Iterable[str]):
        self._text = column
        self._document = f"_{column}_document"
        self._type = _build_struct_type(
            [path.split(".") for path in (*paths, _SENTINEL)]
        )

    def parse(self, df: DataFrame) -> DataFrame:
        """Add the helper column that this reader's expressions refer to."""
        wrapped = (
            f"""concat('{{"{_SENTINEL}":[', {self._text}, ',{{"{_SENTINEL}":""}}]}}')"""
        )
        schema = f"{_SENTINEL} ARRAY<{self._type}>, misfit STRING"
        parsed = f"from_json({wrapped}, '{schema}', {_PARSER_OPTIONS})"
        document = f"""CASE
            WHEN parsed.misfit IS NULL AND get(parsed.{_SENTINEL}, 1).{_SENTINEL} IS NOT NULL
                THEN get(parsed.{_SENTINEL}, 0)
            WHEN {is_json(self._text)}
                THEN try_variant_get({self._verbatim()}, '$', '{self._type}') END"""
        parsed_once = f"explode_outer(transform(array({parsed}), parsed -> {document}))"
        return df.selectExpr("*", f"{parsed_once} AS {self._document}")

    def is_json(self) -> str:
        """Check whether the text is exactly one JSON value."""
        return f"CASE WHEN {self._document} IS NULL THEN {is_json(self._text)} ELSE true END"

    def has_value(self, path: str) -> str:
        """Check whether the path has a value other than JSON null."""
        return f"({self._member(path)} IS NOT NULL)"

    def has_key(self, path: str) -> str:
        """Check whether the path exists, even if its value is JSON null."""
        parent = self._member(path.rpartition(".")[0])
        exists = self._variant(f"'$.{path}'") + " IS NOT NULL"
        return f"""CASE WHEN {self.has_value(path)} THEN true
            WHEN {parent} IS NULL THEN false ELSE {exists} END"""

    def value(self, path: str, sql_type: str = "string") -> str:
        """Extract the scalar at the path as the given type; null if missing or not castable."""
        field = self._member(path)
        path_sql = f"'$.{path}'"
        if sql_type == "string":
            return self._scalar(field, path_sql)
        if sql_type == "double":
            # Normalisation preserves a double's value unless it overflowed.
            exact_value = strict_cast(self._own_text(path_sql), sql_type)
            return f"if(contains({field}, 'Infinity'), {exact_value}, {strict_cast(field, sql_type)})"
        return strict_cast(field, sql_type)

    def values(self, path: str) -> str:
        """Like ``value`` for a path ``list[0].key``, but extract the key from every element."""
        array_path, key = path.split(_FIRST_ELEMENT + ".")
        scalar = self._scalar(
            f"item.`{key}`", f"concat('$.{array_path}[', place, '].{key}')"
        )
        return f"transform({self._member(array_path)}, (item, place) -> {scalar})"

    def _member(self, path: str) -> str:
        field = self._document
        for segment in filter(None, path.split(".")):
            field = f"{field}.`{segment.removesuffix(_FIRST_ELEMENT)}`"
            if segment.endswith(_FIRST_ELEMENT):
                field = f"get({field}, 0)"
        return field

    def _variant(self, path_sql: str) -> str:
        return f"try_variant_get(try_parse_json({self._text}), {path_sql})"

    def _verbatim(self) -> str:
        """Parse valid JSON as a variant with every number quoted as a string."""
        pattern = f"{_NUMBER_PREFIX_PATTERN}({_NUMBER_PATTERN})"
        return (
            f"""try_parse_json(regexp_replace({self._text}, r'{pattern}', '$1"$2"'))"""
        )

    def _own_text(self, path_sql: str) -> str:
        return f"try_variant_get({self._verbatim()}, {path_sql}, 'string')"

    def _scalar(self, field: str, path_sql: str) -> str:
        """Return the field, or null if it is an object or array that the parser stringified."""
        return f"""CASE WHEN startswith({field}, '{{') OR startswith({field}, '[')
            THEN CASE WHEN schema_of_variant({self._variant(path_sql)}) = 'STRING' THEN {field} END
            WHEN {field} RLIKE r'{_NORMALIZED_NUMBER_PATTERN}' THEN {self._own_text(path_sql)}
            ELSE {field} END"""


def _build_struct_type(paths: list[list[str]]) -> str:
    """Build a nested struct type with a string leaf for each path."""
    fields = []
    for segment in dict.fromkeys(path[0] for path in paths):
        child_paths = [path[1:] for path in paths if path[0] == segment and path[1:]]
        field_type = _build_struct_type(child_paths) if child_paths else "STRING"
        if segment.endswith(_FIRST_ELEMENT):
            field_type = f"ARRAY<{field_type}>"
        fields.append(f"`{segment.removesuffix(_FIRST_ELEMENT)}`: {field_type}")
    return f"STRUCT<{', '.join(fields)}>"
