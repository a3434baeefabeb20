"""Detect truncated JSON objects and recover their complete fields."""

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from simmerpot.functions.columns import ColumnOrName
from simmerpot.functions.json_text import BYTE_ORDER_MARK

# The RFC 8259 grammar. Spark's regex functions support neither recursion nor partial matching.
_GRAMMAR = r"""(?x)(?(DEFINE)
    (?<gap> [\ \t\r\n]* )
    (?<string> " (?: [^"\\\x00-\x1f] | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4} )* " )
    (?<number> -? (?: 0 | [1-9][0-9]* ) (?: \.[0-9]+ )? (?: [eE][+-]?[0-9]+ )? )
    (?<name> (?&gap) (?&string) (?&gap) : (?&gap) )
    (?<closed> (?&string) | (?&object) | (?&array) | true | false | null )
    (?<value> (?: (?&closed) | (?&number) ) (?&gap) )
    (?<array> \[ (?&gap) (?: (?&value) (?: , (?&gap) (?&value) )* )? \] )
    (?<object> \{ (?: (?&name) (?&value) (?: , (?&name) (?&value) )* | (?&gap) ) \} )
    (?<field> (?&name) (?: (?&closed) | (?&number) (?= [\ \t\r\n,] ) ) (?&gap) )
)"""
_OBJECT = regex.compile(_GRAMMAR + r"(?&gap) (?&object)")
_COMPLETE_FIELDS = regex.compile(
    _GRAMMAR + r"(?&gap) \{ (?: (?&field) (?: , (?&field) )* )?"
)


def repair_truncated_json(text: str) -> str | None:
    """Rebuild a truncated JSON object from its complete fields. Return None for any other text.

    A number at the very end is treated as incomplete, since digits may be missing.
    """
    text = text.lstrip(BYTE_ORDER_MARK)
    object_match = _OBJECT.fullmatch(text, partial=True)
    fields_match = (
        object_match and object_match.partial and _COMPLETE_FIELDS.match(text)
    )
    return fields_match[0] + "}" if fields_match else None


def repair_truncated_json_column(text: ColumnOrName) -> Column:
    """Apply `repair_truncated_json` to a column using an Arrow UDF."""

    @arrow_udf("string")
    def repair_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [repair_truncated_json(text or "") for text in texts.to_pylist()],
            pa.string(),
        )

    return repair_batch(text)
