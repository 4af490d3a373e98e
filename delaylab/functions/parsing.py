"""Column expressions that turn text into typed values without failing a job.

Both parsers return NULL for text they cannot read, so a dirty field never stops
an ANSI-mode query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def strict_int(text: Column) -> Column:
    """Integer from text that is, after trimming spaces, a sign and digits in int range."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_INT_TEXT), trimmed.try_cast("int"))


def lenient_int(text: Column) -> Column:
    """Integer from any decimal number text, truncated toward zero.

    Accepts a sign, digits, an optional fraction or exponent and surrounding spaces;
    anything else, or a value outside int range, gives NULL.
    """
    return F.when(text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast("double")).try_cast("int")


def blank_to_null(text: Column) -> Column:
    """Empty text becomes NULL; any other text is kept unchanged."""
    return F.when(text != F.lit(""), text)


def type_fields(fields: Column, names: list[str], types: dict[str, str],
                parse_int=strict_int, empty_strings_null: bool = True) -> list[Column]:
    """Select expressions typing an array of text fields by position."""
    out = []
    for i, name in enumerate(names):
        raw = fields.getItem(i)
        if types[name] == "int":
            out.append(parse_int(raw).alias(name))
        else:
            out.append((blank_to_null(raw) if empty_strings_null else raw).alias(name))
    return out


def cast_or_null(df, types: dict[str, str]):
    """Cast the named columns to 'int' or 'float'; unreadable values become NULL.

    Integers must be a sign and digits (after trimming spaces); floats accept any
    decimal or exponent notation. Any other target type raises ``ValueError``.
    """
    out = {}
    for name, target in types.items():
        if target == "int":
            out[name] = strict_int(F.col(name).cast("string"))
        elif target == "float":
            out[name] = F.trim(F.col(name).cast("string")).try_cast("double")
        else:
            raise ValueError(f"cannot cast {name} to {target!r}: only 'int' and 'float' are supported")
    return df.withColumns(out)


def conform(df, schema):
    """Select, order and type the columns of ``schema`` from text columns of ``df``.

    Integer columns read any decimal text truncated toward zero, other columns are
    cast with ``try_cast``; a column the input lacks becomes NULL. Returns the
    conformed table and the input columns the schema does not name.
    """
    have = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = have.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.dataType.typeName() == "integer":
            cols.append(lenient_int(F.col(src).cast("string")).alias(field.name))
        else:
            cols.append(F.col(src).try_cast(field.dataType).alias(field.name))
    wanted = {f.name.lower() for f in schema.fields}
    extra = [c for c in df.columns if c.lower() not in wanted]
    return df.select(*cols), extra
