"""Column expressions shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY_COLUMNS = ["doc_id", "fingerprint"]


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    A generator evaluates the struct once, whereas a projection would be inlined into later filters.
    """
    added_col = F.explode(F.array(struct_col)).alias("added")
    return flatten_doc_structs(docs.select(F.struct("*").alias("doc"), added_col))


def flatten_doc_structs(df: DataFrame) -> DataFrame:
    """Flatten the ``doc`` and ``added`` structs; ``added`` takes precedence on name collisions."""
    doc_columns = df.select("doc.*").drop(*df.schema["added"].dataType.names).columns
    return df.select(
        *(F.col("doc")[name].alias(name) for name in doc_columns), "added.*"
    )


def bind_variables(body: str, **bindings: str) -> str:
    """Bind named values in a SQL expression. Each binding may reference earlier ones.

    Unlike a column of an earlier projection, a binding is evaluated once even if the body loops.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def build_prefix_scan(array: str, combine: str) -> str:
    """Build an O(n log n) prefix scan, such as a running sum, of a named array by stride doubling.

    ``combine`` is a template for two operands, such as ``{} + {}``.
    """
    strides = (
        f"transform(sequence(0, int(log2(size({array}) + 1))), n -> shiftleft(1, n))"
    )
    scan_step = (
        f"(x, n) -> if(n < stride, x, {combine.format('so_far[n - stride]', 'x')})"
    )
    return f"aggregate({strides}, {array}, (so_far, stride) -> transform(so_far, {scan_step}))"


def to_sql_literal(text: str) -> str:
    """Escape and quote the text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``doc`` struct alongside ``doc_id``, ``fingerprint`` and ``text``.

    The composite key of id and fingerprint identifies documents even with null or duplicate ids.
    """
    text = F.col("text").cast("string")
    return docs.select(
        F.struct("*").alias("doc"),
        "doc_id",
        F.xxhash64(text).alias("fingerprint"),
        text.alias("text"),
    )
