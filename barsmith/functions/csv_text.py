"""Parse CSV text whose schema is only known from its own header.

Spark's CSV reader applies one schema to all files and cannot distinguish a row with extra cells
from a valid one, so each body is parsed with column expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'(?:"(?:[^"]++|"")*+")?+'
_RECORD = rf"{_QUOTED}[^,\n]*+(?:,{_QUOTED}[^,\n]*+)*+"
_CELL_AND_COMMA = rf"({_QUOTED}[^,]*+),"


def parse_csv_rows(body: Column) -> Column:
    """Parse each non-blank line of ``body``, including the header, into an array of cells."""
    text = F.replace(body, F.lit("\r\n"), F.lit("\n"))
    lines = F.when(
        body.contains('"'), F.regexp_extract_all(text, F.lit(_RECORD), 0)
    ).otherwise(F.split(text, "\n"))
    return F.transform(F.filter(lines, lambda line: line.rlike(r"\S")), _split_cells)


def _split_cells(line: Column) -> Column:
    cells = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CELL_AND_COMMA), 1)
    return F.when(line.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
