"""Whole-document checks of XML text."""

from __future__ import annotations

from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

OUTLINE = "struct<root: string, records: bigint>"


def _outline(text: str | None, record: str) -> tuple[str | None, int | None]:
    """Name of the root and number of ``record`` elements directly under it; (None, None) if malformed."""
    depth, root, records = 0, None, 0

    def start(name: str, _attributes: dict[str, str]) -> None:
        nonlocal depth, root, records
        if depth == 0:
            root = name
        records += depth == 1 and name == record
        depth += 1

    def end(_name: str) -> None:
        nonlocal depth
        depth -= 1

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = start, end
    try:
        parser.Parse(text or "", True)
    except expat.ExpatError:
        return None, None
    return root, records


def xml_outline(c: Column, record: str) -> Column:
    """Root name and count of ``record`` elements under it; both NULL unless the whole text is one XML document.

    Spark's XML functions accept text that is cut off or goes on after the root,
    so the whole text is read here, one event at a time.
    """

    @F.pandas_udf(OUTLINE)
    def outline(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([_outline(text, record) for text in texts], columns=["root", "records"])
        return found.astype({"root": object, "records": "Int64"})

    return outline(c)
